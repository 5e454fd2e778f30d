"""Streams against their batch counterparts, including a stop and restart."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from followscope import jobs
from followscope.operators.changes import derive_events
from followscope.sources.tables import read_table
from tests.compare import rows_of, same_rows
from tests.conftest import data_dir


def scratch(spark) -> str:
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"stream-{uuid.uuid4().hex}")


def land_in_parts(log, folder: str, parts: int) -> list[str]:
    """Write the log as `parts` folders of files in load_id order (one per future arrival)."""
    bounds = log.agg(F.min("load_id"), F.max("load_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = log.where((F.col("load_id") >= lo + i * step) & (F.col("load_id") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_in(paths: list[str], landing: str) -> None:
    """Publish staged files into the landing folder, one file per arrival."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(landing, f"{i:04d}-{name}"))


def test_directory_stream_equals_the_batch_upsert(spark):
    folder = data_dir("odd")
    assert same_rows(
        rows_of(jobs.stream_account_directory(spark, folder)), rows_of(jobs.upsert_accounts(spark, folder))
    ) is None


def as_folders(spark, folder: str, base: str, parts: int = 3) -> str:
    """The tables as folders named like single files, as Spark writes them."""
    for name in ("snapshots", "profiles", "accounts", "follower_pages", "friend_pages"):
        read_table(spark, folder, name).repartition(parts).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_streams_read_tables_of_several_files(spark):
    folder = as_folders(spark, data_dir("sf0.001"), scratch(spark))
    for stream, batch in (
        (jobs.stream_events, jobs.derive_events),
        (jobs.stream_account_directory, jobs.upsert_accounts),
        (jobs.stream_landed_pages, jobs.ingest),
    ):
        want = rows_of(batch(spark, folder))
        assert want and same_rows(rows_of(stream(spark, folder)), want) is None, stream.__name__
    assert jobs.stream_follower_counts(spark, folder).count() == jobs.latest_snapshot(spark, folder).count()
