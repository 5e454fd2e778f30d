"""Where jobs keep the tables they write: under the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`, also set as the checkpoint folder.

    Only a local-mode session (driver and executors in one process) without
    that setting gets a fresh temporary folder; on a cluster the setting is
    required, as a machine-local folder is not reachable by all executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="followscope-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, unique to this run."""
    return f"{shared_folder(spark)}/followscope/{purpose}-{uuid.uuid4().hex}"
