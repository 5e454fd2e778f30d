"""Physical plans: JVM-only expressions, no cartesian products, pruned scans."""

from __future__ import annotations

import os
import uuid

import pytest

from followscope import jobs
from followscope.operators import changes, snapshots
from followscope.sources.tables import read_table
from tests.conftest import data_dir


def log(spark):
    return read_table(spark, data_dir("sf0.001"), "snapshots")


OPERATORS = {
    "derive_events_operator": lambda spark: changes.derive_events(log(spark)),
    "quarantine_operator": lambda spark: snapshots.quarantine_snapshots(log(spark)),
}

PLANNED = [
    "derive_events",
    "relationship_events",
    "diff_snapshots",
    "quarantine_snapshots",
    "latest_snapshot",
    "previous_snapshot",
    "follow_spans",
    "follower_overlap",
    "follow_edges_as_of",
    "follower_count_series",
    "repair_late_snapshots",
    "read_id_lists",
    "upsert_accounts",
    "named_events",
    "two_sided_confirmation",
    "approx_follower_overlap",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED + sorted(OPERATORS))
def test_plan_stays_in_the_jvm_and_has_no_cartesian_product(spark, name):
    if name in OPERATORS:
        plan = plan_text(OPERATORS[name](spark))
    else:
        plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plans {banned}"


def executed(df) -> str:
    """The final plan of a query that has run; a reused exchange is listed without the scan below it."""
    rows = df._jdf.queryExecution()
    rows.executedPlan().executeCollect()
    return rows.executedPlan().toString().split("== Initial Plan ==")[0]


def list_scans(plan: str) -> int:
    schemas = [line.split("ReadSchema")[1] for line in plan.splitlines() if "FileScan parquet" in line]
    return sum("followers" in schema for schema in schemas)


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def test_flagship_reads_the_lists_once_given_its_winning_keys(spark, large_tables):
    keys_path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"winners-{uuid.uuid4().hex}")
    snapshots.winning_keys(log(spark)).write.parquet(keys_path)
    plan = executed(changes.derive_events(log(spark), spark.read.parquet(keys_path)))
    assert "Window" in plan
    assert list_scans(plan) == 1
    assert "SortAggregate" not in plan


def test_latest_snapshots_are_chosen_before_their_lists_are_read(spark, large_tables):
    assert list_scans(executed(snapshots.latest_snapshot(log(spark)))) == 2


def test_statuses_come_from_written_digests(spark, large_tables):
    records_path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"records-{uuid.uuid4().hex}")
    records = snapshots.fingerprints(log(spark))
    assert list_scans(executed(records)) == 1
    records.write.parquet(records_path)
    assert list_scans(executed(snapshots.judge(spark.read.parquet(records_path)))) == 0


def test_key_only_jobs_do_not_read_the_lists(spark):
    df = jobs.attach_window_bounds(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<load_id:bigint,account_id:bigint,added_dt:timestamp>" in plan


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("snapshot_as_of", "LessThanOrEqual(added_dt"),
        ("last_snapshot_time", "LessThan(added_dt"),
        ("select_snapshots", "LessThan(added_dt"),
    ],
)
def test_cut_offs_reach_every_scan_of_the_log(spark, name, pushed):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "added_dt" in line]
    assert scans and all(pushed in line for line in scans)


def test_one_pass_tells_all_branches_apart(spark, large_tables):
    whole, one = (executed(f(spark, data_dir("sf0.001"))) for f in (jobs.union_events, jobs.new_followers))
    assert list_scans(whole) == list_scans(one)


def test_member_changes_move_members_once_and_join_none(spark, large_tables):
    plan = executed(changes.member_changes(log(spark).where("followers IS NOT NULL")))
    assert "LeftAnti" not in plan
    assert sum("Exchange hashpartitioning(account_id" in line and "member_id" in line for line in plan.splitlines()) == 0
