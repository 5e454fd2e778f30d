"""Jobs on hand-made tables whose results can be read off."""

from __future__ import annotations

from followscope import jobs
from followscope.schemas import TABLES
from tests.fixtures import F3, d, utc


def tables(spark, folder, **rows):
    """Write every table of the package under `folder`, empty unless rows are given."""
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_scan_tables_counts_rows_and_ids(spark, tmp_path):
    accounts = [(123, "a", None, d(1), d(3)), (456, "b", None, d(2), d(2))]
    got = {r.table_name: tuple(r)[1:] for r in jobs.scan_tables(spark, tables(spark, tmp_path, snapshots=F3, accounts=accounts)).collect()}
    assert got["snapshots"] == (4, 2, utc(d(1)), utc(d(2, 1)))
    assert got["accounts"] == (2, 2, utc(d(1)), utc(d(3)))
    assert got["profiles"] == (0, 0, None, None)


def test_orient_events_names_member_subject_and_object(spark, tmp_path):
    rows = jobs.orient_events(spark, tables(spark, tmp_path, snapshots=F3)).collect()
    assert {(r.account_id, r.relation, r.member_id, r.subject_id, r.verb, r.object_id) for r in rows} == {
        (123, "follower", 456, 456, "follow", 123),
        (456, "friend", 123, 456, "follow", 123),
    }


def test_assemble_snapshots_takes_complete_and_named_polls_only(spark, tmp_path):
    # Made-up pages: "half" lacks a friend list and nobody is called "ghost".
    at = "2014-01-01T10:00:00+01:00"
    followers = [("a", at, 0, False, [3, 1]), ("a", at, 1, True, [1, 2]), ("half", at, 0, True, [1]), ("ghost", at, 0, True, [1])]
    friends = [("a", at, 0, True, []), ("ghost", at, 0, True, [])]
    accounts = [(5, "a", None, d(1), d(1)), (6, "half", None, d(1), d(1))]
    folder = tables(spark, tmp_path, follower_pages=followers, friend_pages=friends, accounts=accounts)
    assert [tuple(r) for r in jobs.assemble_snapshots(spark, folder).collect()] == [(5, utc(d(1)), [1, 2, 3], [])]
