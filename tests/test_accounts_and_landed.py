"""Directory upserts, name resolution and the landed readers on hand-built rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from followscope.operators.accounts import resolve_screen_names, upsert_accounts
from followscope.schemas import ACCOUNTS, ID_PAGES, PROFILES
from followscope.sources.landed import check_utc, read_id_lists, read_profiles, stamp_landed_texts
from tests.fixtures import d, utc


def directory(spark, lookups):
    # One stored account, alice (id 1), added and updated at d2.
    accounts = spark.createDataFrame([(1, "alice", None, d(2), d(2))], ACCOUNTS)
    profiles = spark.createDataFrame(
        [(i, name, when.isoformat(), "n", "", False) for i, name, when in lookups], PROFILES
    )
    return {r.id: r for r in upsert_accounts(accounts, profiles).collect()}


def test_a_new_id_is_inserted_with_both_instants(spark):
    rows = directory(spark, [(2, "bob", d(3))])
    assert (rows[2].screen_name, rows[2].added_dt, rows[2].updated_dt) == ("bob", utc(d(3)), utc(d(3)))


def test_a_later_lookup_widens_the_last_seen_instant(spark):
    rows = directory(spark, [(1, "alice", d(3))])
    assert (rows[1].added_dt, rows[1].updated_dt) == (utc(d(2)), utc(d(3)))


def test_a_rename_is_kept(spark):
    assert directory(spark, [(1, "alicia", d(3))])[1].screen_name == "alicia"


def test_a_name_claimed_later_moves_to_its_new_holder(spark):
    rows = directory(spark, [(3, "alice", d(3))])
    assert rows[3].screen_name == "alice" and rows[1].screen_name is None


def test_an_earlier_lookup_widens_the_first_seen_instant(spark):
    rows = directory(spark, [(1, "alice", d(1))])
    assert (rows[1].added_dt, rows[1].updated_dt) == (utc(d(1)), utc(d(2)))


def test_name_matching_is_exact(spark):
    accounts = spark.createDataFrame([(1, "alice", None, d(2), d(2))], ACCOUNTS)
    profiles = spark.createDataFrame([], PROFILES)
    names = spark.createDataFrame([("Alice",), ("alice",), ("alice ",)], "screen_name string")
    got = {r.screen_name: (r.id, r.source) for r in resolve_screen_names(names, accounts, profiles).collect()}
    assert got == {"Alice": (None, "unresolved"), "alice": (1, "stored"), "alice ": (None, "unresolved")}


@pytest.mark.parametrize(
    "text, instant",
    [
        ("2014-01-01T10:00:00+01:00", datetime(2014, 1, 1, 9, tzinfo=timezone.utc)),
        ("2014-01-01T09:00:00Z", datetime(2014, 1, 1, 9, tzinfo=timezone.utc)),
        ("2014-01-01T09:00:00.5-00:30", datetime(2014, 1, 1, 9, 30, 0, 500000, tzinfo=timezone.utc)),
        ("2014-01-01T09:00:00", None),
        ("2014-02-30T09:00:00Z", None),
        (" 2014-01-01T09:00:00Z", None),
        ("2014-01-01T09:00:00.1234567Z", None),
        ("2014/01/01 09:00:00", None),
    ],
)
def test_landed_instants_need_an_offset_and_a_real_date(spark, text, instant):
    texts = spark.createDataFrame([(text,)], "t string")
    row = stamp_landed_texts([texts]).collect()[0]
    assert row.instant == (None if instant is None else utc(instant))


def test_texts_without_offset_are_told_apart_from_junk(spark):
    texts = spark.createDataFrame(
        [("2014-01-01T09:00:00",), ("2014/01/01 09:00:00",), ("yesterday",), ("2014-01-01T09:00:00Z",)],
        "added_dt string",
    )
    got = {(r.text, r.reason, r.rows) for r in check_utc({"pages": (texts, "added_dt")}).collect()}
    assert got == {
        ("2014-01-01T09:00:00", "no offset", 1),
        ("2014/01/01 09:00:00", "no offset", 1),
        ("yesterday", "unparseable", 1),
    }


def pages(spark, rows):
    return spark.createDataFrame(rows, ID_PAGES)


def test_poll_completeness(spark):
    t = "2014-01-01T09:00:00Z"
    # Made-up landed pages for five polls by name.
    followers = pages(
        spark,
        [
            ("gap", t, 0, False, [1]), ("gap", t, 2, True, [3]),
            ("whole", t, 0, False, [2, 1]), ("whole", t, 1, True, [1, 3]),
            ("whole", "2014-01-01T10:00:00+01:00", 1, True, [1, 3]),
            ("empty", t, 0, True, []),
            ("open", t, 0, False, [1]),
            ("clash", t, 0, True, [1]), ("clash", t, 0, True, [2]),
        ],
    )
    friends = pages(spark, [])
    got = {r.screen_name: (r.status, r.member_ids) for r in read_id_lists(followers, friends).collect()}
    assert got == {
        "gap": ("missing_page", None),
        "whole": ("complete", [1, 2, 3]),
        "empty": ("complete", []),
        "open": ("no_last_page", None),
        "clash": ("conflicting_page", None),
    }


def test_unreadable_profiles_are_set_aside(spark):
    rows = spark.createDataFrame(
        [
            (1, "a", "2014-01-01T09:00:00Z", "A", "", False),
            (1, "a", "2014-01-01T10:00:00+01:00", "A", "", False),
            (None, "b", "2014-01-01T09:00:00Z", "B", "", False),
            (2, "c", "not a time", "C", "", False),
        ],
        PROFILES,
    )
    got = read_profiles(rows).collect()
    assert [(r.id, r.observed_dt) for r in got] == [(1, utc(d(1)))]
    from followscope.sources.landed import profile_quarantine

    reasons = {r.reason for r in profile_quarantine(rows).select("reason").collect()}
    assert reasons == {"null id", "bad instant"}


def test_landed_json_lines_keep_corrupt_lines_apart(spark):
    import os
    import uuid

    from followscope.sources.tables import read_landed_json

    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"landed-{uuid.uuid4().hex}")
    os.makedirs(folder)
    # Made-up lookups: the second line carries a non-numeric id.
    with open(os.path.join(folder, "part-0.json"), "w") as out:
        out.write('{"id": 7, "screen_name": "seven", "observed_dt": "2014-01-01T10:00:00+01:00", '
                  '"name": "S", "description": "", "protected": false}\n')
        out.write('{"id": "x7", "screen_name": "bad", "observed_dt": "2014-01-01T09:00:00Z", '
                  '"name": "B", "description": "", "protected": false}\n')
    rows, corrupt = read_landed_json(spark, folder, "profiles")
    assert [(r.id, r.screen_name) for r in rows.collect()] == [(7, "seven")]
    assert [r.line for r in corrupt.collect()][0].startswith('{"id": "x7"')
    assert [(r.id, r.observed_dt) for r in read_profiles(rows).collect()] == [(7, utc(d(1)))]


def test_disagreeing_last_pages_and_pages_beyond_the_last_conflict(spark):
    t = "2014-01-01T09:00:00Z"
    # Made-up pages: two pages both claim to be last; a page follows the last.
    followers = pages(
        spark,
        [
            ("twolast", t, 0, True, [1]), ("twolast", t, 1, True, [2]),
            ("beyond", t, 0, True, [1]), ("beyond", t, 1, False, [2]),
            ("twice", t, 0, True, [1]), ("twice", "2014-01-01T10:00:00+01:00", 0, True, [1]),
        ],
    )
    got = {r.screen_name: r.status for r in read_id_lists(followers, pages(spark, [])).collect()}
    assert got == {"twolast": "conflicting_page", "beyond": "conflicting_page", "twice": "complete"}


def test_ingest_rejects_polls_without_a_readable_instant(spark, tmp_path, monkeypatch):
    from followscope import jobs
    from followscope.plans import workspace
    from followscope.sources.tables import read_table
    from tests.conftest import data_dir

    for name in ("snapshots", "profiles", "accounts", "friend_pages"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{tmp_path}/{name}.parquet")
    # Made-up pages with deliberately broken instants.
    bad = [("zoe", "2024-13-01T00:00:00Z", 0, True, [1]), ("zoe", None, 0, True, [1])]
    pages = spark.createDataFrame([dict(zip(("screen_name", "added_dt", "page", "is_last", "ids"), row)) for row in bad], ID_PAGES)
    pages.write.parquet(f"{tmp_path}/follower_pages.parquet")
    monkeypatch.setattr(workspace, "new_run_folder", lambda spark, purpose: f"{tmp_path}/{purpose}")
    jobs.ingest(spark, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/ingest/rejected_polls").where("screen_name = 'zoe'").collect()
    assert {(r.reason, r.added_text) for r in rejected} == {("bad instant", text) for _, text, *_ in bad}
