"""What is moved between tasks, and by which key: no account's history may end up in one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from followscope import jobs
from followscope.operators import changes, graph
from followscope.operators.snapshots import sized_winning_keys
from tests.fixtures import d, snapshot_frame
from tests.test_small_jobs import tables

# Made up: an account polled 140 times, whose members come and go, and one polled once.
POLLS = [(n, 123, [m for m in range(1, 9) if n % (m + 1)], [200 + n // 70] if n % 9 else [], d(1, n)) for n in range(1, 141)]
LOG = [*POLLS, (141, 456, [1, 2], [123], d(1))]


@pytest.fixture
def no_small_tables(spark):
    """Joins as for large tables: none is broadcast unless the query asks for it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def exchanges(df):
    """Keys and columns of every exchange by hash in the plan of `df`."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)", text.getvalue())
    names = lambda columns: re.findall(r"(\w+)#", columns)
    return [(names(keys), names(columns)) for columns, keys in found]


def lists_by_account(df):
    """Exchanges that deal whole lists by nothing but the account."""
    moved = exchanges(df)
    assert moved
    return [columns for keys, columns in moved if keys == ["account_id"] and {"followers", "friends"} & {*columns}]


#: Jobs whose plan shows how they move lists.
SPREAD = [
    jobs.follower_cohort_retention,
    jobs.named_events,
    jobs.follow_spans,
    jobs.account_churn_summary,
    jobs.check_domains,
    jobs.daily_change_counts,
    jobs.quick_unfollows,
    jobs.refollowers,
    jobs.relationship_events,
    jobs.two_sided_confirmation,
    jobs.union_events,
    jobs.follower_churn_rate,
]


@pytest.mark.parametrize("job", SPREAD)
def test_no_lists_are_dealt_by_account_alone(spark, tmp_path, no_small_tables, job):
    assert not lists_by_account(job(spark, tables(spark, tmp_path, snapshots=LOG)))


def list_exchanges(df):
    """Different exchanges that deal whole lists, in the plan of `df`; Spark runs equal ones once."""
    return {(*keys, "|", *sorted(columns)) for keys, columns in exchanges(df) if {"followers", "friends"} & {*columns}}


@pytest.mark.parametrize("job", [*SPREAD[1:], jobs.member_anti_join, jobs.orient_events])
def test_lists_are_moved_once_and_by_runs_of_snapshots(spark, tmp_path, no_small_tables, job):
    moved = list_exchanges(job(spark, tables(spark, tmp_path, snapshots=LOG)))
    # Membership runs also need the few lists at the ends of runs beside their keys.
    ends = {m for m in moved if m[:3] == ("account_id", "added_dt", "|")} if job is jobs.follow_spans else set()
    assert [m[:3] for m in moved - ends] == [("account_id", "run", "part")] and len(ends) <= 1


def test_a_long_history_is_cut_into_runs_that_share_their_ends(spark, monkeypatch):
    monkeypatch.setattr(changes, "RUN_MEMBERS", 64)
    log = snapshot_frame(spark, LOG)
    placed = changes.place(log)
    runs = {}
    for row in placed.where("account_id = 123").collect():
        runs.setdefault(row.run, set()).add(row.seq)
    assert len(runs) > 10 and max(map(len, runs.values())) <= 9
    assert sorted(s for own in runs.values() for s in own if s - 1 in own) == [*range(2, 141)]
    want = {(m, n) for n in range(2, 141) for m in range(1, 9) if bool(n % (m + 1)) != bool((n - 1) % (m + 1))}
    found = changes.derive_events(log).where("account_id = 123 AND relation = 'follower'").collect()
    assert sorted((r.subject_id, r.event_end_dt) for r in found) == sorted((m, d(1, n).replace(tzinfo=None)) for m, n in want)


def test_lists_that_repeat_in_a_long_history_are_not_moved(spark, monkeypatch):
    monkeypatch.setattr(changes, "RUN_MEMBERS", 64)
    # Made up: members change at every twentieth poll only; some polls are stored twice, or again with other members.
    held = lambda n: ([1, 2, 3, 4 + n // 20], [200] if n >= 70 else [])
    polls = [(n, 123, *held(n), d(1, n)) for n in range(1, 141)]
    again = [polls[n] for n in (4, 18, 19, 20, 50)] + [(200 + n, 123, [77], [], d(1, n)) for n in (19, 20, 30)]
    log = snapshot_frame(spark, polls + again)
    listed = {r.added_dt for r in changes.place(log).where("followers IS NOT NULL").collect()}
    assert len(listed) < 70
    seen = [(n, set(zip("rrrr", held(n)[0])) | set(zip("d", held(n)[1]))) for n in range(1, 141)]
    want = {(m, n) for (_, before), (n, now) in zip(seen, seen[1:]) for _, m in before ^ now}
    found = [changes.derive_events(log), changes.derive_events(log, part_members=2), changes.diff_by_member(log)]
    for rows in found:
        rows = rows.withColumn("member", changes.member_column()).collect()
        assert {(r.member, r.event_end_dt) for r in rows} == {(m, d(1, n).replace(tzinfo=None)) for m, n in want}


def test_membership_runs_from_the_ends_of_runs_equal_those_from_all_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "RUN_MEMBERS", 64)
    members = lambda relation: lambda n: set(next(p[2 if relation == "follower" else 3] for p in POLLS if p[0] == n))
    want = [("follower", 1, 1, True), ("follower", 2, 1, True), ("friend", 123, 1, True)]
    for relation in ("follower", "friend"):
        held = members(relation)
        for m in {m for n in range(1, 141) for m in held(n)}:
            at = [n for n in range(1, 141) if m in held(n)]
            for first in (n for n in at if n - 1 not in at):
                last = next(n for n in at if n >= first and n + 1 not in at)
                want.append((relation, m, last - first + 1, last == 140))
    found = jobs.follow_spans(spark, tables(spark, tmp_path, snapshots=LOG)).collect()
    assert sorted((r.relation, r.member_id, r.snapshots, r.open) for r in found) == sorted(want)


def test_a_log_with_known_winners_is_not_dealt_by_account_alone(spark, tmp_path, no_small_tables):
    snapshot_frame(spark, LOG).write.parquet(f"{tmp_path}/log")
    log = spark.read.parquet(f"{tmp_path}/log")
    sized_winning_keys(log).write.parquet(f"{tmp_path}/winners")
    assert not lists_by_account(changes.derive_events(log, spark.read.parquet(f"{tmp_path}/winners")))


def test_member_changes_equal_those_of_the_lists_over_many_windows(spark):
    log = snapshot_frame(spark, LOG)
    want = sorted(map(tuple, changes.derive_events(log).collect()))
    assert len(want) > 300
    assert sorted(map(tuple, changes.diff_by_member(log).collect())) == want
    assert sorted(map(tuple, changes.orient(changes.member_changes(log, part_members=3)).collect())) == want


@pytest.mark.parametrize("job", [jobs.member_anti_join, jobs.orient_events])
def test_members_are_compared_where_their_lists_are(spark, tmp_path, no_small_tables, job):
    moved = exchanges(job(spark, tables(spark, tmp_path, snapshots=LOG)))
    assert moved and not [keys for keys, _ in moved if "member_id" in keys]


def test_the_planned_size_of_communities_does_not_grow_with_the_steps(spark):
    # Made up: a path, along which labels take several steps to settle.
    path = spark.createDataFrame([(n, n + 1) for n in range(40)], "src long, dst long")
    found = graph.label_propagation(path)
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000
