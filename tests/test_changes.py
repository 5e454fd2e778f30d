"""The change log on hand-built snapshot logs."""

from __future__ import annotations

import random
from hypothesis import strategies as st
from pyspark.sql import functions as F

from followscope.operators.changes import (
    CHANGE_COLUMNS,
    derive_events,
    diff_snapshots,
    first_last_pairs,
    net_changes,
    place,
    relationship_events,
)
from followscope.operators.snapshots import clean_snapshots, quarantine_snapshots
from tests.compare import rows_of
from tests.fixtures import F1, F1_EVENTS, F3, d, events_of, expected, snapshot_frame, utc


def test_sample_log_gives_its_eight_events(spark):
    changes = derive_events(snapshot_frame(spark, F1))
    assert events_of(changes) == expected(F1_EVENTS)
    assert changes.count() == 8


def test_accounts_are_never_diffed_against_each_other(spark):
    changes = derive_events(snapshot_frame(spark, F3))
    rows = {(r.account_id, r.relation, r.subject_id, r.verb, r.object_id) for r in changes.collect()}
    assert rows == {(123, "follower", 456, "follow", 123), (456, "friend", 456, "follow", 123)}
    assert relationship_events(changes).count() == 2


def two_polls(spark, account, before, after, friends_before=None, friends_after=None):
    fb = [] if friends_before is None else friends_before
    fa = [] if friends_after is None else friends_after
    return snapshot_frame(spark, [(1, account, before, fb, d(1)), (2, account, after, fa, d(2))])


def test_order_and_repeats_never_change_anything(spark):
    assert derive_events(two_polls(spark, 5, [1, 2, 2], [2, 1])).count() == 0


def test_an_emptied_list_means_everyone_left(spark):
    rows = derive_events(two_polls(spark, 6, [1, 2], [])).collect()
    assert {(r.subject_id, r.verb, r.object_id) for r in rows} == {(1, "unfollow", 6), (2, "unfollow", 6)}


def test_ids_beyond_double_precision_stay_exact(spark):
    rows = derive_events(two_polls(spark, 8, [9007199254740992], [9007199254740993])).collect()
    assert {(r.subject_id, r.verb) for r in rows} == {(9007199254740992, "unfollow"), (9007199254740993, "follow")}


def test_a_self_follow_gives_two_changes_and_one_event(spark):
    changes = derive_events(two_polls(spark, 9, [], [9], [], [9]))
    assert changes.count() == 2
    assert relationship_events(changes).count() == 1


def test_null_elements_and_null_lists_are_rejected(spark):
    log = snapshot_frame(
        spark,
        [
            (1, 10, [1, 2], [], d(1)),
            (2, 10, [2, None], [], d(2)),
            (3, 11, [1], [], d(1)),
            (4, 11, None, [], d(2)),
        ],
    )
    assert derive_events(log).count() == 0
    status = {r.load_id: (r.status, r.reason) for r in quarantine_snapshots(log).collect()}
    assert status[2] == ("invalid", "null element")
    assert status[4] == ("invalid", "null followers")


def test_replays_and_conflicts_keep_the_first_record(spark):
    # Made-up log: account 12's second poll is delivered twice, account 13's
    # second poll arrives twice with different lists.
    log = snapshot_frame(
        spark,
        [
            (1, 12, [1], [], d(1)),
            (2, 12, [2], [], d(2)),
            (3, 12, [2], [], d(2)),
            (4, 13, [1], [], d(1)),
            (5, 13, [2], [], d(2)),
            (6, 13, [3], [], d(2)),
        ],
    )
    assert clean_snapshots(log).count() == 4
    status = {r.load_id: r.status for r in quarantine_snapshots(log).collect()}
    assert status == {1: "accepted", 2: "accepted", 3: "replay", 4: "accepted", 5: "accepted", 6: "conflict"}
    rows = {(r.account_id, r.subject_id, r.verb) for r in derive_events(log).collect()}
    assert rows == {(12, 1, "unfollow"), (12, 2, "follow"), (13, 1, "unfollow"), (13, 2, "follow")}


def test_swapping_a_pair_swaps_the_verbs(spark):
    clean = clean_snapshots(snapshot_frame(spark, F1))
    forward = diff_snapshots(clean, first_last_pairs(clean))
    backward = diff_snapshots(
        clean,
        first_last_pairs(clean).select(
            "account_id", F.col("added_dt").alias("prev_dt"), F.col("prev_dt").alias("added_dt")
        ),
    )
    flip = {"follow": "unfollow", "unfollow": "follow"}
    f = {(r.subject_id, r.verb, r.object_id) for r in forward.collect()}
    b = {(r.subject_id, flip[r.verb], r.object_id) for r in backward.collect()}
    assert f == b and len(f) == 4


lists = st.lists(st.integers(min_value=1, max_value=12), max_size=8)


def test_surrogate_ids_depend_on_the_key_only(spark):
    from followscope.operators.snapshots import assign_ids

    # F3 repeats two of F1's keys with other lists, so there are six keys.
    log = snapshot_frame(spark, F1 + F3)
    # The same records under other load ids (another arrival order).
    reordered = log.withColumn("load_id", F.lit(100) - F.col("load_id"))
    a = {(r.account_id, r.added_dt): r.snapshot_id for r in assign_ids(clean_snapshots(log)).collect()}
    b = {(r.account_id, r.added_dt): r.snapshot_id for r in assign_ids(clean_snapshots(reordered)).collect()}
    assert a == b
    assert len(set(a.values())) == len(a) == 6


def test_bucketed_ordering_matches_a_plain_sort(spark):
    import random

    from followscope.operators.snapshots import snapshot_sequence

    # Made-up polling instants: one busy account polled every few minutes,
    # with quiet hours and days, and a quiet account polled twice.
    rng = random.Random(7)
    times = sorted({d(1, rng.uniform(0, 72)) for _ in range(300)})
    keys = [(1, t) for t in times] + [(2, d(1)), (2, d(5))]
    df = spark.createDataFrame(keys, "account_id bigint, added_dt timestamp")
    got = {
        (r.account_id, r.added_dt): (r.prev_dt, r.next_dt, r.seq)
        for r in snapshot_sequence(df).collect()
    }
    want = {}
    for account in (1, 2):
        mine = sorted(utc(t) for a, t in keys if a == account)
        for i, t in enumerate(mine):
            want[(account, t)] = (
                mine[i - 1] if i > 0 else None,
                mine[i + 1] if i + 1 < len(mine) else None,
                i + 1,
            )
    assert got == want


def test_as_of_lookup_matches_brute_force(spark):
    import random

    from followscope.operators.lookups import asof_before

    # Made-up snapshot instants and probes, some probes exactly on a snapshot
    # instant (which must not match itself), some before any snapshot.
    rng = random.Random(11)
    snaps = sorted({(a, d(1, rng.uniform(0, 96))) for a in (1, 2) for _ in range(60)})
    probes = [(a, t) for a, t in rng.sample(snaps, 15)] + [
        (a, d(1, rng.uniform(-5, 100))) for a in (1, 2, 3) for _ in range(15)
    ]
    keys = spark.createDataFrame(snaps, "account_id bigint, added_dt timestamp")
    p = spark.createDataFrame(probes, "account_id bigint, probe_dt timestamp")
    got = {(r.account_id, r.probe_dt): r.match_dt for r in asof_before(p, keys).collect()}
    want = {}
    for a, t in probes:
        earlier = [utc(s) for b, s in snaps if b == a and s < t]
        want[(a, utc(t))] = max(earlier) if earlier else None
    assert got == want


def test_difference_as_of_two_instants_and_dormant_accounts(spark):
    from followscope.operators import changes as chg
    from followscope.operators import snapshots as snap

    # Made-up polls of two accounts; follower 2 leaves and comes back in between.
    clean = snapshot_frame(
        spark,
        [
            (1, 7, [1, 2], [9], d(1)),
            (2, 7, [1], [9], d(2)),
            (3, 7, [2, 3, 3], [9], d(4)),
            (4, 8, [1], [], d(3)),
        ],
    )
    at = lambda day: F.lit(d(day))
    diff = lambda a, b: {
        (r.account_id, r.subject_id, r.verb, r.object_id) for r in chg.diff_snapshots(clean, snap.pairs_as_of(clean, at(a), at(b))).collect()
    }
    assert diff(1, 5) == {(7, 1, "unfollow", 7), (7, 3, "follow", 7)}
    assert diff(5, 1) == {(7, 1, "follow", 7), (7, 3, "unfollow", 7)}
    assert diff(4, 5) == set()
    found = [(r.account_id, r.follower_count, r.friend_count) for r in snap.dormant_accounts(clean, at(4)).collect()]
    assert found == [(8, 1, 0)]


def random_log(spark, seed):
    """Made-up polls of one account with long lists and two with short ones, an emptied list among them."""
    rng = random.Random(seed)
    rows = []
    for account, most in ((1, 300), (2, 4), (3, 1)):
        for n in range(1, 9):
            members = lambda: [] if n == 5 else rng.sample(range(10, 10 + 2 * most), rng.randint(0, most))
            rows.append((len(rows), account, members(), members(), d(n)))
    return snapshot_frame(spark, rows)


def test_long_lists_are_compared_in_parts(spark):
    log = random_log(spark, 1)
    cut = place(log, part_members=20)
    longest = cut.select("account_id", "part", F.size("followers").alias("n")).collect()
    assert max(r.n for r in longest) < 60 and len({r.part for r in longest if r.account_id == 1}) > 10
    assert {r.part for r in longest if r.account_id > 1} == {0}
    want = rows_of(derive_events(log))
    assert want and rows_of(derive_events(log, part_members=20)) == want


def test_net_changes_of_the_log_equal_those_of_the_lists(spark):
    log = random_log(spark, 2)
    rng = random.Random(3)
    pairs = {(a, *sorted(rng.sample([d(n) for n in range(1, 9)], 2))) for a in (1, 2, 3) for _ in range(8)}
    pairs = spark.createDataFrame(sorted(pairs), "account_id bigint, prev_dt timestamp, added_dt timestamp")
    want = rows_of(diff_snapshots(log, pairs).select(*CHANGE_COLUMNS))
    assert want and rows_of(net_changes(derive_events(log), pairs).select(*CHANGE_COLUMNS)) == want
