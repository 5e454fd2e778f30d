"""The incremental store: late arrival, reruns, partition rewrites, and the batch laws."""

from __future__ import annotations

import itertools
import os
import uuid
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from followscope import jobs
from followscope.operators.changes import derive_events
from followscope.operators.snapshots import winning_keys
from followscope.sources.tables import read_table
from tests.compare import norm, rows_of, same_rows
from tests.conftest import data_dir
from tests.fixtures import  utc


def test_applying_the_second_half_equals_the_batch_log(spark):
    folder = data_dir("sf0.001")
    got = rows_of(jobs.apply_snapshots(spark, folder))
    want = rows_of(derive_events(read_table(spark, folder, "snapshots")))
    assert same_rows(got, want) is None


def test_the_maintained_log_replays_to_the_latest_snapshots(spark):
    result = jobs.verify_change_log(spark, data_dir("sf0.001")).collect()
    assert result and all(r.consistent for r in result)


def brute_force_late(keys):
    """Walk the keys in arrival order with plain Python sets."""
    arrived = defaultdict(list)
    out = set()
    for account, t, _ in sorted(keys, key=lambda k: k[2]):
        seen = arrived[account]
        if any(x > t for x in seen):
            prev = max((x for x in seen if x < t), default=None)
            nxt = min(x for x in seen if x > t)
            out.add((account, t, prev, nxt))
        seen.append(t)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_snapshots_match_a_walk_in_arrival_order(spark, scale):
    folder = data_dir(scale)
    keys = [tuple(r) for r in winning_keys(read_table(spark, folder, "snapshots")).collect()]
    got = {tuple(r) for r in jobs.repair_late_snapshots(spark, folder).collect()}
    assert got == brute_force_late(keys)
    assert got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_straddling_rows_match_brute_force(spark, scale):
    folder = data_dir(scale)
    log = read_table(spark, folder, "snapshots")
    from followscope.params import exact_median

    cut = exact_median(log, "load_id")
    keys = winning_keys(log).collect()
    new = defaultdict(list)
    for r in keys:
        if r.load_id > cut:
            new[r.account_id].append(r.added_dt)
    store_changes, _, _ = jobs._store_and_new(spark, folder)
    want = {
        tuple(r)
        for r in store_changes.collect()
        if any(r.event_start_dt < t < r.event_end_dt for t in new[r.account_id])
    }
    got = {tuple(r) for r in jobs.straddling_events(spark, folder).collect()}
    assert got == want
    kept = {tuple(r) for r in jobs.delete_straddling_events(spark, folder).collect()}
    assert kept == {tuple(r) for r in store_changes.collect()} - want


def newest_of(snapshots):
    newest = {}
    for r in snapshots.collect():
        newest[r.account_id] = max(newest.get(r.account_id, r), r, key=lambda x: x.added_dt)
    return sorted((tuple(norm(v) for v in r) for r in newest.values()), key=repr)
