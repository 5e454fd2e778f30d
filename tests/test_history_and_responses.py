"""Compact history, truncated lists and raw responses against plain-Python versions."""

from __future__ import annotations

import json
import os
import uuid
from collections import defaultdict

import pytest

from followscope import jobs
from followscope.operators.changes import changes_of_clean
from followscope.operators.snapshots import clean_snapshots, with_id_sets
from followscope.schemas import RESPONSES
from followscope.sources.tables import read_table
from tests.compare import rows_of, same_rows
from tests.conftest import data_dir


def clean_by_account(spark, folder):
    clean = with_id_sets(clean_snapshots(read_table(spark, folder, "snapshots")))
    found = defaultdict(list)
    for r in clean.orderBy("added_dt").collect():
        found[r.account_id].append((r.added_dt, set(r.followers), set(r.friends)))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mended_changes_match_a_walk_over_each_account(spark, scale):
    folder = data_dir(scale)
    want = []
    for account, snapshots in clean_by_account(spark, folder).items():
        for at, relation in ((1, "follower"), (2, "friend")):
            lists = [(s[0], s[at]) for s in snapshots]
            kept = []
            for i, (t, ids) in enumerate(lists):
                if 0 < i < len(lists) - 1:
                    old = lists[i - 1][1]
                    missing = old - ids
                    back = missing & lists[i + 1][1]
                    if len(old) >= 10 and 2 * len(missing) >= len(old) and 10 * len(back) >= 9 * len(missing):
                        continue
                kept.append((t, ids))
            for (t0, old), (t1, new) in zip(kept, kept[1:]):
                for verb, members in (("follow", new - old), ("unfollow", old - new)):
                    for m in members:
                        s, o = (m, account) if relation == "follower" else (account, m)
                        want.append((account, relation, s, verb, o, t0, t1))
    assert same_rows(rows_of(jobs.mend_truncated_lists(spark, folder)), sorted(want, key=repr)) is None


def response_frame(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], RESPONSES)


def page(relation, arrived, number, last, ids, name="ann", at="2014-01-03T09:00:00Z"):
    """A made-up response holding one id page."""
    body = {"screen_name": name, "added_dt": at, "page": number, "is_last": last, "ids": ids}
    return arrived, f"{relation}_ids", json.dumps(body)


def profile(arrived, account, name, at="2014-01-03T08:00:00Z"):
    """A made-up profile response."""
    return arrived, "profile", json.dumps({"id": account, "screen_name": name, "observed_dt": at})


def brute_complete(pages):
    """Check both lists at every arrival with plain sets."""
    for t in sorted({p.arrived_dt for p in pages}):
        done = []
        for relation in ("follower", "friend"):
            seen = {(p.page, p.is_last, tuple(p.ids)) for p in pages if p.relation == relation and p.arrived_dt <= t}
            lasts = {p for p, last, _ in seen if last}
            numbers = sorted(p for p, *_ in seen)
            done.append(len(lasts) == 1 and numbers == list(range(max(lasts) + 1)))
        if all(done):
            return t
    return None
