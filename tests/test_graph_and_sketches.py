"""Graph jobs and sketches against exact computations on small inputs."""

from __future__ import annotations

import numpy as np
import pytest

from followscope import jobs
from followscope.operators.graph import connected_components, graph_edges, label_propagation, pagerank
from followscope.operators.sketches import approx_follower_overlap
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def as_of_edges(spark):
    return graph_edges(jobs.follow_edges_as_of(spark, data_dir("sf0.001"))).cache()


def test_pagerank_matches_the_linear_solution(spark, as_of_edges):
    edges = [(r.src, r.dst) for r in as_of_edges.collect()]
    ids = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    m = np.zeros((n, n))
    for s, t in edges:
        m[index[t], index[s]] += 1.0 / out[index[s]]
    dangling = (out == 0).astype(float)
    # r = 0.15/n + 0.85 * (M r + (dangling . r) / n)
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r.vertex_id: r.rank for r in pagerank(as_of_edges).collect()}
    assert len(got) == n
    worst = max(abs(got[v] - exact[index[v]]) / exact[index[v]] for v in ids)
    assert worst < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_components_match_union_find(spark, as_of_edges):
    edges = [(r.src, r.dst) for r in as_of_edges.collect()]
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members: dict[int, list[int]] = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    got = {r.vertex_id: r.component_id for r in connected_components(as_of_edges).collect()}
    assert got == want


def test_communities_stay_inside_components(spark, as_of_edges):
    comp = {r.vertex_id: r.component_id for r in connected_components(as_of_edges).collect()}
    lab = {r.vertex_id: r.community_id for r in label_propagation(as_of_edges).collect()}
    assert set(lab) == set(comp)
    assert all(comp[v] == comp.get(lab[v], comp[v]) for v in lab)


def test_distinct_follower_estimates_are_close(spark):
    folder = data_dir("sf0.01")
    from followscope.operators.snapshots import clean_snapshots
    from followscope.sources.tables import read_table
    from pyspark.sql import functions as F

    clean = clean_snapshots(read_table(spark, folder, "snapshots"))
    exact = {
        r.account_id: r.n
        for r in clean.select("account_id", F.explode("followers").alias("m"))
        .groupBy("account_id").agg(F.count_distinct("m").alias("n")).collect()
    }
    got = {r.account_id: r.estimate for r in jobs.approx_distinct_followers(spark, folder).collect()}
    assert set(got) == set(clean.select("account_id").distinct().toPandas().account_id)
    for account, estimate in got.items():
        truth = exact.get(account, 0)
        if truth < 100:
            assert estimate == truth
        else:
            assert abs(estimate - truth) <= 0.05 * truth


def test_distinct_followers_are_exact_until_the_sketch_is_full(spark):
    from followscope.operators.sketches import approx_distinct_followers

    rows = [(k, list(range(1000 * k))) for k in range(11)] + [(10, list(range(5000, 12_000)))]
    clean = spark.createDataFrame(rows, "account_id bigint, followers array<bigint>")
    got = {r.account_id: r.estimate for r in approx_distinct_followers(clean).collect()}
    assert got == {k: 1000.0 * k for k in range(10)} | {10: 12_000.0}


def test_similar_audiences_are_found_and_scored(spark):
    # Made-up audiences: account k follows ids [10k, 10k + 60); neighbours
    # overlap strongly, distant accounts not at all.
    rows = [(k, list(range(10 * k, 10 * k + 60)), []) for k in range(1, 30)]
    latest = spark.createDataFrame(rows, "account_id bigint, followers array<bigint>, friends array<bigint>")
    sets = {k: set(f) for k, f, _ in rows}
    got = {(r.account_a, r.account_b): r.jaccard for r in approx_follower_overlap(latest).collect()}
    for a in sets:
        for b in sets:
            if a < b:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j >= 0.5:
                    assert (a, b) in got
                if (a, b) in got:
                    assert j >= 0.3 and abs(got[(a, b)] - j) <= 0.15 * j


def test_quantiles_fall_within_the_rank_window(spark):
    folder = data_dir("sf0.01")
    counts = sorted(len(r.followers) for r in jobs.latest_snapshot(spark, folder).collect())
    n = len(counts)
    for r in jobs.approx_size_quantiles(spark, folder).collect():
        lo, hi = r.quantile * n - 0.01 * n, r.quantile * n + 0.01 * n
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.follower_count]
        assert any(np.floor(lo) <= k <= np.ceil(hi) for k in ranks)


def test_long_path_is_one_component(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(300)], "src bigint, dst bigint")
    assert {r.component_id for r in connected_components(path).collect()} == {0}


def test_communities_of_small_graphs(spark):
    # Made-up graphs: a star, and two groups of six joined by one edge.
    star = spark.createDataFrame([(i, 100) for i in range(12)], "src bigint, dst bigint")
    assert len({r.community_id for r in label_propagation(star).collect()}) == 1
    group = lambda at: [(a, b) for a in range(at, at + 6) for b in range(a + 1, at + 6)]
    two = spark.createDataFrame([*group(0), *group(10), (0, 10)], "src bigint, dst bigint")
    found = {r.vertex_id: r.community_id for r in label_propagation(two).collect()}
    assert len({found[i] for i in range(6)}) == len({found[i] for i in range(10, 16)}) == 1 and found[0] != found[10]


def test_most_accounts_share_a_community_with_a_neighbour(spark, as_of_edges):
    labels = {r.vertex_id: r.community_id for r in label_propagation(as_of_edges).collect()}
    beside = set()
    for r in as_of_edges.collect():
        if labels[r.src] == labels[r.dst]:
            beside |= {r.src, r.dst}
    assert len(beside) > 0.9 * len(labels)
