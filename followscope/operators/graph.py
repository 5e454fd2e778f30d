"""Graph analytics over the observed follow graph, as iterative DataFrame jobs.

Iterations keep their state in DataFrames; each step's state is written as a
table (to the session's checkpoint folder) so a lost executor only replays the
work since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followscope.plans.workspace import new_run_folder


def _cut(df: DataFrame) -> DataFrame:
    """An iteration's state as a stored table: short plans, and a lost executor replays one step.

    A table has the size of its files. For a checkpoint Spark keeps the size estimated
    for its query, which for a join is the product of both sides: over the steps its
    digits double each time, until the driver is full of them.
    """
    path = new_run_folder(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def follower_overlap(latest: DataFrame) -> DataFrame:
    """Shared followers of every pair of tracked accounts that share at least one.

    Pairs are counted by a self-join of (account, follower) rows on the
    follower, keeping a < b; the partial aggregate on (a, b) combines them
    map-side. A follower shared by very many accounts makes a hot join key,
    which adaptive skew handling splits across tasks.
    """
    members = latest.select(
        "account_id", F.explode(F.array_distinct("followers")).alias("member_id")
    )
    sizes = latest.select(
        "account_id", F.size(F.array_distinct("followers")).cast("long").alias("n")
    )
    a = members.select(F.col("account_id").alias("account_a"), "member_id")
    b = members.select(F.col("account_id").alias("account_b"), "member_id")
    shared = (
        a.join(b, "member_id")
        .where(F.col("account_a") < F.col("account_b"))
        .groupBy("account_a", "account_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    na = sizes.select(F.col("account_id").alias("account_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("account_id").alias("account_b"), F.col("n").alias("nb"))
    out = shared.join(na, "account_a").join(nb, "account_b")
    union_size = F.col("na") + F.col("nb") - F.col("shared")
    return out.select(
        "account_a",
        "account_b",
        "shared",
        union_size.alias("union_size"),
        (F.col("shared") / union_size).alias("jaccard"),
    )


def graph_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) without self-loops, from subject/object columns."""
    return (
        edges.select(F.col("subject_id").alias("src"), F.col("object_id").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_iterations: int = 300,
) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to one.

    `edges`: distinct (src, dst) without self-loops. Iterates until no
    vertex's rank moves by more than `tolerance` of itself in one step; the
    remaining error is then below tolerance * damping / (1 - damping). Each
    step is a join of ranks to out-edges on src and a sum by dst (partial on
    the map side); one small aggregate per step (largest relative move and
    next dangling mass) reaches the driver. Every step's ranks are
    written, which keeps plans short and bounds recomputation after a
    lost executor to one step.
    """
    vertices = (
        edges.select(F.col("src").alias("vertex_id"))
        .union(edges.select(F.col("dst").alias("vertex_id")))
        .distinct()
    )
    vertices = _cut(vertices)
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(1.0))
    outdeg = edges.groupBy(F.col("src").alias("vertex_id")).agg(
        F.count(F.lit(1)).cast("double").alias("outdeg")
    )
    weighted = edges.join(
        outdeg.withColumnRenamed("vertex_id", "src"), "src"
    ).select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"))
    weighted = _cut(weighted)
    state = vertices.join(outdeg, "vertex_id", "left").select(
        "vertex_id",
        F.col("outdeg").isNull().alias("dangling"),
        F.lit(1.0 / n).alias("rank"),
    )
    state = _cut(state)
    dangling_mass = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for step in range(1, max_iterations + 1):
        contrib = (
            weighted.join(state.select(F.col("vertex_id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("vertex_id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        new_state = state.join(contrib, "vertex_id", "left").select(
            "vertex_id",
            "dangling",
            (
                F.lit(base)
                + F.lit(damping)
                * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling_mass / n))
            ).alias("rank"),
            F.col("rank").alias("old"),
        )
        new_state = _cut(new_state)
        moved, dangling_mass = new_state.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))),
        ).first()
        state = new_state.drop("old")
        if moved < tolerance:
            return state.select("vertex_id", "rank")
    raise RuntimeError(f"ranks still move by {moved:.3g} of themselves after {max_iterations} steps")


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge, distinct."""
    return (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex, named by its least vertex id, direction ignored.

    Alternates two steps until the edges stay as they are: every vertex links
    its larger neighbours, then its smaller ones, to the least vertex it knows.
    Long paths halve with each turn, so the number of turns grows with the
    logarithm of the graph, and in the end each vertex is linked straight to the
    least of its component. The number of edges never grows.
    """
    loops = edges.where("src = dst").select(F.col("src").alias("vertex_id"))
    links = _cut(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()
    )
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.select(F.col("hi").alias("v"), F.col("lo").alias("w")).union(links.select("lo", "hi"))
        least = both.groupBy("v").agg(F.min("w").alias("m")).select("v", F.least("v", "m").alias("m"))
        links = both.where("w > v").join(least, "v").select(F.col("w").alias("hi"), F.col("m").alias("lo")).distinct()
        least = links.groupBy("hi").agg(F.min("lo").alias("m"))
        links = _cut(
            links.join(least, "hi")
            .where("lo <> m")
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(least)
            .distinct()
        )
    roots = links.select(F.col("lo").alias("vertex_id")).union(loops).distinct()
    alone = roots.join(links.select(F.col("hi").alias("vertex_id")), "vertex_id", "left_anti")
    return links.select(F.col("hi").alias("vertex_id"), F.col("lo").alias("component_id")).union(
        alone.select("vertex_id", F.col("vertex_id").alias("component_id"))
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes, equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def label_propagation(edges: DataFrame, max_steps: int = 200) -> DataFrame:
    """Communities by label propagation on the undirected graph.

    Every vertex starts with its own id and adopts the label most common among
    its neighbours, unless its own is as common; other ties go to the least
    label. Only about half of the vertices, picked anew by hash, change in one
    step, so that neighbours do not swap labels forever. It ends when no vertex
    would change, and raises an error if that takes more than `max_steps`.
    Counting is an aggregate on (vertex, label), so high-degree vertices spread
    across tasks. Labels are joined by merging, so that none pass through the driver.
    """
    both = _cut(undirected(edges))
    labels = both.select(F.col("src").alias("vertex_id")).distinct().withColumn("community_id", F.col("vertex_id"))
    labels = _cut(labels)
    for step in range(1, max_steps + 1):
        own = labels.select(F.col("vertex_id").alias("dst"), F.col("community_id").alias("own")).hint("merge")
        votes = (
            both.join(labels.select(F.col("vertex_id").alias("src"), "community_id").hint("merge"), "src")
            .groupBy("dst", "community_id")
            .agg(F.count(F.lit(1)).alias("votes"))
            .join(own, "dst")
        )
        order = F.struct("votes", (F.col("community_id") == F.col("own")).alias("is_own"), (-F.col("community_id")).alias("neg"))
        best = votes.groupBy(F.col("dst").alias("vertex_id"), "own").agg((-F.max(order)["neg"]).alias("best"))
        turn = F.pmod(F.xxhash64("vertex_id", F.lit(step)), F.lit(2)) == 0
        moved = _cut(
            best.select(
                "vertex_id",
                F.when(turn, F.col("best")).otherwise(F.col("own")).alias("community_id"),
                (F.col("best") != F.col("own")).alias("unsettled"),
            )
        )
        labels = moved.drop("unsettled")
        if moved.where("unsettled").isEmpty():
            return labels
    raise RuntimeError(f"communities still change after {max_steps} steps")
