"""Approximate answers with stated error bounds: distinct counts, similar audiences, quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_followers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct followers each account has ever had.

    One theta sketch per account, large enough for the relative standard
    deviation `rsd`. It counts exactly until it is full (16,384 ids for 0.01),
    so small audiences are never off.
    """
    size = math.ceil(-2 * math.log2(rsd))
    members = clean.select("account_id", F.explode_outer("followers").alias("member_id"))
    sketch = F.theta_sketch_agg("member_id", size)
    return members.groupBy("account_id").agg(F.theta_sketch_estimate(sketch).cast("double").alias("estimate"))


def minhash_signatures(sets: DataFrame, column: str, hashes: int) -> DataFrame:
    """MinHash signature (`hashes` minima of seeded 64-bit hashes) of each row's id set."""
    return sets.select(
        "account_id",
        column,
        F.transform(
            F.sequence(F.lit(1), F.lit(hashes)),
            lambda i: F.array_min(F.transform(F.col(column), lambda m: F.xxhash64(i, m))),
        ).alias("sig"),
    )


def approx_follower_overlap(
    latest: DataFrame,
    bands: int = 40,
    rows: int = 3,
    min_jaccard: float = 0.4,
) -> DataFrame:
    """Pairs of accounts with strongly overlapping audiences, found by MinHash LSH.

    Signatures of `bands` x `rows` minima are cut into bands; accounts that
    agree on a whole band become candidates (with 40 bands of 3 rows a pair
    at Jaccard 0.5 is missed with probability below 0.005). Candidates are
    then scored exactly from their two follower sets, and those at or above
    `min_jaccard` are reported. No pair is compared unless it collides.
    """
    sets = latest.select(
        "account_id", F.array_distinct("followers").alias("ids")
    ).where(F.size("ids") > 0)
    sig = minhash_signatures(sets, "ids", bands * rows)
    banded = sig.select(
        "account_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "bucket"),
    )
    x = banded.select(F.col("account_id").alias("account_a"), "band", "bucket")
    y = banded.select(F.col("account_id").alias("account_b"), "band", "bucket")
    candidates = (
        x.join(y, ["band", "bucket"])
        .where(F.col("account_a") < F.col("account_b"))
        .select("account_a", "account_b")
        .distinct()
    )
    a = sets.select(F.col("account_id").alias("account_a"), F.col("ids").alias("ia"))
    b = sets.select(F.col("account_id").alias("account_b"), F.col("ids").alias("ib"))
    scored = candidates.join(a, "account_a").join(b, "account_b")
    shared = F.size(F.array_intersect("ia", "ib"))
    jaccard = shared / (F.size("ia") + F.size("ib") - shared)
    return scored.select("account_a", "account_b", jaccard.alias("jaccard")).where(
        F.col("jaccard") >= F.lit(min_jaccard)
    )


def approx_size_quantiles(
    counts: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of `follower_count` (rank error at most n / accuracy)."""
    qs = list(quantiles)
    row = counts.agg(
        F.percentile_approx("follower_count", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return row.select(
        F.posexplode("v").alias("i", "follower_count")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("follower_count").cast("long").alias("follower_count"),
    )
