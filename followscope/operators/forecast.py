"""Unfollow forecast: the chance that a current follower leaves before the next snapshot.

The model is a discrete-time hazard learned from past membership runs (see
`follow_spans`): of the followers who had stayed t snapshots, how many were
gone at the next one. Tenures are pooled into powers-of-two buckets and split
by whether the follower had left this account before; each account's own
churn, shrunk towards the overall rate, scales the hazard. Every step is an
aggregate or an equi-join over runs, so the model trains on the whole
history without exploding each snapshot's lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRIOR_STRENGTH = 20.0


def tenure_bucket(tenure: Column) -> Column:
    """0 for one snapshot, 1 for two or three, 2 for four to seven, and so on."""
    return F.floor(F.log2(tenure.cast("double"))).cast("int")


def _follower_runs(spans: DataFrame) -> DataFrame:
    runs = spans.where(F.col("relation") == "follower")
    order = Window.partitionBy("account_id", "member_id").orderBy("first_dt")
    return runs.withColumn("returned", F.row_number().over(order) > 1)


def hazard_table(spans: DataFrame) -> DataFrame:
    """Per (tenure bucket, returned): exposures, exits and the smoothed exit rate.

    A run of n snapshots exposes its follower at tenures 1..n (1..n-1 when
    the run is still open, as its last outcome is unknown) and, when closed,
    records one exit at tenure n.
    """
    runs = _follower_runs(spans)
    observed = F.when(F.col("open"), F.col("snapshots") - 1).otherwise(F.col("snapshots"))
    runs = runs.withColumn("observed", observed).where(F.col("observed") >= 1)
    top = tenure_bucket(F.col("observed"))
    exposures = runs.select(
        "returned", "observed", F.explode(F.sequence(F.lit(0), top)).alias("bucket")
    ).select(
        "returned",
        "bucket",
        (
            F.least(F.col("observed"), F.pow(F.lit(2), F.col("bucket") + 1) - 1)
            - F.pow(F.lit(2), F.col("bucket"))
            + 1
        ).alias("exposed"),
    )
    exits = runs.where(~F.col("open")).select(
        "returned", tenure_bucket(F.col("snapshots")).alias("bucket"), F.lit(1).alias("exit")
    )
    per = exposures.groupBy("returned", "bucket").agg(F.sum("exposed").alias("exposed")).join(
        exits.groupBy("returned", "bucket").agg(F.count(F.lit(1)).alias("exits")),
        ["returned", "bucket"],
        "left",
    ).fillna(0, ["exits"])
    return per.withColumn("rate", (F.col("exits") + 1.0) / (F.col("exposed") + 2.0))


def unfollow_forecast(spans: DataFrame) -> DataFrame:
    """Score each current follower (open follower run) by its chance of leaving next.

    The hazard table has one row per (tenure bucket, returned) pair - at most
    two per power of two of the longest run - so it is broadcast.
    """
    hazard = hazard_table(spans).select("returned", "bucket", "rate")
    runs = _follower_runs(spans)
    per_account = runs.groupBy("account_id").agg(
        F.sum(F.when(F.col("open"), F.col("snapshots") - 1).otherwise(F.col("snapshots"))).alias("exposed"),
        F.count(F.when(~F.col("open"), 1)).alias("exits"),
    )
    totals = per_account.agg(F.sum("exits"), F.sum("exposed")).first()
    base = ((totals[0] or 0) + 1.0) / ((totals[1] or 0) + 2.0)
    factors = per_account.select(
        "account_id",
        (
            (F.col("exits") + F.lit(PRIOR_STRENGTH * base))
            / ((F.col("exposed") + F.lit(PRIOR_STRENGTH)) * F.lit(base))
        ).alias("factor"),
    )
    current = runs.where(F.col("open")).select(
        "account_id",
        "member_id",
        F.col("snapshots").alias("tenure"),
        "returned",
        tenure_bucket(F.col("snapshots")).alias("bucket"),
    )
    scored = current.join(F.broadcast(hazard), ["returned", "bucket"], "left").join(
        factors, "account_id", "left"
    )
    score = F.least(F.lit(1.0), F.coalesce("rate", F.lit(0.5)) * F.coalesce("factor", F.lit(1.0)))
    return scored.select("account_id", "member_id", "tenure", "returned", score.alias("score"))
