"""The unfollow forecast, judged on held-out windows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from followscope.operators.changes import derive_events
from followscope.operators.forecast import unfollow_forecast
from followscope.operators.reports import follow_spans
from followscope.operators.snapshots import clean_snapshots
from followscope.sources.tables import read_table
from tests.conftest import data_dir


def test_scores_beat_a_constant_rate_on_the_next_window(spark):
    log = read_table(spark, data_dir("sf0.1"), "snapshots")
    clean = clean_snapshots(log)
    # Hold out each account's latest snapshot: train on everything before it.
    latest = clean.groupBy("account_id").agg(F.max("added_dt").alias("latest_dt"))
    history = clean.join(latest, "account_id").where(F.col("added_dt") < F.col("latest_dt")).drop("latest_dt")
    scores = unfollow_forecast(follow_spans(history, derive_events(history)))
    outcome = (
        derive_events(clean)
        .join(latest, "account_id")
        .where((F.col("event_end_dt") == F.col("latest_dt")) & (F.col("relation") == "follower"))
        .where(F.col("verb") == "unfollow")
        .select("account_id", F.col("subject_id").alias("member_id"), F.lit(1).alias("left"))
    )
    judged = scores.join(outcome, ["account_id", "member_id"], "left").select("score", F.coalesce("left", F.lit(0)).alias("left"))
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = lambda p: F.avg(-F.when(F.col("left") == 1, F.log(bounded(p))).otherwise(F.log(1 - bounded(p))))
    totals = judged.agg(
        F.min("score").alias("least"), F.max("score").alias("most"), F.avg("left").alias("rate"), loss(F.col("score")).alias("model")
    ).first()
    assert 0.0 < totals.least and totals.most <= 1.0
    rate = min(max(totals.rate, 1e-6), 1 - 1e-6)
    constant = -(totals.rate * math.log(rate) + (1 - totals.rate) * math.log(1 - rate))
    # The constant baseline even knows the held-out rate; the model, which
    # never sees the outcome, must still do at least as well.
    assert totals.model <= constant
