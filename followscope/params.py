"""Default parameters of the packaged jobs, and the exact median used to split a log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cut-off instants used by the packaged lookups.
BEFORE_2024 = datetime(2024, 1, 1, tzinfo=timezone.utc)
AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)
# Accounts without a snapshot since then count as dormant.
DORMANT_SINCE = datetime(2024, 3, 1, tzinfo=timezone.utc)
# A polling gap longer than this leaves changes only loosely dated.
GAP_HOURS = 8 * 24


def exact_median(df: DataFrame, column: str) -> int | None:
    """The lower median of a column of distinct integers, computed exactly.

    An approximate percentile (rank error below n / 10^6) gives a guess;
    one count fixes its rank and a small ordered take over the few values
    between the guess and the true median corrects it. No column is ever
    collected whole.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    k = (n + 1) // 2
    guess = values.agg(F.percentile_approx("v", 0.5, 1_000_000)).first()[0]
    below = values.where(F.col("v") <= guess).count()
    if below > k:
        m = below - k
        corrected = (
            values.where(F.col("v") < guess).orderBy(F.col("v").desc()).limit(m)
            .agg(F.min("v")).first()[0]
        )
        return int(corrected)
    if below < k:
        m = k - below
        corrected = (
            values.where(F.col("v") > guess).orderBy("v").limit(m).agg(F.max("v")).first()[0]
        )
        return int(corrected)
    return int(guess)
