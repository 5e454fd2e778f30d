"""As-of lookups: for each probe instant, the latest snapshot of the same account before it.

Spark has no as-of join. Probes and snapshot keys are unioned and ordered
inside (account, UTC hour) buckets; the latest key of earlier hours comes
from a per-(account, hour) summary. A heavily polled account therefore
spreads over its polling hours instead of landing in one task, and every step
is a window or an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followscope.functions.time import hour_bucket
from followscope.operators.snapshots import KEY, clean_at, winning_keys, with_id_sets
from followscope.sources.landed import stamp_sql


def asof_before(
    probes: DataFrame,
    keys: DataFrame,
    probe_time: str = "probe_dt",
    strict: bool = True,
) -> DataFrame:
    """Attach `match_dt`: the greatest keys.added_dt of the probe's account before its instant.

    probes: account_id, `probe_time` and any other columns (kept as they are).
    keys: account_id, added_dt (distinct). With `strict`, a key exactly at the
    probe instant does not match; otherwise it does. No match gives null.
    """
    t_type = probes.schema[probe_time].dataType
    cols = probes.columns
    tagged_probes = probes.select(
        "account_id",
        F.col(probe_time).alias("t"),
        F.lit(0 if strict else 2).alias("ord"),
        F.lit(None).cast(keys.schema["added_dt"].dataType).alias("hit"),
        F.struct(*[F.col(c) for c in cols]).alias("probe"),
    )
    tagged_keys = keys.select(
        "account_id",
        F.col("added_dt").alias("t"),
        F.lit(1).alias("ord"),
        F.col("added_dt").alias("hit"),
        F.lit(None).cast(tagged_probes.schema["probe"].dataType).alias("probe"),
    )
    u = tagged_probes.unionByName(tagged_keys).withColumn(
        "bucket", hour_bucket(F.col("t"), t_type)
    )
    inside = Window.partitionBy("account_id", "bucket").orderBy("t", "ord").rowsBetween(
        Window.unboundedPreceding, 0
    )
    u = u.withColumn("in_bucket", F.last("hit", ignorenulls=True).over(inside))
    summary = u.groupBy("account_id", "bucket").agg(F.max("hit").alias("bucket_max"))
    earlier = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.select(
        "account_id", "bucket", F.max("bucket_max").over(earlier).alias("carry")
    )
    found = u.where(F.col("probe").isNotNull()).join(summary, ["account_id", "bucket"], "inner")
    return found.select(
        *[F.col("probe").getField(c).alias(c) for c in cols],
        F.coalesce("in_bucket", "carry").alias("match_dt"),
    )


def previous_snapshot(probes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each probe (account_id, probe_dt), the log's clean snapshot strictly before it.

    Snapshots are chosen by their keys, and only then are their lists read.
    Output: account_id, probe_dt, added_dt, followers, friends (sorted
    sets); all null when there is no earlier snapshot. Never crosses accounts.
    """
    winners = winning_keys(snapshots)
    matched = asof_before(probes.select("account_id", "probe_dt"), winners.select(*KEY))
    wanted = matched.select("account_id", F.col("match_dt").alias("added_dt")).distinct()
    found = clean_at(snapshots, winners, wanted).select(*KEY, "followers", "friends")
    lists = with_id_sets(found).withColumnRenamed("added_dt", "match_dt")
    return matched.join(lists, ["account_id", "match_dt"], "left").select(
        "account_id",
        "probe_dt",
        F.col("match_dt").alias("added_dt"),
        "followers",
        "friends",
    )


# Reference SQL (DuckDB dialect) for the as-of lookups, using DuckDB's ASOF JOIN.
_CLEAN = """
WITH valid AS (
  SELECT * FROM snapshots
  WHERE followers IS NOT NULL AND friends IS NOT NULL
    AND len(list_filter(followers, lambda x: x IS NULL)) = 0
    AND len(list_filter(friends, lambda x: x IS NULL)) = 0
),
clean AS (
  SELECT account_id, added_dt, list_sort(list_distinct(followers)) AS followers,
         list_sort(list_distinct(friends)) AS friends
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY account_id, added_dt ORDER BY load_id) = 1
)
"""

PREVIOUS_SNAPSHOT_SQL = _CLEAN + f""",
readable AS (
  SELECT DISTINCT id, {stamp_sql('observed_dt')} AS observed_dt FROM profiles
  WHERE id IS NOT NULL AND {stamp_sql('observed_dt')} IS NOT NULL
)
SELECT p.id, p.observed_dt, s.added_dt, s.followers, s.friends
FROM readable p ASOF LEFT JOIN clean s ON p.id = s.account_id AND p.observed_dt > s.added_dt
"""

SQL_PREVIOUS_SNAPSHOT_SQL = _CLEAN + """
SELECT p.account_id, p.added_dt AS probe_dt, s.added_dt, s.followers, s.friends
FROM clean p ASOF JOIN clean s ON p.account_id = s.account_id AND p.added_dt > s.added_dt
"""
