"""Data-quality checks: the constraints of the stored schema, as reports of violating rows.

Parquet tables cannot enforce keys, NOT NULL or domains, so each check
returns the violating rows with a reason; sinks use them to quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followscope.functions.members import has_null_element, set_digest
from followscope.schemas import ACCOUNT_NAME_MAX, RELATIONS, SCREEN_NAME_MAX, VERBS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_unique(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keys identifying more than one distinct record.

    'snapshot_key': a snapshot key with differing follower or friend sets
    (identical replays are fine); 'account_id': an id on several rows (a
    missing id is a not-null violation, not a duplicate);
    'screen_name': a name held by several ids.
    """
    versions = (
        snapshots.where(F.col("followers").isNotNull() & F.col("friends").isNotNull())
        .select(
            "account_id",
            "added_dt",
            set_digest(F.col("followers")).alias("fd"),
            set_digest(F.col("friends")).alias("rd"),
        )
        .distinct()
        .groupBy("account_id", "added_dt")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(
            F.lit("snapshot_key").alias("check_name"),
            "account_id",
            "added_dt",
            F.lit(None).cast("string").alias("screen_name"),
            "versions",
        )
    )
    ids = (
        accounts.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(
            F.lit("account_id").alias("check_name"),
            F.col("id").alias("account_id"),
            F.lit(None).cast("timestamp").alias("added_dt"),
            F.lit(None).cast("string").alias("screen_name"),
            "versions",
        )
    )
    names = (
        accounts.where(F.col("screen_name").isNotNull())
        .groupBy("screen_name")
        .agg(F.count_distinct("id").alias("versions"))
        .where(F.col("versions") > 1)
        .select(
            F.lit("screen_name").alias("check_name"),
            F.lit(None).cast("long").alias("account_id"),
            F.lit(None).cast("timestamp").alias("added_dt"),
            "screen_name",
            "versions",
        )
    )
    return _union([versions, ids, names])


def check_not_null(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Missing required values, and lists holding null members (one row per list)."""
    snap_cols = ["load_id", "account_id", "followers", "friends", "added_dt"]
    acct_cols = ["id", "added_dt", "updated_dt"]

    def snap_problems():
        checks = [
            F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null value").alias("reason")))
            for c in snap_cols
        ] + [
            F.when(
                has_null_element(F.col(c)),
                F.struct(F.lit(c).alias("column_name"), F.lit("null element").alias("reason")),
            )
            for c in ("followers", "friends")
        ]
        return snapshots.select(
            F.lit("snapshots").alias("table_name"),
            "load_id",
            "account_id",
            F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p"),
        )

    def acct_problems():
        checks = [
            F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null value").alias("reason")))
            for c in acct_cols
        ]
        return accounts.select(
            F.lit("accounts").alias("table_name"),
            F.lit(None).cast("long").alias("load_id"),
            F.col("id").alias("account_id"),
            F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p"),
        )

    return _union([snap_problems(), acct_problems()]).select(
        "table_name", "load_id", "account_id", F.col("p.column_name").alias("column_name"),
        F.col("p.reason").alias("reason"),
    )


def check_domains(accounts: DataFrame, profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Over-long names (in code points, untrimmed) and unknown verbs or relations."""

    def too_long(df, table, id_col, column, limit):
        return df.where(F.char_length(column) > F.lit(limit)).select(
            F.lit(table).alias("table_name"),
            F.col(id_col).alias("id"),
            F.lit(column).alias("column_name"),
            F.char_length(column).cast("int").alias("length"),
        )

    def outside(column, allowed):
        return changes.where(~F.col(column).isin(*allowed) | F.col(column).isNull()).select(
            F.lit("changes").alias("table_name"),
            F.col("account_id").alias("id"),
            F.lit(column).alias("column_name"),
            F.lit(None).cast("int").alias("length"),
        )

    return _union(
        [
            too_long(accounts, "accounts", "id", "screen_name", SCREEN_NAME_MAX),
            too_long(accounts, "accounts", "id", "account_name", ACCOUNT_NAME_MAX),
            too_long(profiles, "profiles", "id", "screen_name", SCREEN_NAME_MAX),
            too_long(profiles, "profiles", "id", "name", ACCOUNT_NAME_MAX),
            outside("verb", VERBS),
            outside("relation", RELATIONS),
        ]
    )


# Reference SQL (DuckDB dialect) for the checks.
CHECK_UNIQUE_SQL = """
SELECT 'snapshot_key' AS check_name, account_id, added_dt, CAST(NULL AS VARCHAR) AS screen_name,
       count(DISTINCT (list_sort(list_distinct(list_transform(followers, lambda x: coalesce(CAST(x AS VARCHAR), 'null')))),
                       list_sort(list_distinct(list_transform(friends, lambda x: coalesce(CAST(x AS VARCHAR), 'null')))))) AS versions
FROM snapshots WHERE followers IS NOT NULL AND friends IS NOT NULL
GROUP BY account_id, added_dt HAVING versions > 1
UNION ALL
SELECT 'account_id', id, NULL, NULL, count(*) FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'screen_name', NULL, NULL, screen_name, count(DISTINCT id) FROM accounts
WHERE screen_name IS NOT NULL GROUP BY screen_name HAVING count(DISTINCT id) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'snapshots' AS table_name, load_id, account_id, c.column_name, c.reason
FROM snapshots, (
  SELECT 'load_id' AS column_name, 'null value' AS reason UNION ALL SELECT 'account_id', 'null value'
  UNION ALL SELECT 'followers', 'null value' UNION ALL SELECT 'friends', 'null value'
  UNION ALL SELECT 'added_dt', 'null value' UNION ALL SELECT 'followers', 'null element'
  UNION ALL SELECT 'friends', 'null element') c
WHERE (c.reason = 'null value' AND CASE c.column_name
         WHEN 'load_id' THEN load_id IS NULL WHEN 'account_id' THEN account_id IS NULL
         WHEN 'followers' THEN followers IS NULL WHEN 'friends' THEN friends IS NULL
         ELSE added_dt IS NULL END)
   OR (c.reason = 'null element' AND CASE c.column_name
         WHEN 'followers' THEN len(list_filter(followers, lambda x: x IS NULL)) > 0
         ELSE len(list_filter(friends, lambda x: x IS NULL)) > 0 END)
UNION ALL
SELECT 'accounts', NULL, id, 'id', 'null value' FROM accounts WHERE id IS NULL
UNION ALL
SELECT 'accounts', NULL, id, 'added_dt', 'null value' FROM accounts WHERE added_dt IS NULL
UNION ALL
SELECT 'accounts', NULL, id, 'updated_dt', 'null value' FROM accounts WHERE updated_dt IS NULL
"""

CHECK_DOMAINS_SQL = """
SELECT 'accounts' AS table_name, id, 'screen_name' AS column_name, CAST(length(screen_name) AS INTEGER) AS length
FROM accounts WHERE length(screen_name) > 128
UNION ALL SELECT 'accounts', id, 'account_name', CAST(length(account_name) AS INTEGER) FROM accounts WHERE length(account_name) > 256
UNION ALL SELECT 'profiles', id, 'screen_name', CAST(length(screen_name) AS INTEGER) FROM profiles WHERE length(screen_name) > 128
UNION ALL SELECT 'profiles', id, 'name', CAST(length(name) AS INTEGER) FROM profiles WHERE length(name) > 256
UNION ALL SELECT 'changes', account_id, 'verb', NULL FROM changes WHERE verb IS NULL OR verb NOT IN ('follow', 'unfollow')
UNION ALL SELECT 'changes', account_id, 'relation', NULL FROM changes WHERE relation IS NULL OR relation NOT IN ('follower', 'friend')
"""
