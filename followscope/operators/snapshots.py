"""The snapshot log: validity, deduplication and ordering of snapshots.

A snapshot is keyed by (account_id, added_dt). The log may hold invalid
records (a null list or a null element), replays (a later record with the
same key and the same sets) and conflicts (same key, different sets). The
*clean* snapshots are, per key, the valid record with the least load_id.

Ordering snapshots inside an account is done without putting a whole account
into one task: keys are first ordered inside (account, UTC hour) buckets, and
the link across buckets comes from a small per-bucket summary, so a heavily
polled account spreads over as many tasks as it has polling hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followscope.functions.members import has_null_element, id_set, set_digest
from followscope.functions.time import hour_bucket

KEY = ["account_id", "added_dt"]
#: Two independent hashes of both lists of a snapshot; snapshots that agree in them have the same members.
LIST_HASHES = ["h64", "h32"]


def is_valid(followers: Column | None = None, friends: Column | None = None) -> Column:
    """True for a record whose two lists are present and hold no null element."""
    followers = F.col("followers") if followers is None else followers
    friends = F.col("friends") if friends is None else friends
    return (
        followers.isNotNull()
        & friends.isNotNull()
        & ~has_null_element(followers)
        & ~has_null_element(friends)
    )


def invalid_reason() -> Column:
    """Why a snapshot record is invalid, or null when it is valid."""
    return (
        F.when(F.col("followers").isNull(), F.lit("null followers"))
        .when(F.col("friends").isNull(), F.lit("null friends"))
        .when(
            has_null_element(F.col("followers")) | has_null_element(F.col("friends")),
            F.lit("null element"),
        )
    )


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per (account_id, added_dt), the valid record with the least load_id.

    The winning load_id per key comes from a partial (map-side) aggregate,
    so any number of replays of one key collapse before the shuffle. Lists
    keep their stored order and repeats.
    """
    valid = snapshots.where(is_valid())
    winners = valid.groupBy(*KEY).agg(F.min("load_id").alias("load_id"))
    return record_join(valid, winners, "left_semi")


def record_join(records: DataFrame, keyed: DataFrame, how: str) -> DataFrame:
    """Join on (account_id, added_dt, load_id), where a missing load_id matches a missing one.

    Snapshots landed outside the log carry no load_id yet.
    """
    r = (
        keyed.withColumnRenamed("account_id", "_a")
        .withColumnRenamed("added_dt", "_t")
        .withColumnRenamed("load_id", "_l")
    )
    cond = [
        records["account_id"] == r["_a"],
        records["added_dt"] == r["_t"],
        records["load_id"].eqNullSafe(r["_l"]),
    ]
    joined = records.join(r, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop("_a", "_t", "_l")


def fingerprints(snapshots: DataFrame) -> DataFrame:
    """Every record without its lists: keys, why it is invalid (if it is) and a digest of both sets."""
    return snapshots.select(
        "load_id",
        *KEY,
        invalid_reason().alias("reason"),
        F.struct(set_digest(F.col("followers")).alias("follower_set"), set_digest(F.col("friends")).alias("friend_set")).alias("sets"),
    )


def accepted_keys(records: DataFrame, status: DataFrame) -> DataFrame:
    """Key and load_id of the accepted ones of `fingerprints`, with the size of the larger of both sets as `members`.

    The hashes of both sets follow; records without a load id, of which a key may have several, have none.
    """
    accepted = record_join(records, status.where(F.col("status") == "accepted"), "left_semi")
    hashes = [F.when(F.col("load_id").isNotNull(), made("sets")).cast("long").alias(h) for h, made in zip(LIST_HASHES, (F.xxhash64, F.hash), strict=True)]
    return accepted.select(*KEY, "load_id", F.greatest("sets.follower_set.n", "sets.friend_set.n").alias("members"), *hashes)


def judge(records: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Status of every record of `fingerprints`: accepted, replay, conflict or invalid (with a reason).

    Of a key's valid records the one with the least load_id is accepted; the
    others are compared with it. A key that is already among the `stored` ones
    (keys, load_id and sets) is decided by that record. Callers with a folder
    write the fingerprints first, so that the lists are read only once.
    """
    valid = records.where(F.col("reason").isNull())
    record = F.struct(F.col("load_id").isNull().alias("landed"), "load_id", "sets")
    first = valid.groupBy(*KEY).agg(F.min(record).alias("first"))
    if stored is not None:
        kept = stored.select(*KEY, record.alias("kept"))
        first = first.join(kept, KEY, "left").select(*KEY, F.coalesce("kept", "first").alias("first"))
    same_id, same_sets = F.col("load_id") == F.col("first.load_id"), F.col("sets") == F.col("first.sets")
    # Landed snapshots have no load id; those with the sets of the accepted one are that one.
    landed = F.col("load_id").isNull() & F.col("first.load_id").isNull() & same_sets
    status = F.when(same_id | landed, "accepted").when(same_sets, "replay").otherwise("conflict")
    judged = valid.join(first, KEY).select("load_id", *KEY, status.alias("status"), "reason")
    invalid = records.where(F.col("reason").isNotNull())
    return judged.unionByName(invalid.select("load_id", *KEY, F.lit("invalid").alias("status"), "reason"))


def quarantine_snapshots(snapshots: DataFrame) -> DataFrame:
    """Status of every record of a snapshot log; only keys and digests are shuffled, never lists."""
    return judge(fingerprints(snapshots))


def dedupe_snapshot_log(snapshots: DataFrame) -> DataFrame:
    """The accepted records with all columns unchanged: one per key."""
    return clean_snapshots(snapshots).select(
        "load_id", "account_id", "followers", "friends", "added_dt"
    )


def _bucket(df: DataFrame, column: str = "added_dt") -> Column:
    return hour_bucket(F.col(column), df.schema[column].dataType)


def snapshot_sequence(keys: DataFrame) -> DataFrame:
    """Order the snapshot keys of every account.

    Input: distinct (account_id, added_dt), plus any columns to carry along.
    Output adds prev_dt and next_dt
    (the neighbouring keys of the same account, null at the ends) and seq,
    the 1-based position of the snapshot in its account.

    Keys are ordered inside (account, UTC hour) buckets; a per-bucket summary
    (one row per account and polling hour, so at most one per hour of the
    time span) links each bucket to the previous and next non-empty one and
    carries the count of earlier snapshots.
    """
    k = keys.withColumn("bucket", _bucket(keys))
    in_bucket = Window.partitionBy("account_id", "bucket").orderBy("added_dt")
    k = (
        k.withColumn("prev_in", F.lag("added_dt").over(in_bucket))
        .withColumn("next_in", F.lead("added_dt").over(in_bucket))
        .withColumn("pos_in", F.row_number().over(in_bucket))
    )
    summary = k.groupBy("account_id", "bucket").agg(
        F.min("added_dt").alias("first_dt"),
        F.max("added_dt").alias("last_dt"),
        F.count(F.lit(1)).alias("n"),
    )
    across = Window.partitionBy("account_id").orderBy("bucket")
    summary = summary.select(
        "account_id",
        "bucket",
        F.lag("last_dt").over(across).alias("carry_prev"),
        F.lead("first_dt").over(across).alias("carry_next"),
        (
            F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1))
        ).alias("before"),
    )
    extra = [c for c in keys.columns if c not in ("account_id", "added_dt")]
    return k.join(summary, ["account_id", "bucket"], "inner").select(
        "account_id",
        "added_dt",
        *extra,
        F.coalesce("prev_in", "carry_prev").alias("prev_dt"),
        F.coalesce("next_in", "carry_next").alias("next_dt"),
        (F.coalesce(F.col("before"), F.lit(0)) + F.col("pos_in")).alias("seq"),
    )


def winning_keys(snapshots: DataFrame) -> DataFrame:
    """(account_id, added_dt, load_id) of every clean snapshot, without touching the lists' payload twice."""
    return (
        snapshots.where(is_valid())
        .groupBy(*KEY)
        .agg(F.min("load_id").alias("load_id"))
    )


def one_value(column: str) -> Column:
    """The value of a column in a group whose rows agree in it; null if they do not."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def sized_winning_keys(snapshots: DataFrame) -> DataFrame:
    """`winning_keys` with the length of the longest list found at the key as `members`, and hashes of the lists.

    The hashes depend on the order of the lists, and are null if the records of the key differ in them.
    """
    lists = (F.size("followers"), "followers", "friends")
    longest = F.greatest(F.size("followers"), F.size("friends"))
    hashes = {h: made(*lists).cast("long") for h, made in zip(LIST_HASHES, (F.xxhash64, F.hash), strict=True)}
    sized = snapshots.where(is_valid()).select(*KEY, "load_id", longest.alias("members"), *(made.alias(h) for h, made in hashes.items()))
    return sized.groupBy(*KEY).agg(F.min("load_id").alias("load_id"), F.max("members").alias("members"), *(one_value(h).alias(h) for h in LIST_HASHES))


def clean_at(snapshots: DataFrame, winners: DataFrame, keys: DataFrame) -> DataFrame:
    """The clean snapshots of a log with the given keys; the lists of no others are moved."""
    return record_join(snapshots.where(is_valid()), winners.join(keys, KEY, "left_semi"), "left_semi")


def consecutive_pairs(clean: DataFrame) -> DataFrame:
    """(account_id, prev_dt, added_dt) for every clean snapshot that has a predecessor."""
    seq = snapshot_sequence(clean.select(*KEY))
    return seq.where(F.col("prev_dt").isNotNull()).select(
        "account_id", "prev_dt", "added_dt"
    )


def latest_keys(clean: DataFrame, before: Column | None = None, inclusive: bool = True) -> DataFrame:
    """Per account, the greatest added_dt of its clean snapshots, optionally bounded above."""
    keys = clean.select(*KEY)
    if before is not None:
        keys = keys.where(
            F.col("added_dt") <= before if inclusive else F.col("added_dt") < before
        )
    return keys.groupBy("account_id").agg(F.max("added_dt").alias("added_dt"))


def with_id_sets(df: DataFrame) -> DataFrame:
    """Replace followers and friends by their distinct ids in ascending order."""
    return df.withColumn("followers", id_set(F.col("followers"))).withColumn(
        "friends", id_set(F.col("friends"))
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The most recent clean snapshot of every account in a log, lists as sorted sets."""
    return snapshot_at(snapshots, None)


def snapshot_at(snapshots: DataFrame, at: Column | None, inclusive: bool = True) -> DataFrame:
    """Each account's latest clean snapshot at or before `at` (strictly before if not inclusive).

    The records are chosen by their keys, and only then are their lists read.
    The cut-off is applied to the log before anything else, so it reaches
    every scan as a pushed-down Parquet filter.
    """
    if at is not None:
        snapshots = snapshots.where(
            F.col("added_dt") <= at if inclusive else F.col("added_dt") < at
        )
    last = winning_keys(snapshots).groupBy("account_id").agg(F.max(F.struct("added_dt", "load_id")).alias("last"))
    chosen = record_join(snapshots.where(is_valid()), last.select("account_id", "last.*"), "left_semi")
    return with_id_sets(chosen.select("account_id", "added_dt", "followers", "friends"))


def pairs_as_of(clean: DataFrame, one: Column, other: Column) -> DataFrame:
    """For each account, its snapshots as of two instants as a pair; none if either is missing or both are the same."""
    before = latest_keys(clean, one).withColumnRenamed("added_dt", "prev_dt")
    return before.join(latest_keys(clean, other), "account_id").where("prev_dt <> added_dt")


def dormant_accounts(clean: DataFrame, since: Column) -> DataFrame:
    """Accounts whose latest clean snapshot is older than `since`, with that snapshot's counts.

    The latest keys alone decide; only the dormant accounts' lists are read after that.
    """
    keys = latest_keys(clean).where(F.col("added_dt") < since)
    count = lambda ids: F.size(F.array_distinct(ids)).cast("bigint")
    return clean.join(keys, KEY, "left_semi").select(
        "account_id",
        F.col("added_dt").alias("last_dt"),
        count("followers").alias("follower_count"),
        count("friends").alias("friend_count"),
    )


def last_snapshot_time(clean: DataFrame, before: Column) -> DataFrame:
    """Time of each account's last clean snapshot strictly before `before`."""
    return latest_keys(clean, before, inclusive=False).withColumnRenamed(
        "added_dt", "last_dt"
    )


def select_snapshots(clean: DataFrame, accounts: DataFrame, before: Column) -> DataFrame:
    """Clean snapshots of directory accounts taken strictly before `before`."""
    ids = accounts.select(F.col("id").alias("account_id")).where(
        F.col("account_id").isNotNull()
    )
    return (
        clean.where(F.col("added_dt") < before)
        .join(ids, "account_id", "left_semi")
        .select("account_id", "added_dt", "load_id")
    )


def snapshot_sizes(clean: DataFrame) -> DataFrame:
    """Distinct follower and friend counts of every clean snapshot, and stored repeats."""
    fset = F.array_distinct("followers")
    rset = F.array_distinct("friends")
    return clean.select(
        "account_id",
        "added_dt",
        F.size(fset).cast("long").alias("follower_count"),
        F.size(rset).cast("long").alias("friend_count"),
        (
            F.size("followers") - F.size(fset) + F.size("friends") - F.size(rset)
        ).cast("long").alias("repeated_ids"),
        (
            F.array_contains("followers", F.col("account_id"))
            & F.array_contains("friends", F.col("account_id"))
        ).alias("self_follow"),
    )


def follower_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct followers of every clean snapshot of a log, counted before anything is moved."""
    count = F.size(F.array_distinct("followers")).cast("long").alias("follower_count")
    record = F.struct(F.col("load_id").isNull(), "load_id", count)
    return snapshots.where(is_valid()).groupBy(*KEY).agg(F.min(record).alias("first")).select(*KEY, "first.follower_count")


def snapshot_gaps(clean: DataFrame, min_gap_hours: float = 8 * 24) -> DataFrame:
    """Consecutive clean snapshots of one account further apart than `min_gap_hours`."""
    pairs = consecutive_pairs(clean)
    hours = (
        F.unix_micros("added_dt") - F.unix_micros("prev_dt")
    ).cast("double") / F.lit(3_600_000_000.0)
    return pairs.select(
        "account_id",
        F.col("prev_dt").alias("gap_start"),
        F.col("added_dt").alias("gap_end"),
        hours.alias("gap_hours"),
    ).where(F.col("gap_hours") > F.lit(float(min_gap_hours)))


def attach_window_bounds(snapshots: DataFrame) -> DataFrame:
    """For every load_id n: the instants of records n and n + 1, and whether they share an account.

    Two equi-joins on load_id (a unique key), so the work spreads evenly.
    """
    rows = snapshots.select("load_id", "account_id", "added_dt")
    nxt = rows.select(
        (F.col("load_id") - F.lit(1)).alias("load_id"),
        F.col("account_id").alias("next_account"),
        F.col("added_dt").alias("end_dt"),
    )
    return rows.join(nxt, "load_id", "left").select(
        "load_id",
        F.col("added_dt").alias("start_dt"),
        "end_dt",
        F.when(F.col("end_dt").isNotNull(), F.col("account_id") == F.col("next_account")).alias(
            "same_account"
        ),
    )


def orphan_accounts(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with clean snapshots but no row in the stored directory."""
    ids = accounts.select(F.col("id").alias("account_id")).where(
        F.col("account_id").isNotNull()
    )
    return (
        clean.groupBy("account_id")
        .agg(
            F.min("added_dt").alias("first_dt"),
            F.max("added_dt").alias("last_dt"),
            F.count(F.lit(1)).alias("snapshots"),
        )
        .join(ids, "account_id", "left_anti")
    )


def assign_ids(clean: DataFrame) -> DataFrame:
    """A deterministic surrogate id for every clean snapshot, from its key only."""
    from followscope.functions.ids import snapshot_id

    return clean.select(
        "account_id",
        "added_dt",
        snapshot_id(F.col("account_id"), F.col("added_dt")).alias("snapshot_id"),
    )


# Reference SQL (DuckDB dialect) over a table `snapshots`, used to test the
# operators above. CLEAN_SNAPSHOTS_SQL is a WITH-prefix defining `clean`.
CLEAN_SNAPSHOTS_SQL = """
WITH valid AS (
  SELECT * FROM snapshots
  WHERE followers IS NOT NULL AND friends IS NOT NULL
    AND len(list_filter(followers, lambda x: x IS NULL)) = 0
    AND len(list_filter(friends, lambda x: x IS NULL)) = 0
),
clean AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY account_id, added_dt ORDER BY load_id) = 1
)
"""

QUARANTINE_SNAPSHOTS_SQL = """
WITH tagged AS (
  SELECT load_id, account_id, added_dt, followers, friends,
    CASE WHEN followers IS NULL THEN 'null followers'
         WHEN friends IS NULL THEN 'null friends'
         WHEN len(list_filter(followers, lambda x: x IS NULL)) > 0
           OR len(list_filter(friends, lambda x: x IS NULL)) > 0 THEN 'null element' END AS reason
  FROM snapshots
),
ranked AS (
  SELECT *,
    first_value(load_id) OVER w AS w_load,
    first_value(list_sort(list_distinct(followers))) OVER w AS w_f,
    first_value(list_sort(list_distinct(friends))) OVER w AS w_r
  FROM tagged WHERE reason IS NULL
  WINDOW w AS (PARTITION BY account_id, added_dt ORDER BY load_id)
)
SELECT load_id, account_id, added_dt,
  CASE WHEN load_id = w_load THEN 'accepted'
       WHEN list_sort(list_distinct(followers)) = w_f AND list_sort(list_distinct(friends)) = w_r THEN 'replay'
       ELSE 'conflict' END AS status,
  CAST(NULL AS VARCHAR) AS reason
FROM ranked
UNION ALL
SELECT load_id, account_id, added_dt, 'invalid', reason FROM tagged WHERE reason IS NOT NULL
"""

DEDUPE_SNAPSHOT_LOG_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT load_id, account_id, followers, friends, added_dt FROM clean
"""

LATEST_SNAPSHOT_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, added_dt, list_sort(list_distinct(followers)) AS followers,
       list_sort(list_distinct(friends)) AS friends
FROM clean
QUALIFY added_dt = max(added_dt) OVER (PARTITION BY account_id)
"""

SNAPSHOT_AS_OF_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, added_dt, list_sort(list_distinct(followers)) AS followers,
       list_sort(list_distinct(friends)) AS friends
FROM clean
WHERE added_dt <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
QUALIFY added_dt = max(added_dt) OVER (PARTITION BY account_id)
"""

LAST_SNAPSHOT_TIME_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, max(added_dt) AS last_dt FROM clean
WHERE added_dt < TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY account_id
"""

SELECT_SNAPSHOTS_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, added_dt, load_id FROM clean
WHERE added_dt < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND account_id IN (SELECT id FROM accounts WHERE id IS NOT NULL)
"""

SNAPSHOT_SIZES_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, added_dt,
  CAST(len(list_distinct(followers)) AS BIGINT) AS follower_count,
  CAST(len(list_distinct(friends)) AS BIGINT) AS friend_count,
  CAST(len(followers) - len(list_distinct(followers)) + len(friends) - len(list_distinct(friends)) AS BIGINT) AS repeated_ids,
  list_contains(followers, account_id) AND list_contains(friends, account_id) AS self_follow
FROM clean
"""

SNAPSHOT_GAPS_SQL = CLEAN_SNAPSHOTS_SQL + """
, paired AS (
  SELECT account_id, lag(added_dt) OVER (PARTITION BY account_id ORDER BY added_dt) AS gap_start,
         added_dt AS gap_end
  FROM clean
)
SELECT account_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM paired
WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 8 DAY
"""

ASSIGN_IDS_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, added_dt, CAST(account_id AS VARCHAR) || ':' || CAST(epoch_us(added_dt) AS VARCHAR) AS snapshot_id
FROM clean
"""

ORPHAN_ACCOUNTS_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, min(added_dt) AS first_dt, max(added_dt) AS last_dt, count(*) AS snapshots
FROM clean
WHERE account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
GROUP BY account_id
"""

ATTACH_WINDOW_BOUNDS_SQL = """
SELECT a.load_id, a.added_dt AS start_dt, b.added_dt AS end_dt,
       CASE WHEN b.load_id IS NULL THEN NULL ELSE a.account_id = b.account_id END AS same_account
FROM snapshots a LEFT JOIN snapshots b ON b.load_id = a.load_id + 1
"""

PAIR_CONSECUTIVE_SNAPSHOTS_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, lag(added_dt) OVER (PARTITION BY account_id ORDER BY added_dt) AS prev_dt, added_dt
FROM clean
"""

DISTINCT_MEMBERS_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT account_id, added_dt, list_sort(list_distinct(followers)) AS followers,
       list_sort(list_distinct(friends)) AS friends
FROM clean
"""

EXPLODE_MEMBERS_SQL = CLEAN_SNAPSHOTS_SQL + """
SELECT DISTINCT account_id, added_dt, 'follower' AS relation, unnest(followers) AS member_id FROM clean
UNION
SELECT DISTINCT account_id, added_dt, 'friend', unnest(friends) FROM clean
"""
