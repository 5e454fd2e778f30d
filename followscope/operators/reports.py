"""Reports over snapshots and the change log.

Ranked reports ("top k, ties included") never sort the whole input in one
task: they build a histogram of the ranking value (one row per distinct
value), take its k greatest values with a distributed top-k, rank those (at
most k rows, so the broadcast back is bounded by k), and filter the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followscope.functions.time import utc_date, utc_day_start
from followscope.operators.changes import member_column
from followscope.operators.snapshots import KEY, snapshot_sequence, snapshot_sizes


def top_ranked(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows of `df` whose rank by descending `value` is at most k; rank = 1 + rows with a greater value.

    A row ranked within k has one of the k greatest distinct values, and so
    do all rows above it. So the histogram of values is cut to its k
    greatest entries (a distributed top-k), ranks are computed over those at
    most k rows, and the result - bounded by k - is broadcast to filter the
    input.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    top = hist.where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
    desc = Window.orderBy(F.col(value).desc())
    ranked = top.select(
        value,
        (
            F.lit(1)
            + F.coalesce(
                F.sum("n").over(desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            )
        )
        .cast("int")
        .alias("rank"),
    ).where(F.col("rank") <= F.lit(k))
    return df.join(F.broadcast(ranked), value, "inner")


def members_of(df: DataFrame, relation: str | None = None) -> DataFrame:
    """Explode lists to (account_id, added_dt, relation, member_id), distinct per snapshot."""
    parts = []
    for rel, column in (("follower", "followers"), ("friend", "friends")):
        if relation in (None, rel):
            parts.append(
                df.select(
                    "account_id",
                    "added_dt",
                    F.lit(rel).alias("relation"),
                    F.explode(F.array_distinct(column)).alias("member_id"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _list_pairs(latest: DataFrame, ids: Column) -> DataFrame:
    return latest.select(
        "account_id", F.explode(F.array_distinct(ids)).alias("member_id")
    ).where(F.col("member_id") != F.col("account_id"))


def mutual_follows(latest: DataFrame) -> DataFrame:
    """Members an account follows who follow it back, at its latest snapshot."""
    return _list_pairs(latest, F.array_intersect("followers", "friends"))


def not_following_back(latest: DataFrame) -> DataFrame:
    """Members an account follows who do not follow it, at its latest snapshot."""
    return _list_pairs(latest, F.array_except("friends", "followers"))


def fans(latest: DataFrame) -> DataFrame:
    """Followers an account does not follow back, at its latest snapshot."""
    return _list_pairs(latest, F.array_except("followers", "friends"))


def top_shared_followers(latest: DataFrame, k: int = 100) -> DataFrame:
    """Members following the most tracked accounts at their latest snapshots (ties included)."""
    counts = (
        members_of(latest, "follower")
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    return top_ranked(counts, "accounts", k).select("member_id", "accounts", "rank")


def most_active_members(changes: DataFrame, k: int = 100) -> DataFrame:
    """Members who followed and unfollowed tracked accounts most often (ties included)."""
    per = (
        changes.where(F.col("relation") == "follower")
        .groupBy(F.col("subject_id").alias("member_id"))
        .agg(
            F.count(F.when(F.col("verb") == "follow", 1)).alias("follows"),
            F.count(F.when(F.col("verb") == "unfollow", 1)).alias("unfollows"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .withColumn("changes", F.col("follows") + F.col("unfollows"))
    )
    return top_ranked(per, "changes", k).select(
        "member_id", "follows", "unfollows", "accounts", "changes", "rank"
    )


def net_growth_ranking(clean: DataFrame, k: int = 20) -> DataFrame:
    """Accounts whose distinct follower count grew most from first to last clean snapshot."""
    sizes = snapshot_sizes(clean)
    ends = sizes.groupBy("account_id").agg(
        F.min_by("follower_count", "added_dt").alias("first_count"),
        F.max_by("follower_count", "added_dt").alias("last_count"),
        F.count(F.lit(1)).alias("n"),
    )
    growth = ends.where(F.col("n") >= 2).select(
        "account_id",
        "first_count",
        "last_count",
        (F.col("last_count") - F.col("first_count")).alias("net_change"),
    )
    return top_ranked(growth, "net_change", k).select(
        "account_id", "first_count", "last_count", "net_change", "rank"
    )


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Follows and unfollows per account, relation and UTC day the window closed."""
    day = utc_date(F.col("event_end_dt"), changes.schema["event_end_dt"].dataType)
    return changes.groupBy("account_id", day.alias("day"), "relation").agg(
        F.count(F.when(F.col("verb") == "follow", 1)).alias("follows"),
        F.count(F.when(F.col("verb") == "unfollow", 1)).alias("unfollows"),
    ).select("account_id", "day", "relation", "follows", "unfollows")


def account_churn_summary(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Per tracked account: snapshots, windows, first and last instants, gains and losses."""
    snaps = clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("added_dt").alias("first_dt"),
        F.max("added_dt").alias("last_dt"),
    )

    def tally(relation: str, verb: str) -> Column:
        return F.count(
            F.when((F.col("relation") == relation) & (F.col("verb") == verb), 1)
        )

    churn = changes.groupBy("account_id").agg(
        tally("follower", "follow").alias("followers_gained"),
        tally("follower", "unfollow").alias("followers_lost"),
        tally("friend", "follow").alias("friends_gained"),
        tally("friend", "unfollow").alias("friends_lost"),
    )
    counts = ["followers_gained", "followers_lost", "friends_gained", "friends_lost"]
    return snaps.join(churn, "account_id", "left").select(
        "account_id",
        "snapshots",
        (F.col("snapshots") - 1).alias("windows"),
        "first_dt",
        "last_dt",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def refollowers(changes: DataFrame) -> DataFrame:
    """Members who left an account (or were dropped by it) and later came back."""
    triple = ["account_id", "relation", "member_id"]
    rows = changes.select(
        "account_id", "relation", member_column().alias("member_id"), "verb", "event_end_dt"
    )
    first_exit = (
        rows.where(F.col("verb") == "unfollow")
        .groupBy(*triple)
        .agg(F.min("event_end_dt").alias("first_exit"))
    )
    back = rows.where(F.col("verb") == "follow").join(first_exit, triple, "inner").where(
        F.col("event_end_dt") > F.col("first_exit")
    )
    return back.groupBy(*triple).agg(
        F.count(F.lit(1)).alias("refollows"),
        F.max("event_end_dt").alias("last_refollow_dt"),
    )


def quick_unfollows(changes: DataFrame) -> DataFrame:
    """Follows undone by the very next snapshot: present in exactly one snapshot."""
    rows = changes.select(
        "account_id",
        "relation",
        member_column().alias("member_id"),
        "verb",
        "event_start_dt",
        "event_end_dt",
    )
    follows = rows.where(F.col("verb") == "follow").select(
        "account_id", "relation", "member_id", F.col("event_end_dt").alias("followed_dt")
    )
    unfollows = rows.where(F.col("verb") == "unfollow").select(
        "account_id",
        "relation",
        "member_id",
        F.col("event_start_dt").alias("followed_dt"),
        F.col("event_end_dt").alias("unfollowed_dt"),
    )
    return follows.join(
        unfollows, ["account_id", "relation", "member_id", "followed_dt"], "inner"
    )


def follow_spans(clean: DataFrame, changes: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive snapshots holding a member, per account and relation.

    Runs start at the first snapshot or at a 'follow' change, and end at an
    'unfollow' change or at the latest snapshot, so runs come from the change
    log plus the two end snapshots instead of from every snapshot's lists.
    The k-th start of a member pairs with its k-th end.

    Only the keys of `clean` are read if `ends` is given: snapshots, or parts of them,
    among which are the first and the latest one of each account.
    """
    seq = snapshot_sequence(clean.select(*KEY))
    outer = F.array(F.when(F.col("prev_dt").isNull(), "start"), F.when(F.col("next_dt").isNull(), "end"))
    edges = seq.select(*KEY, F.explode(F.array_compact(outer)).alias("mark"))
    relations = F.create_map(F.lit("follower"), "followers", F.lit("friend"), "friends")
    held = (
        (clean if ends is None else ends)
        .join(edges, KEY)
        .select(*KEY, "mark", F.explode(relations).alias("relation", "ids"))
        .select("account_id", "relation", F.explode(F.array_distinct("ids")).alias("member_id"), "mark", F.col("added_dt").alias("at"))
    )
    follow = F.col("verb") == "follow"
    changed = changes.select(
        "account_id",
        "relation",
        member_column().alias("member_id"),
        F.when(follow, "start").otherwise("end").alias("mark"),
        F.when(follow, F.col("event_end_dt")).otherwise(F.col("event_start_dt")).alias("at"),
    )
    who = ["account_id", "relation", "member_id"]
    # Dealt by member, starts and ends are numbered and paired in the same task.
    marks = held.unionByName(changed).repartition(*who)
    marks = marks.withColumn("k", F.row_number().over(Window.partitionBy(*who, "mark").orderBy("at")))
    at = lambda mark: F.max(F.when(F.col("mark") == mark, F.col("at")))
    runs = marks.groupBy(*who, "k").agg(at("start").alias("first_dt"), at("end").alias("last_dt"))
    first = seq.select("account_id", F.col("added_dt").alias("first_dt"), F.col("seq").alias("s0"))
    last = seq.select(
        "account_id", F.col("added_dt").alias("last_dt"), F.col("seq").alias("s1"), F.col("next_dt").isNull().alias("open")
    )
    return runs.join(first, ["account_id", "first_dt"]).join(last, ["account_id", "last_dt"]).select(
        *who, "first_dt", "last_dt", (F.col("s1") - F.col("s0") + 1).cast("long").alias("snapshots"), "open"
    )


def follower_cohort_retention(clean: DataFrame) -> DataFrame:
    """Of the followers first seen in each week, how many are still there at the latest snapshot.

    Snapshots are marked as an account's first or latest one before their lists are
    unnested, so no row is dealt by account alone and one account spreads over many tasks.
    """
    seq = snapshot_sequence(clean.select(*KEY)).select(
        *KEY, F.col("prev_dt").isNull().alias("first"), F.col("next_dt").isNull().alias("latest")
    )
    held = clean.join(seq, KEY).select(*KEY, "first", "latest", F.explode("followers").alias("member_id"))
    members = held.groupBy("account_id", "member_id").agg(
        F.min("added_dt").alias("seen_dt"), F.max("first").alias("from_start"), F.max("latest").alias("kept")
    )
    day = utc_date(F.col("seen_dt"), members.schema["seen_dt"].dataType)
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    cohorts = members.where(~F.col("from_start")).groupBy("account_id", week.alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if("kept").alias("retained"),
    )
    return cohorts.select(
        "account_id",
        "cohort_week",
        "cohort_size",
        "retained",
        (F.col("retained") / F.col("cohort_size")).alias("retention"),
    )


def follower_count_series(clean: DataFrame) -> DataFrame:
    """Daily follower and friend counts per account, carried forward over days without a poll.

    One row per account and UTC day from its first to its last poll. The
    per-account ordering runs over days, whose number is bounded by the
    time span, never by the number of snapshots.
    """
    sizes = snapshot_sizes(clean)
    day = utc_date(F.col("added_dt"), sizes.schema["added_dt"].dataType)
    daily = (
        sizes.withColumn("day", day)
        .groupBy("account_id", "day")
        .agg(F.max(F.struct("added_dt", "follower_count", "friend_count")).alias("s"))
    )
    span = daily.groupBy("account_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select("account_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    filled = calendar.join(daily, ["account_id", "day"], "left")
    carry = Window.partitionBy("account_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    s = F.last("s", ignorenulls=True).over(carry)
    return filled.select(
        "account_id",
        "day",
        s.added_dt.alias("snapshot_dt"),
        s.follower_count.alias("follower_count"),
        s.friend_count.alias("friend_count"),
    )


def follower_churn_rate(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Followers lost per account and ISO week, relative to those at the start of the week.

    `counts` has the follower_count of each clean snapshot, see `follower_counts`.
    Weeks run from that of the account's first snapshot to that of its last.
    The count at a Monday is that of the latest snapshot at or before it, carried
    over weeks without a poll; ordering runs over weeks, never over snapshots.
    """
    monday = lambda day: F.date_sub(day, F.weekday(day))
    week = monday(utc_date(F.col("added_dt")))
    # The first Monday 00:00 UTC that is not before the snapshot.
    counted_from = F.when(F.col("added_dt") == utc_day_start(week), week).otherwise(F.date_add(week, 7))
    starts = counts.groupBy("account_id", counted_from.alias("week_start")).agg(
        F.max_by("follower_count", "added_dt").alias("count")
    )
    span = counts.groupBy("account_id").agg(F.min(week).alias("w0"), F.max(week).alias("w1"))
    weeks = span.select("account_id", F.explode(F.expr("sequence(w0, w1, interval 7 days)")).alias("week_start"))
    lost = (
        changes.where("relation = 'follower' AND verb = 'unfollow'")
        .groupBy("account_id", monday(utc_date(F.col("event_end_dt"))).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("lost"))
    )
    carry = Window.partitionBy("account_id").orderBy("week_start")
    return (
        weeks.join(starts, ["account_id", "week_start"], "left")
        .withColumn("start_count", F.last("count", ignorenulls=True).over(carry))
        .join(lost, ["account_id", "week_start"], "left")
        .select("account_id", "week_start", "start_count", F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost"))
        .withColumn("churn_rate", F.when(F.col("start_count") > 0, F.col("lost") / F.col("start_count")))
    )


def suggest_follows(latest: DataFrame, k: int = 10) -> DataFrame:
    """For each tracked account, the k accounts that those it follows follow most.

    Ties go to the smaller id. Follows are known from either side's lists.
    """
    follows = (
        latest.select(F.explode("followers").alias("a"), F.col("account_id").alias("b"))
        .unionByName(latest.select(F.col("account_id").alias("a"), F.explode("friends").alias("b")))
        .where("a <> b")
        .distinct()
    )
    own = follows.join(latest.select(F.col("account_id").alias("a")), "a", "left_semi")
    theirs = follows.select(F.col("a").alias("b"), F.col("b").alias("candidate_id"))
    shared = (
        own.join(theirs, "b")
        .where("candidate_id <> a")
        .groupBy("a", "candidate_id")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(own.select("a", F.col("b").alias("candidate_id")), ["a", "candidate_id"], "left_anti")
    )
    best = Window.partitionBy("a").orderBy(F.col("shared").desc(), "candidate_id")
    ranked = shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("a").alias("account_id"), "candidate_id", "shared", "rank")


def follow_edges_as_of(as_of: DataFrame) -> DataFrame:
    """Who-follows-whom edges shown by the tracked accounts' lists, with their observer count.

    `as_of`: one snapshot per account (account_id, followers, friends).
    """
    followers = as_of.select(
        F.explode(F.array_distinct("followers")).alias("subject_id"),
        F.col("account_id").alias("object_id"),
        F.col("account_id").alias("observer"),
    )
    friends = as_of.select(
        F.col("account_id").alias("subject_id"),
        F.explode(F.array_distinct("friends")).alias("object_id"),
        F.col("account_id").alias("observer"),
    )
    return (
        followers.unionByName(friends)
        .distinct()
        .groupBy("subject_id", "object_id")
        .agg(F.count(F.lit(1)).alias("observers"))
    )


def tracked_follow_graph(latest: DataFrame) -> DataFrame:
    """Follows between tracked accounts at their latest snapshots, with each side's view."""
    tracked = latest.select(F.col("account_id").alias("member"))
    by_subject = (
        latest.select(
            F.col("account_id").alias("subject_id"),
            F.explode(F.array_distinct("friends")).alias("object_id"),
        )
        .join(tracked.withColumnRenamed("member", "object_id"), "object_id", "left_semi")
        .withColumn("seen_by_subject", F.lit(True))
    )
    by_object = (
        latest.select(
            F.explode(F.array_distinct("followers")).alias("subject_id"),
            F.col("account_id").alias("object_id"),
        )
        .join(tracked.withColumnRenamed("member", "subject_id"), "subject_id", "left_semi")
        .withColumn("seen_by_object", F.lit(True))
    )
    return (
        by_subject.join(by_object, ["subject_id", "object_id"], "full")
        .where(F.col("subject_id") != F.col("object_id"))
        .select(
            "subject_id",
            "object_id",
            F.coalesce("seen_by_subject", F.lit(False)).alias("seen_by_subject"),
            F.coalesce("seen_by_object", F.lit(False)).alias("seen_by_object"),
        )
    )


def two_sided_confirmation(changes: DataFrame, tracked: DataFrame) -> DataFrame:
    """For changes between two tracked accounts: did the other account see it in an overlapping window?

    `tracked`: one column `account_id` of tracked accounts.
    """
    ids = tracked.select(F.col("account_id").alias("id"))
    between = (
        changes.join(ids.withColumnRenamed("id", "subject_id"), "subject_id", "left_semi")
        .join(ids.withColumnRenamed("id", "object_id"), "object_id", "left_semi")
        .where(F.col("subject_id") != F.col("object_id"))
    )
    r = between.withColumn(
        "other",
        F.when(F.col("account_id") == F.col("subject_id"), F.col("object_id")).otherwise(
            F.col("subject_id")
        ),
    ).alias("r")
    o = between.select(
        F.col("account_id").alias("o_account"),
        F.col("subject_id").alias("o_subject"),
        F.col("verb").alias("o_verb"),
        F.col("object_id").alias("o_object"),
        F.col("event_start_dt").alias("o_start"),
        F.col("event_end_dt").alias("o_end"),
    )
    cond = (
        (F.col("r.other") == F.col("o_account"))
        & (F.col("r.subject_id") == F.col("o_subject"))
        & (F.col("r.verb") == F.col("o_verb"))
        & (F.col("r.object_id") == F.col("o_object"))
        & (F.col("o_start") < F.col("r.event_end_dt"))
        & (F.col("r.event_start_dt") < F.col("o_end"))
    )
    cols = changes.columns
    confirmed = r.join(o, cond, "left_semi").select(*cols).withColumn("confirmed", F.lit(True))
    return (
        between.join(confirmed, cols, "left")
        .select(*cols, F.coalesce("confirmed", F.lit(False)).alias("confirmed"))
    )


# Reference SQL (DuckDB dialect) for the reports, over views `snapshots` and
# (where noted) `changes`, the change log. Each is written independently of
# the DataFrame plans above.
_CLEAN = """
WITH valid AS (
  SELECT * FROM snapshots
  WHERE followers IS NOT NULL AND friends IS NOT NULL
    AND len(list_filter(followers, lambda x: x IS NULL)) = 0
    AND len(list_filter(friends, lambda x: x IS NULL)) = 0
),
clean AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY account_id, added_dt ORDER BY load_id) = 1
),
latest AS (
  SELECT account_id, added_dt, list_distinct(followers) AS followers, list_distinct(friends) AS friends
  FROM clean QUALIFY added_dt = max(added_dt) OVER (PARTITION BY account_id)
)
"""

MUTUAL_FOLLOWS_SQL = _CLEAN + """
SELECT DISTINCT account_id, m AS member_id
FROM (SELECT account_id, friends, unnest(followers) AS m FROM latest)
WHERE list_contains(friends, m) AND m <> account_id
"""

NOT_FOLLOWING_BACK_SQL = _CLEAN + """
SELECT DISTINCT account_id, m AS member_id
FROM (SELECT account_id, followers, unnest(friends) AS m FROM latest)
WHERE NOT list_contains(followers, m) AND m <> account_id
"""

FANS_SQL = _CLEAN + """
SELECT DISTINCT account_id, m AS member_id
FROM (SELECT account_id, friends, unnest(followers) AS m FROM latest)
WHERE NOT list_contains(friends, m) AND m <> account_id
"""

TOP_SHARED_FOLLOWERS_SQL = _CLEAN + """
, counts AS (
  SELECT m AS member_id, count(DISTINCT account_id) AS accounts
  FROM (SELECT account_id, unnest(followers) AS m FROM latest) GROUP BY m
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY accounts DESC) AS INTEGER) AS rank FROM counts)
SELECT member_id, accounts, rank FROM ranked WHERE rank <= 100
"""

NET_GROWTH_RANKING_SQL = _CLEAN + """
, ends AS (
  SELECT account_id,
    arg_min(len(list_distinct(followers)), added_dt) AS first_count,
    arg_max(len(list_distinct(followers)), added_dt) AS last_count,
    count(*) AS n
  FROM clean GROUP BY account_id
),
ranked AS (
  SELECT account_id, CAST(first_count AS BIGINT) AS first_count, CAST(last_count AS BIGINT) AS last_count,
         CAST(last_count - first_count AS BIGINT) AS net_change,
         CAST(rank() OVER (ORDER BY last_count - first_count DESC) AS INTEGER) AS rank
  FROM ends WHERE n >= 2
)
SELECT * FROM ranked WHERE rank <= 20
"""

FOLLOWER_OVERLAP_SQL = _CLEAN + """
, m AS (SELECT account_id, unnest(followers) AS member_id FROM latest),
sizes AS (SELECT account_id, len(followers) AS n FROM latest),
shared AS (
  SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared
  FROM m a JOIN m b ON a.member_id = b.member_id AND a.account_id < b.account_id
  GROUP BY 1, 2
)
SELECT account_a, account_b, shared, CAST(sa.n + sb.n - shared AS BIGINT) AS union_size,
       shared / (sa.n + sb.n - shared) AS jaccard
FROM shared
JOIN sizes sa ON sa.account_id = account_a
JOIN sizes sb ON sb.account_id = account_b
"""

TRACKED_FOLLOW_GRAPH_SQL = _CLEAN + """
, tracked AS (SELECT DISTINCT account_id FROM clean),
pairs AS (
  SELECT a.account_id AS subject_id, b.account_id AS object_id,
         list_contains(a.friends, b.account_id) AS seen_by_subject,
         list_contains(b.followers, a.account_id) AS seen_by_object
  FROM latest a JOIN latest b ON a.account_id <> b.account_id
)
SELECT * FROM pairs WHERE seen_by_subject OR seen_by_object
"""

FOLLOW_EDGES_AS_OF_SQL = _CLEAN + """
, as_of_lists AS (
  SELECT account_id, list_distinct(followers) AS followers, list_distinct(friends) AS friends
  FROM clean WHERE added_dt <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  QUALIFY added_dt = max(added_dt) OVER (PARTITION BY account_id)
),
edges AS (
  SELECT unnest(followers) AS subject_id, account_id AS object_id, account_id AS observer FROM as_of_lists
  UNION
  SELECT account_id, unnest(friends), account_id FROM as_of_lists
)
SELECT subject_id, object_id, count(DISTINCT observer) AS observers FROM edges GROUP BY 1, 2
"""

FOLLOWER_COUNT_SERIES_SQL = _CLEAN + """
, sized AS (
  SELECT account_id, added_dt, CAST(timezone('UTC', added_dt) AS DATE) AS day,
         CAST(len(list_distinct(followers)) AS BIGINT) AS fc, CAST(len(list_distinct(friends)) AS BIGINT) AS rc
  FROM clean
  QUALIFY added_dt = max(added_dt) OVER (PARTITION BY account_id, CAST(timezone('UTC', added_dt) AS DATE))
),
span AS (SELECT account_id, min(day) AS d0, max(day) AS d1 FROM sized GROUP BY account_id),
days AS (
  SELECT account_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT d.account_id, d.day, s.added_dt AS snapshot_dt, s.fc AS follower_count, s.rc AS friend_count
FROM days d ASOF JOIN sized s ON s.account_id = d.account_id AND s.day <= d.day
"""

FOLLOWER_COHORT_RETENTION_SQL = _CLEAN + """
, eligible AS (
  SELECT account_id, min(added_dt) AS first_dt, max(added_dt) AS latest_dt FROM clean
  GROUP BY account_id HAVING count(*) >= 2
),
m AS (SELECT c.account_id, c.added_dt, unnest(c.followers) AS member_id FROM clean c JOIN eligible USING (account_id)),
first_seen AS (SELECT account_id, member_id, min(added_dt) AS seen FROM m GROUP BY 1, 2),
cohort AS (
  SELECT f.account_id, f.member_id,
    CAST(date_trunc('week', CAST(timezone('UTC', f.seen) AS DATE)) AS DATE) AS cohort_week,
    EXISTS (SELECT 1 FROM m x WHERE x.account_id = f.account_id AND x.member_id = f.member_id AND x.added_dt = e.latest_dt) AS kept
  FROM first_seen f JOIN eligible e USING (account_id)
  WHERE f.seen > e.first_dt
)
SELECT account_id, cohort_week, count(*) AS cohort_size, count(*) FILTER (WHERE kept) AS retained,
       count(*) FILTER (WHERE kept) / count(*) AS retention
FROM cohort GROUP BY 1, 2
"""

FOLLOW_SPANS_SQL = _CLEAN + """
, ordered AS (
  SELECT account_id, added_dt, followers, friends,
         row_number() OVER (PARTITION BY account_id ORDER BY added_dt) AS seq,
         max(added_dt) OVER (PARTITION BY account_id) AS latest_dt
  FROM clean
),
m AS (
  SELECT DISTINCT account_id, added_dt, seq, latest_dt, 'follower' AS relation, unnest(followers) AS member_id FROM ordered
  UNION
  SELECT DISTINCT account_id, added_dt, seq, latest_dt, 'friend', unnest(friends) FROM ordered
),
islands AS (
  SELECT *, seq - row_number() OVER (PARTITION BY account_id, relation, member_id ORDER BY seq) AS island FROM m
)
SELECT account_id, relation, member_id, min(added_dt) AS first_dt, max(added_dt) AS last_dt,
       count(*) AS snapshots, max(added_dt) = max(latest_dt) AS open
FROM islands GROUP BY account_id, relation, member_id, island
"""

# The following read a view `changes` holding the change log.
DAILY_CHANGE_COUNTS_SQL = """
SELECT account_id, CAST(timezone('UTC', event_end_dt) AS DATE) AS day, relation,
       count(*) FILTER (WHERE verb = 'follow') AS follows,
       count(*) FILTER (WHERE verb = 'unfollow') AS unfollows
FROM changes GROUP BY 1, 2, 3
"""

MOST_ACTIVE_MEMBERS_SQL = """
WITH per AS (
  SELECT subject_id AS member_id,
         count(*) FILTER (WHERE verb = 'follow') AS follows,
         count(*) FILTER (WHERE verb = 'unfollow') AS unfollows,
         count(DISTINCT account_id) AS accounts,
         count(*) AS changes
  FROM changes WHERE relation = 'follower' GROUP BY subject_id
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY changes DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM ranked WHERE rank <= 100
"""

REFOLLOWERS_SQL = """
WITH r AS (
  SELECT account_id, relation, CASE WHEN relation = 'follower' THEN subject_id ELSE object_id END AS member_id,
         verb, event_end_dt FROM changes
)
SELECT f.account_id, f.relation, f.member_id, count(*) AS refollows, max(f.event_end_dt) AS last_refollow_dt
FROM r f
WHERE f.verb = 'follow' AND EXISTS (
  SELECT 1 FROM r u WHERE u.verb = 'unfollow' AND u.account_id = f.account_id AND u.relation = f.relation
    AND u.member_id = f.member_id AND u.event_end_dt < f.event_end_dt)
GROUP BY 1, 2, 3
"""

QUICK_UNFOLLOWS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN relation = 'follower' THEN subject_id ELSE object_id END AS member_id FROM changes
)
SELECT f.account_id, f.relation, f.member_id, f.event_end_dt AS followed_dt, u.event_end_dt AS unfollowed_dt
FROM r f JOIN r u ON f.account_id = u.account_id AND f.relation = u.relation AND f.member_id = u.member_id
  AND u.event_start_dt = f.event_end_dt
WHERE f.verb = 'follow' AND u.verb = 'unfollow'
"""

TWO_SIDED_CONFIRMATION_SQL = _CLEAN + """
, tracked AS (SELECT DISTINCT account_id FROM clean),
r AS (
  SELECT * FROM changes
  WHERE subject_id IN (SELECT account_id FROM tracked) AND object_id IN (SELECT account_id FROM tracked)
    AND subject_id <> object_id
)
SELECT r.*, EXISTS (
  SELECT 1 FROM changes o
  WHERE o.account_id = CASE WHEN r.account_id = r.subject_id THEN r.object_id ELSE r.subject_id END
    AND o.subject_id = r.subject_id AND o.verb = r.verb AND o.object_id = r.object_id
    AND o.event_start_dt < r.event_end_dt AND r.event_start_dt < o.event_end_dt
) AS confirmed
FROM r
"""

ACCOUNT_CHURN_SUMMARY_SQL = _CLEAN + """
, s AS (SELECT account_id, count(*) AS snapshots, min(added_dt) AS first_dt, max(added_dt) AS last_dt FROM clean GROUP BY 1),
c AS (
  SELECT account_id,
    count(*) FILTER (WHERE relation = 'follower' AND verb = 'follow') AS followers_gained,
    count(*) FILTER (WHERE relation = 'follower' AND verb = 'unfollow') AS followers_lost,
    count(*) FILTER (WHERE relation = 'friend' AND verb = 'follow') AS friends_gained,
    count(*) FILTER (WHERE relation = 'friend' AND verb = 'unfollow') AS friends_lost
  FROM changes GROUP BY 1
)
SELECT s.account_id, s.snapshots, s.snapshots - 1 AS windows, s.first_dt, s.last_dt,
  coalesce(c.followers_gained, 0) AS followers_gained, coalesce(c.followers_lost, 0) AS followers_lost,
  coalesce(c.friends_gained, 0) AS friends_gained, coalesce(c.friends_lost, 0) AS friends_lost
FROM s LEFT JOIN c USING (account_id)
"""

FOLLOWER_CHURN_RATE_SQL = _CLEAN + """
, sized AS (SELECT account_id, added_dt, len(list_distinct(followers)) AS n FROM clean),
weeks AS (
  SELECT account_id, unnest(generate_series(
    date_trunc('week', min(added_dt)), date_trunc('week', max(added_dt)), INTERVAL 7 DAY)) AS w
  FROM clean GROUP BY account_id
),
lost AS (
  SELECT account_id, date_trunc('week', event_end_dt) AS w, count(*) AS lost
  FROM changes WHERE relation = 'follower' AND verb = 'unfollow' GROUP BY ALL
)
SELECT account_id, CAST(w AS DATE) AS week_start, s.n AS start_count, coalesce(lost, 0) AS lost,
       CASE WHEN s.n > 0 THEN coalesce(lost, 0) / s.n END AS churn_rate
FROM (SELECT w.account_id, w.w, s.n FROM weeks w ASOF LEFT JOIN sized s ON s.account_id = w.account_id AND s.added_dt <= w.w) s
LEFT JOIN lost USING (account_id, w)
"""

SUGGEST_FOLLOWS_SQL = _CLEAN + """
, edges AS (
  SELECT unnest(followers) AS a, account_id AS b FROM latest
  UNION SELECT account_id, unnest(friends) FROM latest
),
e AS (SELECT * FROM edges WHERE a <> b),
shared AS (
  SELECT x.a AS account_id, y.b AS candidate_id, count(DISTINCT x.b) AS shared
  FROM e x JOIN e y ON y.a = x.b
  WHERE x.a <> y.b AND x.a IN (SELECT account_id FROM latest) AND (x.a, y.b) NOT IN (SELECT (a, b) FROM e)
  GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY shared DESC, candidate_id) AS rank
FROM shared QUALIFY rank <= 10
"""
