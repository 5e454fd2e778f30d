"""Landed collector output: id pages, profile lookups and friend-profile pages.

Instants land as ISO-8601 text and are converted to UTC here. Rows that
cannot be read are set aside with a reason rather than guessed at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followscope.functions.time import local_form, stamp_utc

POLL = ["relation", "screen_name", "added_dt"]


def stamp_landed_texts(texts: list[DataFrame]) -> DataFrame:
    """Every distinct landed instant text with its UTC instant (null when invalid)."""
    union = reduce(DataFrame.unionByName, [t.select(F.col(t.columns[0]).alias("text")) for t in texts])
    return union.where(F.col("text").isNotNull()).distinct().select(
        "text", stamp_utc(F.col("text")).alias("instant")
    )


def landed_instants(
    follower_pages: DataFrame,
    friend_pages: DataFrame,
    profiles: DataFrame,
    friend_profiles: DataFrame,
) -> DataFrame:
    """The instant texts of all four landed tables, stamped as UTC instants."""
    return stamp_landed_texts(
        [
            follower_pages.select("added_dt"),
            friend_pages.select("added_dt"),
            profiles.select("observed_dt"),
            friend_profiles.select("observed_dt"),
        ]
    )


def check_utc(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Landed instant texts that have no offset or are no instant at all.

    `tables` maps a table name to (DataFrame, name of its instant column).
    One row per table and flagged text, with the number of rows holding it.
    """
    parts = []
    for name, (df, column) in tables.items():
        text = F.col(column)
        parts.append(
            df.where(text.isNotNull() & stamp_utc(text).isNull())
            .groupBy(F.col(column).alias("text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table_name"),
                "text",
                F.when(local_form(F.col("text")), F.lit("no offset"))
                .otherwise(F.lit("unparseable"))
                .alias("reason"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _page_rows(follower_pages: DataFrame, friend_pages: DataFrame) -> DataFrame:
    """Distinct readable page rows of both tables, tagged with their relation."""

    def tag(df: DataFrame, relation: str) -> DataFrame:
        return df.select(
            F.lit(relation).alias("relation"),
            "screen_name",
            stamp_utc(F.col("added_dt")).alias("added_dt"),
            "page",
            "is_last",
            "ids",
        )

    return (
        tag(follower_pages, "follower")
        .unionByName(tag(friend_pages, "friend"))
        .where(F.col("added_dt").isNotNull())
        .distinct()
    )


def read_id_lists(follower_pages: DataFrame, friend_pages: DataFrame) -> DataFrame:
    """Merge landed pages into one list per poll and relation; see `merge_pages`."""
    return merge_pages(_page_rows(follower_pages, friend_pages))


def merge_pages(rows: DataFrame) -> DataFrame:
    """One list per poll and relation from distinct pages, with a completeness status.

    A poll is (relation, screen_name, instant); different texts of one
    instant form one poll. Status: 'conflicting_page' (two different rows
    for one page, disagreeing last pages, or a page beyond the last one),
    'no_last_page', 'missing_page' or 'complete'. member_ids holds the
    distinct ids of a complete poll in ascending order, else null.
    """
    per_page = rows.groupBy(*POLL, "page").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.col("is_last").cast("int")).alias("last_flag"),
    )
    per_poll = per_page.groupBy(*POLL).agg(
        F.max("versions").alias("max_versions"),
        F.count_distinct(F.when(F.col("last_flag") == 1, F.col("page"))).alias("lasts"),
        F.max(F.when(F.col("last_flag") == 1, F.col("page"))).alias("k"),
        F.max("page").alias("top"),
        F.collect_set("page").alias("pages"),
    )
    present = F.size(
        F.filter(F.col("pages"), lambda p: (p >= 0) & (p <= F.col("k")))
    )
    status = (
        F.when(
            (F.col("max_versions") > 1)
            | (F.col("lasts") > 1)
            | ((F.col("lasts") == 1) & (F.col("top") > F.col("k"))),
            F.lit("conflicting_page"),
        )
        .when(F.col("lasts") == 0, F.lit("no_last_page"))
        .when(present < F.col("k") + 1, F.lit("missing_page"))
        .otherwise(F.lit("complete"))
    )
    polls = per_poll.select(*POLL, status.alias("status"))
    members = (
        rows.select(*POLL, F.explode("ids").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .groupBy(*POLL)
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    return polls.join(members, POLL, "left").select(
        *POLL,
        "status",
        F.when(
            F.col("status") == F.lit("complete"),
            F.coalesce(F.col("ids"), F.array().cast("array<bigint>")),
        ).alias("member_ids"),
    )


def undated_polls(follower_pages: DataFrame, friend_pages: DataFrame) -> DataFrame:
    """Polls whose pages have no readable instant, with the text that landed in its place."""
    pages = follower_pages.select("screen_name", "added_dt").unionByName(friend_pages.select("screen_name", "added_dt"))
    return (
        pages.where(stamp_utc(F.col("added_dt")).isNull())
        .distinct()
        .select(
            "screen_name",
            F.lit(None).cast("timestamp").alias("added_dt"),
            F.lit("bad instant").alias("reason"),
            F.col("added_dt").alias("added_text"),
        )
    )


def profile_rows(profiles: DataFrame) -> DataFrame:
    """Profile rows with observed_dt converted to a UTC instant and a reason when unreadable."""
    return profiles.select(
        "id",
        "screen_name",
        stamp_utc(F.col("observed_dt")).alias("observed_dt"),
        "name",
        "description",
        "protected",
        F.when(F.col("id").isNull(), F.lit("null id"))
        .when(stamp_utc(F.col("observed_dt")).isNull(), F.lit("bad instant"))
        .alias("reason"),
        F.col("observed_dt").alias("observed_text"),
    )


def read_profiles(profiles: DataFrame) -> DataFrame:
    """Distinct readable profile rows, instants in UTC, text kept exactly as landed."""
    return (
        profile_rows(profiles)
        .where(F.col("reason").isNull())
        .select("id", "screen_name", "observed_dt", "name", "description", "protected")
        .distinct()
    )


def profile_quarantine(profiles: DataFrame) -> DataFrame:
    """Unreadable profile rows with their reason ('null id' or 'bad instant')."""
    return (
        profile_rows(profiles)
        .where(F.col("reason").isNotNull())
        .select("id", "screen_name", F.col("observed_text").alias("observed_dt"), "reason")
    )


def read_friend_profiles(friend_profiles: DataFrame) -> DataFrame:
    """One row per friend of a polled account, from landed pages of friend profiles."""
    return (
        friend_profiles.select(
            "screen_name",
            stamp_utc(F.col("observed_dt")).alias("observed_dt"),
            F.explode("users").alias("u"),
        )
        .where(F.col("observed_dt").isNotNull() & F.col("u").isNotNull() & F.col("u.id").isNotNull())
        .select(
            "screen_name",
            "observed_dt",
            F.col("u.id").alias("friend_id"),
            F.col("u.screen_name").alias("friend_screen_name"),
        )
        .distinct()
    )


__all__ = [
    "check_utc",
    "landed_instants",
    "profile_quarantine",
    "read_friend_profiles",
    "read_id_lists",
    "read_profiles",
    "stamp_landed_texts",
    "undated_polls",
]


# Reference SQL (DuckDB dialect) for the landed readers, written with
# DuckDB's own ISO-8601 cast instead of a format pattern.
def stamp_sql(text: str) -> str:
    """DuckDB expression: the UTC instant of an ISO-8601 text with an offset, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, "
        r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') "
        f"THEN TRY_CAST({text} AS TIMESTAMPTZ) END"
    )


STAMP_UTC_SQL = f"""
WITH texts AS (
  SELECT added_dt AS text FROM follower_pages UNION SELECT added_dt FROM friend_pages
  UNION SELECT observed_dt FROM profiles UNION SELECT observed_dt FROM friend_profiles
)
SELECT text, {stamp_sql('text')} AS instant FROM texts WHERE text IS NOT NULL
"""

READ_PROFILES_SQL = f"""
SELECT DISTINCT id, screen_name, {stamp_sql('observed_dt')} AS observed_dt, name, description, protected
FROM profiles
WHERE id IS NOT NULL AND {stamp_sql('observed_dt')} IS NOT NULL
"""

READ_FRIEND_PROFILES_SQL = f"""
SELECT DISTINCT screen_name, {stamp_sql('observed_dt')} AS observed_dt, u.id AS friend_id, u.screen_name AS friend_screen_name
FROM (SELECT screen_name, observed_dt, unnest(users) AS u FROM friend_profiles)
WHERE {stamp_sql('observed_dt')} IS NOT NULL AND u IS NOT NULL AND u.id IS NOT NULL
"""

READ_ID_LISTS_SQL = f"""
WITH raw AS (
  SELECT DISTINCT 'follower' AS relation, screen_name, {stamp_sql('added_dt')} AS added_dt, page, is_last, ids FROM follower_pages
  UNION
  SELECT DISTINCT 'friend', screen_name, {stamp_sql('added_dt')}, page, is_last, ids FROM friend_pages
),
r AS (SELECT * FROM raw WHERE added_dt IS NOT NULL),
pages AS (
  SELECT relation, screen_name, added_dt, page, count(*) AS versions, bool_or(is_last) AS last_flag
  FROM r GROUP BY relation, screen_name, added_dt, page
),
lasts AS (
  SELECT relation, screen_name, added_dt, max(versions) AS mv,
         count(*) FILTER (WHERE last_flag) AS lasts, max(page) FILTER (WHERE last_flag) AS k, max(page) AS top
  FROM pages GROUP BY relation, screen_name, added_dt
),
polls AS (
  SELECT l.*, (SELECT count(*) FROM pages p WHERE p.relation = l.relation AND p.screen_name = l.screen_name
                 AND p.added_dt = l.added_dt AND p.page BETWEEN 0 AND l.k) AS present
  FROM lasts l
),
members AS (
  SELECT relation, screen_name, added_dt, list_sort(list_distinct(flatten(list(ids)))) AS ids
  FROM r GROUP BY relation, screen_name, added_dt
)
SELECT p.relation, p.screen_name, p.added_dt,
  CASE WHEN p.mv > 1 OR p.lasts > 1 OR (p.lasts = 1 AND p.top > p.k) THEN 'conflicting_page'
       WHEN p.lasts = 0 THEN 'no_last_page'
       WHEN p.present < p.k + 1 THEN 'missing_page'
       ELSE 'complete' END AS status,
  CASE WHEN NOT (p.mv > 1 OR p.lasts > 1 OR (p.lasts = 1 AND p.top > p.k)) AND p.lasts = 1 AND p.present = p.k + 1
       THEN coalesce(m.ids, []) END AS member_ids
FROM polls p JOIN members m USING (relation, screen_name, added_dt)
"""

CHECK_UTC_SQL = f"""
WITH texts AS (
  SELECT 'follower_pages' AS table_name, added_dt AS text FROM follower_pages
  UNION ALL SELECT 'friend_pages', added_dt FROM friend_pages
  UNION ALL SELECT 'profiles', observed_dt FROM profiles
  UNION ALL SELECT 'friend_profiles', observed_dt FROM friend_profiles
)
SELECT table_name, text,
  CASE WHEN (regexp_full_match(text, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
             AND TRY_CAST(text || 'Z' AS TIMESTAMPTZ) IS NOT NULL)
         OR (regexp_full_match(text, '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
             AND try_strptime(text, '%Y/%m/%d %H:%M:%S') IS NOT NULL)
       THEN 'no offset' ELSE 'unparseable' END AS reason,
  count(*) AS rows
FROM texts
WHERE text IS NOT NULL AND {stamp_sql('text')} IS NULL
GROUP BY table_name, text
"""
