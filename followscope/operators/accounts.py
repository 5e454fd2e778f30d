"""The account directory: upserts from profile lookups, name resolution and name history.

The directory is keyed on id. Each stored row and each valid profile lookup
is an observation (id, screen_name, instant). The latest observation names
the account (ties go to the greater name, null least); a name claimed by
several ids stays with the id whose naming observation is latest (ties go
to the greater id) and the others lose it. Names compare exactly: case and
spaces matter.

All per-id and per-name decisions are aggregates (partial on the map side)
followed by equi-joins, so no id or name is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followscope.schemas import SCREEN_NAME_MAX
from followscope.sources.landed import profile_rows, read_profiles, stamp_sql


def profile_observations(profiles: DataFrame) -> DataFrame:
    """Profile rows with a reason when they cannot name an account, else null."""
    rows = profile_rows(profiles)
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("screen_name").isNull(), F.lit("null screen_name"))
        .when(
            F.char_length("screen_name") > F.lit(SCREEN_NAME_MAX),
            F.lit("screen_name too long"),
        )
    )
    return rows.select(
        "id", "screen_name", "observed_dt", "observed_text", reason.alias("reason")
    )


def valid_profile_observations(profiles: DataFrame) -> DataFrame:
    """(id, screen_name, observed_dt) of profile rows that may name an account."""
    return (
        profile_observations(profiles)
        .where(F.col("reason").isNull())
        .select("id", "screen_name", "observed_dt")
    )


def profile_upsert_quarantine(profiles: DataFrame) -> DataFrame:
    """Profile rows that cannot update the directory, with their reason."""
    return (
        profile_observations(profiles)
        .where(F.col("reason").isNotNull())
        .select("id", "screen_name", F.col("observed_text").alias("observed_dt"), "reason")
    )


def settle_directory(observations: DataFrame) -> DataFrame:
    """Fold observations into one directory row per id and settle contested names.

    Input columns: id, screen_name, obs_dt (instant of the observation),
    added_dt, updated_dt, account_name (null for lookups).
    """
    per_id = observations.groupBy("id").agg(
        F.min("added_dt").alias("added_dt"),
        F.max("updated_dt").alias("updated_dt"),
        F.max(F.struct("obs_dt", "screen_name")).alias("w"),
        F.max("account_name").alias("account_name"),
    )
    per_id = per_id.select(
        "id",
        F.col("w.screen_name").alias("screen_name"),
        F.col("w.obs_dt").alias("named_dt"),
        "account_name",
        "added_dt",
        "updated_dt",
    )
    holders = (
        per_id.where(F.col("screen_name").isNotNull())
        .groupBy("screen_name")
        .agg(F.max(F.struct("named_dt", "id")).alias("h"))
        .select("screen_name", F.col("h.id").alias("holder"))
    )
    return per_id.join(holders, "screen_name", "left").select(
        "id",
        F.when(F.col("holder") == F.col("id"), F.col("screen_name")).alias("screen_name"),
        "account_name",
        "added_dt",
        "updated_dt",
    )


def stored_observations(accounts: DataFrame) -> DataFrame:
    """Stored directory rows as observations at their updated_dt."""
    return accounts.where(F.col("id").isNotNull()).select(
        "id",
        "screen_name",
        F.col("updated_dt").alias("obs_dt"),
        "added_dt",
        "updated_dt",
        "account_name",
    )


def lookup_observations(valid: DataFrame) -> DataFrame:
    """Valid profile lookups (id, screen_name, observed_dt) as observations."""
    return valid.select(
        "id",
        "screen_name",
        F.col("observed_dt").alias("obs_dt"),
        F.col("observed_dt").alias("added_dt"),
        F.col("observed_dt").alias("updated_dt"),
        F.lit(None).cast("string").alias("account_name"),
    )


def upsert_accounts(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """The directory after folding landed profile lookups into the stored one."""
    return settle_directory(
        stored_observations(accounts).unionByName(
            lookup_observations(valid_profile_observations(profiles))
        )
    )


def polled_names(follower_pages: DataFrame, friend_pages: DataFrame) -> DataFrame:
    """Distinct screen names the collector polled, exactly as typed."""
    return (
        follower_pages.select("screen_name")
        .unionByName(friend_pages.select("screen_name"))
        .where(F.col("screen_name").isNotNull())
        .distinct()
    )


def stored_name_ids(accounts: DataFrame) -> DataFrame:
    """(screen_name, id) of named stored rows; one id per name."""
    return (
        accounts.where(F.col("screen_name").isNotNull() & F.col("id").isNotNull())
        .groupBy("screen_name")
        .agg(F.max("id").alias("id"))
    )


def lookup_account_ids(names: DataFrame, accounts: DataFrame) -> DataFrame:
    """Exact, case-sensitive lookup of names in the stored directory; null on a miss."""
    return names.join(stored_name_ids(accounts), "screen_name", "left").select(
        "screen_name", "id"
    )


def resolve_screen_names(names: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map names to ids: the stored directory first, then the latest valid profile lookup."""
    stored = stored_name_ids(accounts).withColumnRenamed("id", "stored_id")
    looked_up = (
        valid_profile_observations(profiles)
        .groupBy("screen_name")
        .agg(F.max(F.struct("observed_dt", "id")).alias("p"))
        .select("screen_name", F.col("p.id").alias("profile_id"))
    )
    joined = names.join(stored, "screen_name", "left").join(looked_up, "screen_name", "left")
    return joined.select(
        "screen_name",
        F.coalesce("stored_id", "profile_id").alias("id"),
        F.when(F.col("stored_id").isNotNull(), F.lit("stored"))
        .when(F.col("profile_id").isNotNull(), F.lit("profile"))
        .otherwise(F.lit("unresolved"))
        .alias("source"),
    )


def record_resolved(accounts: DataFrame, profiles: DataFrame, resolved: DataFrame) -> DataFrame:
    """The stored directory with the names resolved through lookups recorded in it.

    Each name with source 'profile' is observed on its id at the instant of
    the lookup that resolved it; the upsert rules then settle the directory.
    """
    looked_up = (
        valid_profile_observations(profiles)
        .join(resolved.where(F.col("source") == "profile").select("screen_name", "id"), ["screen_name", "id"], "left_semi")
        .groupBy("screen_name", "id")
        .agg(F.max("observed_dt").alias("observed_dt"))
    )
    return settle_directory(stored_observations(accounts).unionByName(lookup_observations(looked_up)))


def name_observations(profiles: DataFrame) -> DataFrame:
    """Readable profile rows whose screen name is present and not over-long."""
    return read_profiles(profiles).where(
        F.col("screen_name").isNotNull()
        & (F.char_length("screen_name") <= F.lit(SCREEN_NAME_MAX))
    )


def screen_name_history(profiles: DataFrame) -> DataFrame:
    """Runs of equal screen names per id, each with the interval it was current.

    Lookups per id are few (one per rename or spot check), so ordering them
    inside an id is cheap.
    """
    obs = name_observations(profiles)
    order = Window.partitionBy("id").orderBy("observed_dt", "screen_name")
    marked = obs.withColumn(
        "starts",
        F.when(
            F.lag("screen_name").over(order).eqNullSafe(F.col("screen_name")), F.lit(0)
        ).otherwise(F.lit(1)),
    ).withColumn("run", F.sum("starts").over(order))
    runs = marked.groupBy("id", "run").agg(
        F.first("screen_name").alias("screen_name"),
        F.min("observed_dt").alias("valid_from"),
        F.count(F.lit(1)).alias("observations"),
    )
    return runs.select(
        "id",
        "screen_name",
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("id").orderBy("run")).alias("valid_to"),
        "observations",
    )


def contested_names(profiles: DataFrame) -> DataFrame:
    """Screen names observed on two or more ids, with the id holding each now."""
    obs = name_observations(profiles)
    return (
        obs.groupBy("screen_name")
        .agg(
            F.count_distinct("id").alias("ids"),
            F.min("observed_dt").alias("first_dt"),
            F.max("observed_dt").alias("last_dt"),
            F.max(F.struct("observed_dt", "id")).alias("h"),
        )
        .where(F.col("ids") >= 2)
        .select("screen_name", "ids", "first_dt", "last_dt", F.col("h.id").alias("holder_id"))
    )


def member_names(profiles: DataFrame, friends: DataFrame) -> DataFrame:
    """Latest known screen name of every id in profile lookups or friend-profile pages.

    `friends` is the flattened friend-profile table (friend_id,
    friend_screen_name, observed_dt).
    """
    obs = (
        read_profiles(profiles)
        .select("id", "screen_name", "observed_dt")
        .unionByName(
            friends.select(
                F.col("friend_id").alias("id"),
                F.col("friend_screen_name").alias("screen_name"),
                "observed_dt",
            )
        )
        .where(F.col("screen_name").isNotNull() & F.col("id").isNotNull())
    )
    return (
        obs.groupBy("id")
        .agg(F.max(F.struct("observed_dt", "screen_name")).alias("w"))
        .select("id", F.col("w.screen_name").alias("screen_name"), F.col("w.observed_dt").alias("observed_dt"))
    )


def named_events(changes: DataFrame, directory: DataFrame) -> DataFrame:
    """Change rows with subject and object names from the directory attached.

    The directory is the small side of both joins; a heavily followed
    account makes one join key hot, which adaptive skew handling splits.
    """
    names = directory.select("id", "screen_name")
    subj = names.select(F.col("id").alias("subject_id"), F.col("screen_name").alias("subject_name"))
    obj = names.select(F.col("id").alias("object_id"), F.col("screen_name").alias("object_name"))
    return changes.join(subj, "subject_id", "left").join(obj, "object_id", "left").select(
        *changes.columns, "subject_name", "object_name"
    )


def account_directory(directory: DataFrame, latest_sizes: DataFrame) -> DataFrame:
    """Every known or tracked account with its name and its latest snapshot's counts.

    `latest_sizes`: account_id, added_dt, follower_count, friend_count of
    each account's latest clean snapshot.
    """
    known = directory.select("id", "screen_name")
    tracked = latest_sizes.select(
        F.col("account_id").alias("id"),
        F.col("added_dt").alias("latest_dt"),
        "follower_count",
        "friend_count",
    )
    return known.join(tracked, "id", "full").select(
        "id",
        "screen_name",
        F.col("latest_dt").isNotNull().alias("tracked"),
        "latest_dt",
        "follower_count",
        "friend_count",
    )


# Reference SQL (DuckDB dialect) for the directory jobs, written with
# window ranking instead of struct maxima.

_VALID_LOOKUPS = f"""
valid AS (
  SELECT id, screen_name, {stamp_sql('observed_dt')} AS t FROM profiles
  WHERE id IS NOT NULL AND screen_name IS NOT NULL AND length(screen_name) <= 128
    AND {stamp_sql('observed_dt')} IS NOT NULL
)"""

UPSERT_ACCOUNTS_SQL = f"""
WITH {_VALID_LOOKUPS},
obs AS (
  SELECT id, screen_name, updated_dt AS t, added_dt AS a, updated_dt AS u, account_name FROM accounts WHERE id IS NOT NULL
  UNION ALL
  SELECT id, screen_name, t, t, t, NULL FROM valid
),
per AS (
  SELECT id, min(a) OVER (PARTITION BY id) AS added_dt, max(u) OVER (PARTITION BY id) AS updated_dt,
         max(account_name) OVER (PARTITION BY id) AS account_name, screen_name, t AS named_t
  FROM obs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, screen_name DESC NULLS LAST) = 1
),
holders AS (
  SELECT id FROM per WHERE screen_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY named_t DESC, id DESC) = 1
)
SELECT id, CASE WHEN id IN (SELECT id FROM holders) THEN screen_name END AS screen_name,
       account_name, added_dt, updated_dt
FROM per
"""

_POLLED = """
names AS (
  SELECT screen_name FROM follower_pages WHERE screen_name IS NOT NULL
  UNION SELECT screen_name FROM friend_pages WHERE screen_name IS NOT NULL
)"""

LOOKUP_ACCOUNT_IDS_SQL = f"""
WITH {_POLLED}
SELECT n.screen_name, (SELECT max(a.id) FROM accounts a WHERE a.screen_name = n.screen_name) AS id
FROM names n
"""

RESOLVE_SCREEN_NAMES_SQL = f"""
WITH {_POLLED}, {_VALID_LOOKUPS[1:]},
stored AS (SELECT screen_name, max(id) AS id FROM accounts WHERE screen_name IS NOT NULL GROUP BY 1),
looked AS (
  SELECT screen_name, id FROM valid
  QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY t DESC, id DESC) = 1
)
SELECT n.screen_name, coalesce(s.id, l.id) AS id,
       CASE WHEN s.id IS NOT NULL THEN 'stored' WHEN l.id IS NOT NULL THEN 'profile' ELSE 'unresolved' END AS source
FROM names n LEFT JOIN stored s USING (screen_name) LEFT JOIN looked l USING (screen_name)
"""

_READABLE_PROFILES = f"""
readable AS (
  SELECT DISTINCT id, screen_name, {stamp_sql('observed_dt')} AS observed_dt, name, description, protected
  FROM profiles WHERE id IS NOT NULL AND {stamp_sql('observed_dt')} IS NOT NULL
)"""

_NAME_OBSERVATIONS = _READABLE_PROFILES + """,
obs AS (SELECT * FROM readable WHERE screen_name IS NOT NULL AND length(screen_name) <= 128)"""

SCREEN_NAME_HISTORY_SQL = f"""
WITH {_NAME_OBSERVATIONS},
marked AS (
  SELECT *, CASE WHEN lag(screen_name) OVER w IS NOT DISTINCT FROM screen_name THEN 0 ELSE 1 END AS starts
  FROM obs WINDOW w AS (PARTITION BY id ORDER BY observed_dt, screen_name)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY observed_dt, screen_name
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
),
grouped AS (
  SELECT id, run, any_value(screen_name) AS screen_name, min(observed_dt) AS valid_from, count(*) AS observations
  FROM runs GROUP BY id, run
)
SELECT id, screen_name, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY run) AS valid_to, observations
FROM grouped
"""

CONTESTED_NAMES_SQL = f"""
WITH {_NAME_OBSERVATIONS}
SELECT screen_name, count(DISTINCT id) AS ids, min(observed_dt) AS first_dt, max(observed_dt) AS last_dt,
       arg_max(id, (observed_dt, id)) AS holder_id
FROM obs GROUP BY screen_name HAVING count(DISTINCT id) >= 2
"""

MEMBER_NAMES_SQL = f"""
WITH {_READABLE_PROFILES},
friends AS (
  SELECT u.id AS id, u.screen_name AS screen_name, {stamp_sql('observed_dt')} AS observed_dt
  FROM (SELECT observed_dt, unnest(users) AS u FROM friend_profiles)
  WHERE {stamp_sql('observed_dt')} IS NOT NULL AND u IS NOT NULL AND u.id IS NOT NULL
),
all_obs AS (
  SELECT id, screen_name, observed_dt FROM readable UNION ALL SELECT * FROM friends
)
SELECT id, screen_name, observed_dt FROM all_obs
WHERE screen_name IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_dt DESC, screen_name DESC) = 1
"""

ACCOUNT_DIRECTORY_SQL = f"""
WITH directory AS ({UPSERT_ACCOUNTS_SQL}),
valid AS (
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
  SELECT account_id, added_dt, CAST(len(list_distinct(followers)) AS BIGINT) AS fc,
         CAST(len(list_distinct(friends)) AS BIGINT) AS rc
  FROM clean QUALIFY added_dt = max(added_dt) OVER (PARTITION BY account_id)
)
SELECT coalesce(d.id, l.account_id) AS id, d.screen_name, l.account_id IS NOT NULL AS tracked,
       l.added_dt AS latest_dt, l.fc AS follower_count, l.rc AS friend_count
FROM directory d FULL JOIN latest l ON d.id = l.account_id
"""

# Reads a view `changes` holding the change log.
NAMED_EVENTS_SQL = f"""
WITH directory AS ({UPSERT_ACCOUNTS_SQL})
SELECT c.*, s.screen_name AS subject_name, o.screen_name AS object_name
FROM changes c
LEFT JOIN directory s ON s.id = c.subject_id
LEFT JOIN directory o ON o.id = c.object_id
"""
