"""Packaged jobs: each reads the tables under a folder and returns its result.

Every job takes (spark, root), where `root` holds one Parquet table per
name (for example `root/snapshots.parquet`). The jobs compose the operators
of this package; none collects data to the driver except where stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followscope.functions.time import instant, utc_date
from followscope.operators import accounts as acc
from followscope.operators import changes as chg
from followscope.operators import lookups
from followscope.operators import quality
from followscope.operators import reports as rep
from followscope.operators import snapshots as snap
from followscope.params import AS_OF, BEFORE_2024, DORMANT_SINCE, GAP_HOURS
from followscope.sources import landed
from followscope.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return snap.clean_snapshots(_t(spark, root, "snapshots"))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return chg.derive_events(_t(spark, root, "snapshots"))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return snap.latest_snapshot(_t(spark, root, "snapshots"))


def _directory(spark: SparkSession, root: str) -> DataFrame:
    return acc.upsert_accounts(_t(spark, root, "accounts"), _t(spark, root, "profiles"))


def _run_folder(spark: SparkSession, purpose: str) -> str:
    from followscope.plans.workspace import new_run_folder

    return new_run_folder(spark, purpose)


def _publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a Parquet table and return the table read back (lineage ends there)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _judged(spark: SparkSession, log: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """Digests and status of every log record, written one after the other, so the lists are read once."""
    records = _publish(spark, snap.fingerprints(log), f"{run}/records")
    return records, _publish(spark, snap.judge(records), f"{run}/status")


# --- change log -----------------------------------------------------------


def derive_events(spark: SparkSession, root: str) -> DataFrame:
    """Every follow and unfollow between consecutive clean snapshots of each account.

    Writes the status of every log record (accepted, replay, conflict or
    invalid) and the change table, partitioned by UTC end date, then
    returns the table. The accepted records of the status table are the
    winning keys, so the lists are read once more only for the diff.
    """
    from followscope.plans.store import ChangeLogStore

    run = _run_folder(spark, "changes")
    log = _t(spark, root, "snapshots")
    winners = snap.accepted_keys(*_judged(spark, log, run))
    store = ChangeLogStore(spark, run, buckets=1)
    store.write_changes(chg.derive_events(log, winners))
    return store.changes()


def relationship_events(spark: SparkSession, root: str) -> DataFrame:
    """The observer-free event log: distinct subject, verb, object and window."""
    return chg.relationship_events(_changes(spark, root))


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Net change between each account's earliest and latest clean snapshot."""
    log = _t(spark, root, "snapshots")
    return chg.diff_snapshots(log, chg.first_last_pairs(snap.winning_keys(log)))


# --- snapshot lookups -----------------------------------------------------


def quarantine_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Status of every snapshot record: accepted, replay, conflict or invalid.

    Writes the accepted records to a snapshot store and the others to a
    quarantine table; returns the statuses.
    """
    run = _run_folder(spark, "quarantine")
    log = _t(spark, root, "snapshots")
    _, status = _judged(spark, log, run)
    accepted = snap.record_join(log, status.where(F.col("status") == "accepted"), "left_semi")
    accepted.write.mode("overwrite").parquet(f"{run}/snapshots")
    rejected = snap.record_join(log, status.where(F.col("status") != "accepted"), "inner")
    rejected.write.mode("overwrite").parquet(f"{run}/quarantine")
    return status


def dedupe_snapshot_log(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot log compacted to its accepted records, columns unchanged.

    Writes the compacted log as a new table and the rejected records to a
    quarantine table; returns the compacted table.
    """
    run = _run_folder(spark, "compact")
    log = _t(spark, root, "snapshots")
    compacted = _publish(spark, snap.dedupe_snapshot_log(log), f"{run}/snapshots")
    log.join(compacted.select("load_id"), "load_id", "left_anti").write.mode("overwrite").parquet(
        f"{run}/quarantine"
    )
    return compacted


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The most recent clean snapshot of every account."""
    return _latest(spark, root)


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each account's lists as they stood at the as-of instant (a snapshot at it counts)."""
    return snap.snapshot_at(_t(spark, root, "snapshots"), instant(AS_OF), inclusive=True)


def snapshot_diff_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Net change of each account between its snapshots as of two instants."""
    log = _t(spark, root, "snapshots")
    return chg.diff_snapshots(log, snap.pairs_as_of(snap.winning_keys(log), instant(BEFORE_2024), instant(DORMANT_SINCE)))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts without a clean snapshot since the cut-off, with their last counts."""
    return snap.dormant_accounts(_clean(spark, root), instant(DORMANT_SINCE))


def last_snapshot_time(spark: SparkSession, root: str) -> DataFrame:
    """Time of each account's last clean snapshot strictly before the cut-off."""
    return snap.last_snapshot_time(_clean(spark, root), instant(BEFORE_2024))


def select_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Clean snapshots of directory accounts taken strictly before the cut-off."""
    return snap.select_snapshots(_clean(spark, root), _t(spark, root, "accounts"), instant(BEFORE_2024))


def previous_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """For each readable profile lookup, the account's latest clean snapshot strictly before it."""
    probes = (
        landed.read_profiles(_t(spark, root, "profiles"))
        .select(F.col("id").alias("account_id"), F.col("observed_dt").alias("probe_dt"))
        .distinct()
    )
    out = lookups.previous_snapshot(probes, _t(spark, root, "snapshots"))
    return out.select(
        F.col("account_id").alias("id"),
        F.col("probe_dt").alias("observed_dt"),
        "added_dt",
        "followers",
        "friends",
    )


def attach_window_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Both snapshot instants of every pair of consecutive load ids."""
    return snap.attach_window_bounds(_t(spark, root, "snapshots"))


def snapshot_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counts, stored repeats and self-follow flag of every clean snapshot."""
    return snap.snapshot_sizes(_clean(spark, root))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive clean snapshots more than eight days apart."""
    return snap.snapshot_gaps(_clean(spark, root), GAP_HOURS)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """A deterministic surrogate id for each clean snapshot."""
    return snap.assign_ids(_clean(spark, root))


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Tracked accounts with no row in the stored directory."""
    return snap.orphan_accounts(_clean(spark, root), _t(spark, root, "accounts"))


# --- reports ----------------------------------------------------------------


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    """Members each account follows who follow it back, at its latest snapshot."""
    return rep.mutual_follows(_latest(spark, root))


def not_following_back(spark: SparkSession, root: str) -> DataFrame:
    """Members each account follows who do not follow it, at its latest snapshot."""
    return rep.not_following_back(_latest(spark, root))


def fans(spark: SparkSession, root: str) -> DataFrame:
    """Followers each account does not follow back, at its latest snapshot."""
    return rep.fans(_latest(spark, root))


def top_shared_followers(spark: SparkSession, root: str) -> DataFrame:
    """The hundred members following the most tracked accounts (ties included)."""
    return rep.top_shared_followers(_latest(spark, root), 100)


def most_active_members(spark: SparkSession, root: str) -> DataFrame:
    """The hundred members who followed and unfollowed most often (ties included)."""
    return rep.most_active_members(_changes(spark, root), 100)


def net_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The twenty accounts whose follower count grew most (ties included)."""
    return rep.net_growth_ranking(_clean(spark, root), 20)


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Follows and unfollows per account, relation and UTC day."""
    return rep.daily_change_counts(_changes(spark, root))


def account_churn_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account: snapshots, windows, and followers and friends gained and lost."""
    return rep.account_churn_summary(_clean(spark, root), _changes(spark, root))


def refollowers(spark: SparkSession, root: str) -> DataFrame:
    """Members who left an account, or were dropped by it, and came back."""
    return rep.refollowers(_changes(spark, root))


def quick_unfollows(spark: SparkSession, root: str) -> DataFrame:
    """Follows undone by the very next snapshot."""
    return rep.quick_unfollows(_changes(spark, root))


def follow_spans(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive snapshots holding each member; the lists are moved once, for changes and end snapshots."""
    log = _t(spark, root, "snapshots")
    placed = chg.place(log)
    changes = chg.diff_lists(chg.consecutive_lists(placed))
    return rep.follow_spans(snap.winning_keys(log), changes, chg.run_ends(placed))


def follower_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of followers by the week they were first seen."""
    return rep.follower_cohort_retention(_clean(spark, root))


def follower_count_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily follower and friend counts, carried forward over days without a poll."""
    return rep.follower_count_series(_clean(spark, root))


def follow_edges_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The observed follow graph at the as-of instant, with observer counts."""
    return rep.follow_edges_as_of(snapshot_as_of(spark, root))


def tracked_follow_graph(spark: SparkSession, root: str) -> DataFrame:
    """Follows between tracked accounts at their latest snapshots."""
    return rep.tracked_follow_graph(_latest(spark, root))


def two_sided_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """Whether the other tracked account saw each change between tracked accounts."""
    tracked = _clean(spark, root).select("account_id").distinct()
    return rep.two_sided_confirmation(_changes(spark, root), tracked)


def follower_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared followers of every pair of tracked accounts at their latest snapshots."""
    from followscope.operators.graph import follower_overlap as overlap

    return overlap(_latest(spark, root))


# --- accounts ---------------------------------------------------------------


def upsert_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account directory after folding in the landed profile lookups.

    Writes the directory as a new version of the accounts table and the
    profile rows that cannot update it, with their reason; returns the
    directory.
    """
    run = _run_folder(spark, "directory")
    acc.profile_upsert_quarantine(_t(spark, root, "profiles")).write.mode("overwrite").parquet(
        f"{run}/quarantine"
    )
    return _publish(spark, _directory(spark, root), f"{run}/accounts")


def lookup_account_ids(spark: SparkSession, root: str) -> DataFrame:
    """Exact lookup of every polled screen name in the stored directory."""
    names = acc.polled_names(_t(spark, root, "follower_pages"), _t(spark, root, "friend_pages"))
    return acc.lookup_account_ids(names, _t(spark, root, "accounts"))


def resolve_screen_names(spark: SparkSession, root: str) -> DataFrame:
    """Every polled screen name mapped to an id: stored first, then landed profiles.

    Names resolved through a lookup are recorded in a new version of the
    directory; returns the mapping.
    """
    run = _run_folder(spark, "resolve")
    accounts, profiles = _t(spark, root, "accounts"), _t(spark, root, "profiles")
    names = acc.polled_names(_t(spark, root, "follower_pages"), _t(spark, root, "friend_pages"))
    resolved = _publish(spark, acc.resolve_screen_names(names, accounts, profiles), f"{run}/names")
    acc.record_resolved(accounts, profiles, resolved).write.mode("overwrite").parquet(f"{run}/accounts")
    return resolved


def account_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every known or tracked account with its name and latest counts."""
    clean = _clean(spark, root)
    latest = snap.snapshot_sizes(clean.join(snap.latest_keys(clean), snap.KEY, "left_semi"))
    return acc.account_directory(_directory(spark, root), latest)


def screen_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Screen-name runs per account with the interval each was current."""
    return acc.screen_name_history(_t(spark, root, "profiles"))


def contested_names(spark: SparkSession, root: str) -> DataFrame:
    """Screen names seen on several ids, with their current holder."""
    return acc.contested_names(_t(spark, root, "profiles"))


def member_names(spark: SparkSession, root: str) -> DataFrame:
    """Latest known screen name of every id seen in lookups or friend pages."""
    friends = landed.read_friend_profiles(_t(spark, root, "friend_profiles"))
    return acc.member_names(_t(spark, root, "profiles"), friends)


def named_events(spark: SparkSession, root: str) -> DataFrame:
    """The change log with subject and object names attached."""
    return acc.named_events(_changes(spark, root), _directory(spark, root))


# --- landed sources -----------------------------------------------------------


def read_id_lists(spark: SparkSession, root: str) -> DataFrame:
    """Landed id pages merged into one list per poll, with completeness."""
    return landed.read_id_lists(_t(spark, root, "follower_pages"), _t(spark, root, "friend_pages"))


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Readable landed profile lookups, instants in UTC; unreadable rows go to a quarantine table."""
    run = _run_folder(spark, "profiles")
    profiles = _t(spark, root, "profiles")
    landed.profile_quarantine(profiles).write.mode("overwrite").parquet(f"{run}/quarantine")
    return landed.read_profiles(profiles)


def read_friend_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Landed friend-profile pages flattened to one row per friend."""
    return landed.read_friend_profiles(_t(spark, root, "friend_profiles"))


def stamp_utc(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed instant text with its UTC instant, null when invalid."""
    return landed.landed_instants(
        _t(spark, root, "follower_pages"),
        _t(spark, root, "friend_pages"),
        _t(spark, root, "profiles"),
        _t(spark, root, "friend_profiles"),
    )


def check_utc(spark: SparkSession, root: str) -> DataFrame:
    """Landed instant texts without an offset or not instants at all."""
    return landed.check_utc(
        {
            "follower_pages": (_t(spark, root, "follower_pages"), "added_dt"),
            "friend_pages": (_t(spark, root, "friend_pages"), "added_dt"),
            "profiles": (_t(spark, root, "profiles"), "observed_dt"),
            "friend_profiles": (_t(spark, root, "friend_profiles"), "observed_dt"),
        }
    )


# --- data quality -------------------------------------------------------------


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Keys identifying more than one distinct record."""
    return quality.check_unique(_t(spark, root, "snapshots"), _t(spark, root, "accounts"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing required values and null list members."""
    return quality.check_not_null(_t(spark, root, "snapshots"), _t(spark, root, "accounts"))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Over-long names and unknown verbs or relations."""
    return quality.check_domains(
        _t(spark, root, "accounts"), _t(spark, root, "profiles"), _changes(spark, root)
    )


# --- graph and sketches ---------------------------------------------------------


def _as_of_graph(spark: SparkSession, root: str) -> DataFrame:
    from followscope.operators.graph import graph_edges

    return graph_edges(follow_edges_as_of(spark, root))


def follower_graph_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of the observed follow graph at the as-of instant."""
    from followscope.operators.graph import pagerank

    return pagerank(_as_of_graph(spark, root))


def follow_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the observed follow graph, direction ignored."""
    from followscope.operators.graph import connected_components

    return connected_components(_as_of_graph(spark, root))


def graph_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of the observed follow graph by label propagation."""
    from followscope.operators.graph import label_propagation

    return label_propagation(_as_of_graph(spark, root))


def approx_distinct_followers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct followers each account has ever had."""
    from followscope.operators.sketches import approx_distinct_followers as est

    return est(_clean(spark, root))


def approx_follower_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts with strongly overlapping audiences, by MinHash LSH."""
    from followscope.operators.sketches import approx_follower_overlap as lsh

    return lsh(_latest(spark, root))


def approx_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current follower counts."""
    from followscope.operators.sketches import approx_size_quantiles as quantiles

    latest = _latest(spark, root)
    return quantiles(latest.select(F.size("followers").cast("long").alias("follower_count")))


# --- SQL table functions ------------------------------------------------------


def sql_previous_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The previous-snapshot table function, applied laterally to every clean snapshot."""
    from followscope.plans.sql_functions import PREVIOUS_FOR_EVERY_SNAPSHOT, register_sql_functions

    register_sql_functions(spark, _clean(spark, root))
    return spark.sql(PREVIOUS_FOR_EVERY_SNAPSHOT)


def sql_diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The pair-diff table function, from each account's first snapshot to its last before the cut-off."""
    from followscope.plans.sql_functions import DIFF_EARLIEST_TO_CUTOFF, register_sql_functions

    register_sql_functions(spark, _clean(spark, root))
    return spark.sql(DIFF_EARLIEST_TO_CUTOFF, args={"cutoff": BEFORE_2024})


# --- incremental maintenance --------------------------------------------------


def _split_log(spark: SparkSession, root: str):
    from followscope.params import exact_median

    log = _t(spark, root, "snapshots")
    cut = exact_median(log, "load_id")
    return log, cut


def apply_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Build a store from the first half of the log (by load_id), apply the rest, return the change table."""
    from followscope.plans.store import ChangeLogStore
    from followscope.plans.workspace import new_run_folder

    log, cut = _split_log(spark, root)
    store = ChangeLogStore(spark, new_run_folder(spark, "apply"))
    store.initialize(log.where(F.col("load_id") <= cut))
    store.apply(log.where(F.col("load_id") > cut))
    return store.changes()


def withdraw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store the log, take back every snapshot that another record contradicts; return the change table.

    A stored snapshot is doubtful if a valid record of its account and instant has
    other members. It goes to the store's table of withdrawn snapshots.
    """
    from followscope.plans.store import ChangeLogStore

    store = ChangeLogStore(spark, _run_folder(spark, "withdrawn"))
    rejected = store.initialize(_t(spark, root, "snapshots"))
    store.withdraw(rejected.where("status = 'conflict'").withColumn("reason", F.lit("contradicted by another record")))
    return store.changes()


def _store_and_new(spark: SparkSession, root: str):
    log, cut = _split_log(spark, root)
    keys = snap.winning_keys(log)
    store_keys = keys.where(F.col("load_id") <= cut).select(*snap.KEY)
    new_keys = keys.where(F.col("load_id") > cut).select(*snap.KEY)
    store_clean = snap.clean_snapshots(log).where(F.col("load_id") <= cut)
    return chg.changes_of_clean(store_clean), store_keys, new_keys


def straddling_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored change rows split by snapshots that arrive after the median load_id."""
    from followscope.plans.late import straddling_events as find

    store_changes, store_keys, new_keys = _store_and_new(spark, root)
    return find(store_changes, store_keys, new_keys)


def delete_straddling_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored change table after retracting the rows split by newly arrived snapshots.

    The store is written, then only the end-date partitions holding a split
    row are rewritten; the result is read back from the table.
    """
    from followscope.plans.late import straddled_end_keys
    from followscope.plans.store import ChangeLogStore
    from followscope.plans.workspace import new_run_folder

    log, cut = _split_log(spark, root)
    store = ChangeLogStore(spark, new_run_folder(spark, "retract"))
    store.initialize(log.where(F.col("load_id") <= cut))
    keys = snap.winning_keys(log)
    ends = straddled_end_keys(
        keys.where(F.col("load_id") <= cut).select(*snap.KEY),
        keys.where(F.col("load_id") > cut).select(*snap.KEY),
    )
    store.replace_windows(ends, spark.createDataFrame([], store.changes().schema))
    return store.changes()


def repair_late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each late snapshot (in load_id order) with the window it split."""
    from followscope.plans.late import repair_late_snapshots as late

    # The keys are looked up many times, so the lists that decide which are valid are read once.
    path = _run_folder(spark, "late")
    snap.winning_keys(_t(spark, root, "snapshots")).write.parquet(path)
    return late(spark.read.parquet(path))


def verify_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Replay the incrementally maintained log onto each account's first snapshot and compare."""
    from followscope.plans.late import replay_consistency

    log = apply_snapshots(spark, root)
    clean = _clean(spark, root)
    bounds = clean.groupBy("account_id").agg(
        F.min("added_dt").alias("first_dt"), F.max("added_dt").alias("latest_dt")
    )
    first = clean.join(bounds.select("account_id", F.col("first_dt").alias("added_dt")), snap.KEY, "left_semi")
    latest = clean.join(bounds.select("account_id", F.col("latest_dt").alias("added_dt")), snap.KEY, "left_semi")
    return replay_consistency(first, latest, log)


# --- ingestion ----------------------------------------------------------------


def ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed batch into a store built from the snapshot log; return the change table.

    Writes the updated directory, the rejected polls and the store (stored
    snapshots, change table, quarantine) under a fresh run folder.
    """
    from followscope.plans.ingest import landed_snapshots
    from followscope.plans.store import ChangeLogStore
    from followscope.plans.workspace import new_run_folder

    run = new_run_folder(spark, "ingest")
    _directory(spark, root).write.mode("overwrite").parquet(f"{run}/accounts")
    directory = spark.read.parquet(f"{run}/accounts")
    pages = _t(spark, root, "follower_pages"), _t(spark, root, "friend_pages")
    landed.read_id_lists(*pages).write.mode("overwrite").parquet(f"{run}/id_lists")
    accepted, rejected = landed_snapshots(spark.read.parquet(f"{run}/id_lists"), directory)
    rejected = rejected.unionByName(landed.undated_polls(*pages), allowMissingColumns=True)
    rejected.write.mode("overwrite").parquet(f"{run}/rejected_polls")
    store = ChangeLogStore(spark, f"{run}/store")
    store.initialize(_t(spark, root, "snapshots"))
    store.apply(accepted)
    return store.changes()


# --- streaming ----------------------------------------------------------------


def stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the snapshot log into a store; return the change table.

    The files of a finished table are in no particular order, so what is there
    is one micro-batch, in which the load id decides.
    """
    from followscope.plans.store import ChangeLogStore
    from followscope.plans.workspace import new_run_folder
    from followscope.sources.tables import table_path
    from followscope.streaming.snapshots import stream_snapshot_log

    run = new_run_folder(spark, "stream")
    query = stream_snapshot_log(
        spark, table_path(root, "snapshots"), f"{run}/store", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return ChangeLogStore(spark, f"{run}/store").changes()


def stream_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the snapshot log into a per-account table of current counts; return that table."""
    from followscope.plans.workspace import new_run_folder
    from followscope.sources.tables import table_path
    from followscope.streaming.snapshots import stream_follower_counts as run_counts

    run = new_run_folder(spark, "counts")
    query = run_counts(spark, table_path(root, "snapshots"), f"{run}/counts", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/counts")


def stream_account_directory(spark: SparkSession, root: str) -> DataFrame:
    """Stream profile lookups into the directory, starting from the stored one; return the directory."""
    from followscope.plans.workspace import new_run_folder
    from followscope.sources.tables import table_path
    from followscope.streaming.directory import start_directory_stream

    run = new_run_folder(spark, "directory")
    queries = start_directory_stream(
        spark, _t(spark, root, "accounts"), table_path(root, "profiles"), f"{run}/accounts", f"{run}/checkpoint", 1
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{run}/accounts")


def stream_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed profiles and pages into the directory and the store; return the change table.

    The directory stream runs first, so every poll is resolved against the
    directory that the whole landed batch yields; then the page stream emits
    snapshots as polls complete. Polls still incomplete are written next to
    the store.
    """
    from followscope.plans.store import ChangeLogStore
    from followscope.plans.workspace import new_run_folder
    from followscope.sources.tables import table_path
    from followscope.streaming.directory import start_directory_stream
    from followscope.streaming.landed import incomplete_polls, start_page_stream

    run = new_run_folder(spark, "landed")
    for q in start_directory_stream(
        spark, _t(spark, root, "accounts"), table_path(root, "profiles"), f"{run}/accounts", f"{run}/checkpoint/profiles", 1
    ):
        q.awaitTermination()
    store = ChangeLogStore(spark, f"{run}/store")
    store.initialize(_t(spark, root, "snapshots"))
    pages = start_page_stream(
        spark,
        table_path(root, "follower_pages"),
        table_path(root, "friend_pages"),
        f"{run}/accounts",
        store,
        f"{run}/pages",
        f"{run}/checkpoint/pages",
    )
    pages.awaitTermination()
    incomplete_polls(spark, f"{run}/pages", f"{run}/accounts").write.mode("overwrite").parquet(
        f"{run}/incomplete_polls"
    )
    return store.changes()


def unfollow_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each current follower leaves before the account's next snapshot.

    The membership runs the model learns from are written once and read by
    its three aggregates.
    """
    from followscope.operators.forecast import unfollow_forecast as forecast

    run = _run_folder(spark, "forecast")
    spans = _publish(spark, follow_spans(spark, root), f"{run}/spans")
    return forecast(spans)


# --- building blocks of the change log, each as its own job -----------------------


def pair_consecutive_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every clean snapshot with its predecessor's instant (null for an account's first)."""
    seq = snap.snapshot_sequence(_clean(spark, root).select(*snap.KEY))
    return seq.select("account_id", "prev_dt", "added_dt")


def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    """Each clean snapshot's lists as sets: distinct ids in ascending order."""
    return snap.with_id_sets(_clean(spark, root).select(*snap.KEY, "followers", "friends"))


def explode_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct member of every clean snapshot list."""
    return chg.explode_members(_clean(spark, root))


def member_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """The change log computed from one row per member and run of windows (the form for huge lists)."""
    return chg.diff_by_member(_t(spark, root, "snapshots"))


def orient_events(spark: SparkSession, root: str) -> DataFrame:
    """Member changes of consecutive snapshots, each with its subject and object."""
    return chg.orient(chg.member_changes(_t(spark, root, "snapshots")), keep_member=True)


def new_followers(spark: SparkSession, root: str) -> DataFrame:
    """Followers present in a snapshot but not in the account's previous one."""
    return chg.single_branch(_t(spark, root, "snapshots"), "follower", "follow")


def lost_followers(spark: SparkSession, root: str) -> DataFrame:
    """Followers of the previous snapshot missing from the next one."""
    return chg.single_branch(_t(spark, root, "snapshots"), "follower", "unfollow")


def new_friends(spark: SparkSession, root: str) -> DataFrame:
    """Accounts followed in a snapshot but not in the previous one."""
    return chg.single_branch(_t(spark, root, "snapshots"), "friend", "follow")


def abandoned_friends(spark: SparkSession, root: str) -> DataFrame:
    """Accounts followed in the previous snapshot but no longer in the next one."""
    return chg.single_branch(_t(spark, root, "snapshots"), "friend", "unfollow")


def union_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct union of the four branches, which one pass over the lists tells apart."""
    return chg.relationship_events(_changes(spark, root))


# --- sources and sinks on their own ---------------------------------------------


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register every table as a view and query them with SQL: rows and key ranges per table."""
    from followscope.sources.tables import register_views

    register_views(spark, root)
    return spark.sql(
        """
        SELECT 'snapshots' AS table_name, count(*) AS row_count, count(DISTINCT account_id) AS ids,
               min(added_dt) AS first_dt, max(added_dt) AS last_dt FROM snapshots
        UNION ALL
        SELECT 'accounts', count(*), count(DISTINCT id), min(added_dt), max(updated_dt) FROM accounts
        UNION ALL
        SELECT 'follower_pages', count(*), count(DISTINCT screen_name), NULL, NULL FROM follower_pages
        UNION ALL
        SELECT 'friend_pages', count(*), count(DISTINCT screen_name), NULL, NULL FROM friend_pages
        UNION ALL
        SELECT 'profiles', count(*), count(DISTINCT id), NULL, NULL FROM profiles
        UNION ALL
        SELECT 'friend_profiles', count(*), count(DISTINCT screen_name), NULL, NULL FROM friend_profiles
        """
    )


def append_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store the first half of the log, then append the second half's new keys; return the stored table."""
    from followscope.plans.store import ChangeLogStore
    from followscope.plans.workspace import new_run_folder

    log, cut = _split_log(spark, root)
    store = ChangeLogStore(spark, new_run_folder(spark, "append"))
    store.store_snapshots(log.where(F.col("load_id") <= cut))
    store.store_snapshots(log.where(F.col("load_id") > cut))
    return store.snapshots()


def append_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the change log as a table partitioned by UTC end date; return it read back."""
    from followscope.plans.store import ChangeLogStore
    from followscope.plans.workspace import new_run_folder

    store = ChangeLogStore(spark, new_run_folder(spark, "events"), buckets=1)
    store.write_changes(_changes(spark, root))
    return store.changes()


def assemble_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Landed polls whose two lists are complete, resolved to an account: snapshot records."""
    from followscope.plans.ingest import landed_snapshots

    lists = landed.read_id_lists(_t(spark, root, "follower_pages"), _t(spark, root, "friend_pages"))
    accepted, _ = landed_snapshots(lists, _directory(spark, root))
    return accepted.select("account_id", "added_dt", "followers", "friends")


# --- whole histories ------------------------------------------------------------


def follower_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Followers lost per account and ISO week, relative to those at the start of the week."""
    return rep.follower_churn_rate(snap.follower_counts(_t(spark, root, "snapshots")), _changes(spark, root))


def suggest_follows(spark: SparkSession, root: str) -> DataFrame:
    """Ten accounts for each tracked account to follow: those that the accounts it follows follow most."""
    return rep.suggest_follows(_latest(spark, root))


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot history as one full list per account and month and differences in between.

    Writes it as a table, rebuilds the snapshots from that table and writes
    the keys of those that differ from the log next to it; there should be none.
    """
    from followscope.functions.members import set_digest
    from followscope.operators import history

    run = _run_folder(spark, "history")
    compact = _publish(spark, history.compact_history(_t(spark, root, "snapshots")), f"{run}/history")
    digests = lambda df: df.select(*snap.KEY, F.struct(set_digest(F.col("followers")), set_digest(F.col("friends"))).alias("sets"))
    stored = digests(_clean(spark, root))
    rebuilt = digests(history.rebuild_snapshots(compact)).withColumnRenamed("sets", "rebuilt")
    differing = stored.join(rebuilt, snap.KEY, "full").where(~F.col("sets").eqNullSafe(F.col("rebuilt")))
    differing.select(*snap.KEY).write.parquet(f"{run}/differing")
    return compact


def mend_truncated_lists(spark: SparkSession, root: str) -> DataFrame:
    """The change log without the mass unfollows and refollows around lists that a poll cut short.

    Writes the truncated lists' keys as a table.
    """
    from followscope.operators import history

    clean = _clean(spark, root)
    truncated = _publish(spark, history.truncated_lists(clean), f"{_run_folder(spark, 'mended')}/truncated")
    return history.changes_without(clean, truncated)


# --- raw responses ----------------------------------------------------------------


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Raw responses as typed pages and profiles; writes the unreadable ones to a quarantine table."""
    from followscope.sources import responses

    run = _run_folder(spark, "responses")
    read = _publish(spark, responses.read_responses(_t(spark, root, "responses")), f"{run}/read")
    read.where(F.col("reason").isNotNull()).write.parquet(f"{run}/quarantine")
    return read


def landed_poll_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long each landed poll took until both its lists were complete."""
    from followscope.sources import responses

    return responses.poll_latency(responses.response_pages(responses.read_responses(_t(spark, root, "responses"))))


def load_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load raw responses day by day into a store made from the log; return its change log.

    Polls that still wait for pages or for an account at the end are written to `open_polls`.
    """
    from followscope.plans.responses import ResponseStore

    run = _run_folder(spark, "loaded")
    read = read_responses(spark, root).withColumn("day", utc_date(F.col("arrived_dt")))
    store = ResponseStore(spark, f"{run}/store")
    store.start(_directory(spark, root), _t(spark, root, "snapshots"))
    for (day,) in sorted(read.select("day").distinct().collect()):
        store.load(read.where(F.col("day") == F.lit(day)).drop("day"), day)
    store.open_polls().write.parquet(f"{run}/open_polls")
    return store.log.changes()
