"""From snapshot pairs to the change log.

For a pair (P, C) of snapshots of one account, ids in C's followers but not
P's are new followers ('follower', member follows account), ids only in P's
followers are lost followers, and likewise for friends ('friend', account
follows member). Both windows bounds are the snapshot instants: they bound
when the change happened.

`changes` carries the observing account and the relation; the classic
observer-free event log is its distinct five-column projection.

A long history is cut into runs of consecutive snapshots, which share the snapshot
between them, and lists of very many members into parts by a hash of the member. All
pairs of a run and part are compared in one task, so each list is moved once, the diff
of one account spreads over tasks and no shuffled row holds a whole long list. An account
that is polled often mostly shows the same lists again; snapshots of a long history whose
lists are those of both neighbours are moved without them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from followscope.operators.snapshots import (
    KEY,
    LIST_HASHES,
    clean_at,
    is_valid,
    one_value,
    sized_winning_keys,
    snapshot_sequence,
    winning_keys,
)
from followscope.schemas import CHANGE_COLUMNS, EVENT_COLUMNS

#: Members of a list that one row holds; longer lists are cut into parts of about this size.
PART_MEMBERS = 4_000_000
#: Members of a relation that the lists of a run hold together; a run has four snapshots at least.
RUN_MEMBERS = 1_000_000
#: Snapshots of a run that may be named as those to move with their lists; if there are more, all are.
RUN_TURNS = 256
#: Consecutive windows for which one row notes a member: one for each bit of a long.
NOTED_WINDOWS = 64


def _oriented(ids: Column, relation: str, verb: str) -> Column:
    """Turn a list of member ids into change structs of one relation and verb."""
    account = F.col("account_id")

    def build(member: Column) -> Column:
        subject, obj = (member, account) if relation == "follower" else (account, member)
        return F.struct(
            F.lit(relation).alias("relation"),
            subject.alias("subject_id"),
            F.lit(verb).alias("verb"),
            obj.alias("object_id"),
        )

    return F.transform(ids, build)


def diff_lists(pairs: DataFrame) -> DataFrame:
    """Change rows of paired lists.

    Input columns: account_id, event_start_dt, event_end_dt, followers,
    friends (the later snapshot) and prev_followers, prev_friends (the
    earlier one). `array_except` treats lists as sets, so order and repeats
    never produce changes, and each member gives at most one row per
    relation and verb.
    """
    f, pf = F.col("followers"), F.col("prev_followers")
    r, pr = F.col("friends"), F.col("prev_friends")
    rows = F.concat(
        _oriented(F.array_except(f, pf), "follower", "follow"),
        _oriented(F.array_except(pf, f), "follower", "unfollow"),
        _oriented(F.array_except(r, pr), "friend", "follow"),
        _oriented(F.array_except(pr, r), "friend", "unfollow"),
    )
    return pairs.select(
        "account_id", "event_start_dt", "event_end_dt", F.inline(rows)
    ).select(*CHANGE_COLUMNS)


def with_predecessors(placed: DataFrame) -> DataFrame:
    """Each snapshot beside its predecessor, in the columns that `diff_lists` takes.

    Input: clean snapshots with their successor's instant, columns
    account_id, added_dt, next_dt, followers, friends.
    Both sides of the join are the same table, so they share its exchange; an
    account's windows spread over many tasks.
    """
    earlier = placed.where(F.col("next_dt").isNotNull()).select(
        "account_id",
        F.col("added_dt").alias("event_start_dt"),
        F.col("next_dt").alias("event_end_dt"),
        F.col("followers").alias("prev_followers"),
        F.col("friends").alias("prev_friends"),
    )
    later = placed.select("account_id", F.col("added_dt").alias("event_end_dt"), "followers", "friends")
    return earlier.join(later, ["account_id", "event_end_dt"])


def diff_consecutive(placed: DataFrame) -> DataFrame:
    """Change rows of consecutive snapshots; the input is that of `with_predecessors`."""
    return diff_lists(with_predecessors(placed))


def diff_windows(clean: DataFrame, windows: DataFrame) -> DataFrame:
    """Change rows of chosen windows (account_id, prev_dt, added_dt) of clean snapshots.

    Each window is joined to its two snapshots; windows without both give nothing.
    """
    earlier = clean.select(
        "account_id",
        F.col("added_dt").alias("event_start_dt"),
        F.col("followers").alias("prev_followers"),
        F.col("friends").alias("prev_friends"),
    )
    later = clean.select("account_id", F.col("added_dt").alias("event_end_dt"), "followers", "friends")
    chosen = windows.select(
        "account_id", F.col("prev_dt").alias("event_start_dt"), F.col("added_dt").alias("event_end_dt")
    ).distinct()
    pairs = chosen.join(earlier, ["account_id", "event_start_dt"]).join(later, ["account_id", "event_end_dt"])
    return diff_lists(pairs)


def changes_of_clean(clean: DataFrame) -> DataFrame:
    """The change log of already-clean snapshots: every consecutive pair of each account."""
    seq = snapshot_sequence(clean.select(*KEY))
    placed = clean.join(seq.select(*KEY, "next_dt"), KEY, "inner")
    return diff_consecutive(placed)


def cuts(winners: DataFrame, part_members: int) -> DataFrame:
    """How to cut the accounts whose lists are too many or too long for one task; others have no row.

    Columns: account_id, parts, every (the snapshots of a run) and starts, the first
    snapshot of each run with its predecessor's instant and the run's `turns`. The length
    of an account's longest list decides; if `winners` do not tell `members`, runs have 64
    snapshots. An account is cut into the same parts at all times.

    The turns are the snapshots whose lists differ from those before or after them, and
    both ends of the run. They are null if there are more than `RUN_TURNS`, and if
    `winners` have no hashes of the lists.
    """
    longest = F.max("members") if "members" in winners.columns else F.lit(RUN_MEMBERS // 64)
    hashes = [one_value(h).alias(h) if h in winners.columns else F.lit(None).cast("long").alias(h) for h in LIST_HASHES]
    keys = winners.groupBy(*KEY).agg(longest.alias("members"), *hashes)
    sizes = keys.groupBy("account_id").agg(F.max("members").alias("members"), F.count(F.lit(1)).alias("n"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("members") / part_members)).cast("int")
    every = F.greatest(F.lit(4), F.floor(RUN_MEMBERS * F.col("parts") / F.greatest(F.lit(1), "members"))).cast("int")
    large = sizes.withColumn("parts", parts).withColumn("every", every).where("parts > 1 OR n > every")
    ordered = snapshot_sequence(keys.select(*KEY, *LIST_HASHES)).join(large.drop("members", "n"), "account_id")
    ordered = ordered.withColumn("run", F.floor((F.col("seq") - 1) / F.col("every")))
    by_time = Window.partitionBy("account_id", "run").orderBy("added_dt")
    repeated = [F.col(h) == beside(h).over(by_time) for h in LIST_HASHES for beside in (F.lag, F.lead)]
    ordered = ordered.withColumn("turn", ~F.coalesce(reduce(and_, repeated), F.lit(False)))
    runs = ordered.groupBy("account_id", "run", "parts", "every").agg(
        F.min(F.struct("added_dt", "prev_dt")).alias("first"), F.collect_list(F.when(F.col("turn"), F.col("added_dt"))).alias("turns")
    )
    start = F.struct("first.added_dt", "first.prev_dt", F.when(F.size("turns") <= RUN_TURNS, F.col("turns")).alias("turns"))
    return runs.groupBy("account_id", "parts", "every").agg(F.sort_array(F.collect_list(start)).alias("starts"))


def _started(starts: Column, at: Column) -> Column:
    """How many of the `starts`, in ascending order, are not after `at`; found by halving."""
    step = lambda found, width: F.when(F.get(starts, found + width - 1)["added_dt"] <= at, found + width).otherwise(found)
    return F.aggregate(F.array(*(F.lit(2**n) for n in range(24, -1, -1))), F.lit(0), step)


def in_runs(snapshots: DataFrame, cut: DataFrame) -> DataFrame:
    """Snapshots with `run` and `part`: one row for each part of a snapshot's lists, and for each run it is in.

    The last snapshot of a run is also the first of the next one, so that each pair of
    consecutive snapshots is in one run. Each snapshot has all parts, be they empty.
    Both lists are null where they are those of the snapshots before and after.
    Accounts are cut once in about `RUN_MEMBERS` members, so the table `cut` is small
    and goes to all tasks.
    """
    rows = snapshots.join(F.broadcast(cut), "account_id", "left")
    rows = rows.withColumn("run", F.when(F.col("starts").isNull(), 0).otherwise(_started(F.col("starts"), F.col("added_dt")) - 1))
    needed = F.coalesce(F.array_contains(F.get("starts", F.col("run"))["turns"], F.col("added_dt")), F.lit(True))
    rows = rows.withColumns({ids: F.when(needed, F.col(ids)) for ids in ("followers", "friends")})
    last = F.get("starts", F.col("run") + 1)["prev_dt"] == F.col("added_dt")
    rows = rows.withColumn("run", F.explode(F.when(last, F.array("run", F.col("run") + 1)).otherwise(F.array("run"))))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    some = lambda ids: F.when(F.coalesce("parts", F.lit(1)) == 1, F.col(ids)).otherwise(
        F.filter(ids, lambda member: F.pmod(F.xxhash64(member), F.col("parts")) == F.col("part"))
    )
    return rows.withColumns({"followers": some("followers"), "friends": some("friends")}).drop("parts", "starts")


def _same_run(*order: str) -> WindowSpec:
    """The rows that hold the same part of the lists of a run."""
    return Window.partitionBy("account_id", "run", "part").orderBy(*order)


def place(snapshots: DataFrame, winners: DataFrame | None = None, part_members: int = PART_MEMBERS) -> DataFrame:
    """The clean snapshots of a log, each with its `run`, `part` and position `seq` in its account.

    Replays go here, where the records of an instant are together, so the lists are not
    moved for it. `winners` only tell where to cut and which snapshots of a long history
    show the lists of both neighbours again, whose own are then null; they are found here
    if not given.
    """
    cut = cuts(sized_winning_keys(snapshots) if winners is None else winners, part_members)
    valid = snapshots.where(is_valid() & F.col("account_id").isNotNull() & F.col("added_dt").isNotNull())
    rows = in_runs(valid, cut)
    by_time = _same_run("added_dt")
    least = F.min("load_id").over(by_time.rangeBetween(Window.currentRow, Window.currentRow))
    rows = rows.withColumns({"least": least, "seq": F.dense_rank().over(by_time)}).where(F.col("load_id").eqNullSafe(F.col("least")))
    before = F.when(F.col("run") == 0, 0).otherwise(F.col("run") * F.col("every") - 1)
    return rows.withColumn("seq", F.col("seq") + before).drop("least", "every")


def consecutive_lists(placed: DataFrame) -> DataFrame:
    """Each placed snapshot beside its predecessor, in the columns that `diff_lists` takes.

    Pairs with a null list, which are those of equal lists, give no changes.
    """
    lists = F.struct(F.col("added_dt").alias("event_start_dt"), F.col("followers").alias("prev_followers"), F.col("friends").alias("prev_friends"))
    before = F.collect_list(lists).over(_same_run("seq").rangeBetween(-1, -1))
    return placed.withColumn("before", before).select(
        "account_id", F.col("added_dt").alias("event_end_dt"), "followers", "friends", F.inline("before")
    )


def run_ends(placed: DataFrame) -> DataFrame:
    """The placed snapshots that begin or end a run; each account's first and latest one are among them."""
    by_time = _same_run("added_dt")
    ends = placed.withColumns({"from": F.lag("seq").over(by_time), "to": F.lead("seq").over(by_time)})
    return ends.where("from IS NULL OR to IS NULL").select(*KEY, "followers", "friends")


def derive_events(snapshots: DataFrame, winners: DataFrame | None = None, part_members: int = PART_MEMBERS) -> DataFrame:
    """The full change log of a snapshot log: clean it, pair consecutive snapshots, diff.

    The winners per key (account_id, added_dt, load_id) are found from keys
    and load ids alone and tell where to cut long histories; the lists are
    then moved once and diffed against their predecessor. Passing `winners`
    already materialized (they are small) saves the scan of the lists that
    finding them needs. Lists of more than `part_members` are cut.
    """
    return diff_lists(consecutive_lists(place(snapshots, winners, part_members)))


def relationship_events(changes: DataFrame) -> DataFrame:
    """The observer-free event log: distinct subject, verb, object and window."""
    return changes.select(*EVENT_COLUMNS).distinct()


def diff_snapshots(snapshots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Net change between chosen snapshots (account_id, prev_dt, added_dt), adjacent or not.

    Pairs whose instants are not both clean snapshots of the account give
    nothing. Swapping the two instants swaps the verbs. Only the lists of the
    chosen snapshots are moved; with a change log at hand, `net_changes` needs none.
    """
    ends = pairs.select(*KEY).union(pairs.select("account_id", "prev_dt")).distinct()
    return diff_windows(clean_at(snapshots, winning_keys(snapshots), ends), pairs)


def net_changes(changes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Net change between snapshots (account_id, prev_dt, added_dt), worked out from the change log alone.

    A member's follows and unfollows take turns, so between two snapshots one kind
    outnumbers the other by one at most, and that is the net change. Equals
    `diff_snapshots` for pairs of clean snapshots with prev_dt before added_dt.
    """
    inside = changes.join(pairs.select("account_id", "prev_dt", "added_dt").distinct(), "account_id").where(
        (F.col("event_start_dt") >= F.col("prev_dt")) & (F.col("event_end_dt") <= F.col("added_dt"))
    )
    step = F.when(F.col("verb") == "follow", 1).otherwise(-1)
    net = inside.groupBy("account_id", "relation", "subject_id", "object_id", "prev_dt", "added_dt").agg(F.sum(step).alias("net"))
    return net.where("net <> 0").select(
        "account_id",
        "relation",
        "subject_id",
        F.when(F.col("net") > 0, "follow").otherwise("unfollow").alias("verb"),
        "object_id",
        F.col("prev_dt").alias("event_start_dt"),
        F.col("added_dt").alias("event_end_dt"),
    )


def first_last_pairs(clean: DataFrame) -> DataFrame:
    """For each account with two or more clean snapshots: (earliest, latest) as a pair."""
    return (
        clean.groupBy("account_id")
        .agg(F.min("added_dt").alias("prev_dt"), F.max("added_dt").alias("added_dt"))
        .where(F.col("prev_dt") < F.col("added_dt"))
    )


def member_column() -> Column:
    """The member a change is about: the follower for 'follower' rows, the friend otherwise."""
    return F.when(
        F.col("relation") == F.lit("follower"), F.col("subject_id")
    ).otherwise(F.col("object_id"))


# Reference SQL (DuckDB dialect) for the change log, written as a self-join
# of unnested members with EXCEPT, independent of the array-based plan above.
DERIVE_EVENTS_SQL = """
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
seq AS (
  SELECT account_id, added_dt,
         lag(added_dt) OVER (PARTITION BY account_id ORDER BY added_dt) AS prev_dt
  FROM clean
),
pairs AS (SELECT * FROM seq WHERE prev_dt IS NOT NULL),
mem AS (
  SELECT DISTINCT account_id, added_dt, 'follower' AS relation, unnest(followers) AS m FROM clean
  UNION
  SELECT DISTINCT account_id, added_dt, 'friend' AS relation, unnest(friends) AS m FROM clean
),
gained AS (
  SELECT p.account_id, p.prev_dt, p.added_dt, c.relation, c.m
  FROM pairs p JOIN mem c ON c.account_id = p.account_id AND c.added_dt = p.added_dt
  EXCEPT
  SELECT p.account_id, p.prev_dt, p.added_dt, o.relation, o.m
  FROM pairs p JOIN mem o ON o.account_id = p.account_id AND o.added_dt = p.prev_dt
),
lost AS (
  SELECT p.account_id, p.prev_dt, p.added_dt, o.relation, o.m
  FROM pairs p JOIN mem o ON o.account_id = p.account_id AND o.added_dt = p.prev_dt
  EXCEPT
  SELECT p.account_id, p.prev_dt, p.added_dt, c.relation, c.m
  FROM pairs p JOIN mem c ON c.account_id = p.account_id AND c.added_dt = p.added_dt
),
oriented AS (
  SELECT *, 'follow' AS verb FROM gained
  UNION ALL
  SELECT *, 'unfollow' AS verb FROM lost
)
SELECT account_id, relation,
       CASE WHEN relation = 'follower' THEN m ELSE account_id END AS subject_id,
       verb,
       CASE WHEN relation = 'follower' THEN account_id ELSE m END AS object_id,
       prev_dt AS event_start_dt, added_dt AS event_end_dt
FROM oriented
"""

RELATIONSHIP_EVENTS_SQL = (
    "SELECT DISTINCT subject_id, verb, object_id, event_start_dt, event_end_dt FROM ("
    + DERIVE_EVENTS_SQL
    + ")"
)

DIFF_SNAPSHOTS_SQL = """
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
ends AS (
  SELECT account_id, min(added_dt) AS a_dt, max(added_dt) AS b_dt FROM clean
  GROUP BY account_id HAVING count(*) >= 2
),
sides AS (
  SELECT e.account_id, e.a_dt, e.b_dt,
         a.followers AS af, a.friends AS ar, b.followers AS bf, b.friends AS br
  FROM ends e
  JOIN clean a ON a.account_id = e.account_id AND a.added_dt = e.a_dt
  JOIN clean b ON b.account_id = e.account_id AND b.added_dt = e.b_dt
)
SELECT account_id, 'follower' AS relation, m AS subject_id, 'follow' AS verb, account_id AS object_id, a_dt AS event_start_dt, b_dt AS event_end_dt
FROM (SELECT *, unnest(list_distinct(list_filter(bf, lambda x: NOT list_contains(af, x)))) AS m FROM sides)
UNION ALL
SELECT account_id, 'follower', m, 'unfollow', account_id, a_dt, b_dt
FROM (SELECT *, unnest(list_distinct(list_filter(af, lambda x: NOT list_contains(bf, x)))) AS m FROM sides)
UNION ALL
SELECT account_id, 'friend', account_id, 'follow', m, a_dt, b_dt
FROM (SELECT *, unnest(list_distinct(list_filter(br, lambda x: NOT list_contains(ar, x)))) AS m FROM sides)
UNION ALL
SELECT account_id, 'friend', account_id, 'unfollow', m, a_dt, b_dt
FROM (SELECT *, unnest(list_distinct(list_filter(ar, lambda x: NOT list_contains(br, x)))) AS m FROM sides)
"""


def explode_members(clean: DataFrame) -> DataFrame:
    """One row per distinct member of each snapshot list: (account_id, added_dt, relation, member_id).

    An empty list gives no rows, so callers that need every snapshot keep a
    separate table of snapshot keys.
    """
    return (
        clean.select(
            *KEY,
            F.explode(
                F.array(
                    F.struct(F.lit("follower").alias("relation"), F.col("followers").alias("ids")),
                    F.struct(F.lit("friend").alias("relation"), F.col("friends").alias("ids")),
                )
            ).alias("l"),
        )
        .select(*KEY, F.col("l.relation").alias("relation"), F.explode("l.ids").alias("member_id"))
        .distinct()
    )


def orient(members: DataFrame, keep_member: bool = False) -> DataFrame:
    """Turn member changes (account_id, relation, member_id, verb, window) into change rows.

    A follower change reads "member verb account"; a friend change reads
    "account verb member". With `keep_member` the member column stays.
    """
    follower = F.col("relation") == F.lit("follower")
    return members.select(
        "account_id",
        "relation",
        *(["member_id"] if keep_member else []),
        F.when(follower, F.col("member_id")).otherwise(F.col("account_id")).alias("subject_id"),
        "verb",
        F.when(follower, F.col("account_id")).otherwise(F.col("member_id")).alias("object_id"),
        "event_start_dt",
        "event_end_dt",
    )


def member_changes(snapshots: DataFrame, part_members: int = PART_MEMBERS // 4) -> DataFrame:
    """Member-level changes of a log's consecutive clean snapshots, from one row per member.

    Output: account_id, relation, member_id, verb, event_start_dt,
    event_end_dt. For accounts whose lists are too long to compare in one row:
    each member of a snapshot is noted in the window that the snapshot closes and
    in the one it opens. One aggregate by account, relation and member tells who was
    noted on one side only. An emptied list still yields its unfollows, which the
    snapshot before notes.

    The notes of `NOTED_WINDOWS` consecutive windows are bits of two numbers. The
    lists of a run are in one task before they are unnested, so lists are moved, once,
    and never a row for each member of each snapshot.
    """
    winners = sized_winning_keys(snapshots)
    place_of = ["account_id", "run", "part", "span"]
    lists = place(snapshots, winners, part_members).withColumn("notes", _notes()).select(
        "account_id", "run", "part", "followers", "friends", F.inline("notes")
    )
    relations = F.create_map(F.lit("follower"), "followers", F.lit("friend"), "friends")
    members = lists.select(*place_of, "later", "earlier", F.explode(relations).alias("relation", "ids")).select(
        *place_of, "later", "earlier", "relation", F.explode("ids").alias("member_id")
    )
    sides = members.groupBy(*place_of, "relation", "member_id").agg(F.bit_or("later").alias("later"), F.bit_or("earlier").alias("earlier"))
    bits = F.sequence(F.lit(0), F.lit(NOTED_WINDOWS - 1))
    changed = sides.where("later <> earlier").select(
        "account_id", "relation", "member_id", "span", "later", F.explode(F.filter(bits, lambda i: F.getbit(F.col("later").bitwiseXOR(F.col("earlier")), i) == 1)).alias("bit")
    )
    windows = snapshot_sequence(winners.select(*KEY)).where("prev_dt IS NOT NULL").select(
        "account_id", "seq", F.col("prev_dt").alias("event_start_dt"), F.col("added_dt").alias("event_end_dt")
    )
    verb = F.when(F.getbit("later", "bit") == 1, "follow").otherwise("unfollow")
    rows = changed.withColumns({"verb": verb, "seq": F.col("span") * NOTED_WINDOWS + F.col("bit")})
    return rows.join(windows, ["account_id", "seq"]).select(
        "account_id", "relation", "member_id", "verb", "event_start_dt", "event_end_dt"
    )


def _notes() -> Column:
    """Where the members of a snapshot are noted: spans of windows, with the bits of the later and the earlier side.

    A window has the number `seq` of the snapshot that closes it, and both are in one run.
    """
    span = lambda window: F.floor(window / NOTED_WINDOWS)
    bit = lambda window: F.call_function("shiftleft", F.lit(1).cast("long"), (window % NOTED_WINDOWS).cast("int"))
    none = F.lit(0).cast("long")
    closed, opened = F.col("seq"), F.col("seq") + 1
    # Nothing is noted in a window with null lists on one side, as both sides are equal.
    listed = lambda step: F.max(F.col("followers").isNotNull()).over(_same_run("seq").rangeBetween(step, step))
    later = F.when(listed(-1), bit(closed)).otherwise(none)
    earlier = F.when(listed(1), bit(opened)).otherwise(none)
    note = lambda number, later, earlier: F.struct(number.alias("span"), later.alias("later"), earlier.alias("earlier"))
    return F.when(span(closed) == span(opened), F.array(note(span(closed), later, earlier))).otherwise(
        F.array(note(span(closed), later, none), note(span(opened), none, earlier))
    )


def diff_by_member(snapshots: DataFrame) -> DataFrame:
    """The change log from `member_changes`, oriented into subject, verb and object."""
    return orient(member_changes(snapshots))


def single_branch(snapshots: DataFrame, relation: str, verb: str) -> DataFrame:
    """One of the four set differences of a snapshot log's consecutive snapshots, on its own.

    new followers ('follower', 'follow'), lost followers ('follower',
    'unfollow'), new friends ('friend', 'follow') and abandoned friends
    ('friend', 'unfollow').
    """
    column = "followers" if relation == "follower" else "friends"
    pairs = consecutive_lists(place(snapshots))
    now, before = F.col(column), F.col(f"prev_{column}")
    ids = F.array_except(now, before) if verb == "follow" else F.array_except(before, now)
    return orient(
        pairs.select(
            "account_id",
            F.lit(relation).alias("relation"),
            F.explode(ids).alias("member_id"),
            F.lit(verb).alias("verb"),
            "event_start_dt",
            "event_end_dt",
        )
    )


# The change log of the snapshots that no other record contradicts.
WITHDRAW_SNAPSHOTS_SQL = DERIVE_EVENTS_SQL.replace(
    "FROM snapshots",
    """FROM snapshots WHERE (account_id, added_dt) NOT IN (
    SELECT (account_id, added_dt) FROM snapshots
    WHERE len(list_filter(followers, lambda x: x IS NULL)) = 0 AND len(list_filter(friends, lambda x: x IS NULL)) = 0
    GROUP BY account_id, added_dt
    HAVING count(DISTINCT (list_sort(list_distinct(followers)), list_sort(list_distinct(friends)))) > 1
  )""",
).replace("  WHERE followers IS NOT NULL", "  AND followers IS NOT NULL")

# The four branches, each as a filter of the reference change log.
NEW_FOLLOWERS_SQL = f"SELECT * FROM ({DERIVE_EVENTS_SQL}) WHERE relation = 'follower' AND verb = 'follow'"
LOST_FOLLOWERS_SQL = f"SELECT * FROM ({DERIVE_EVENTS_SQL}) WHERE relation = 'follower' AND verb = 'unfollow'"
NEW_FRIENDS_SQL = f"SELECT * FROM ({DERIVE_EVENTS_SQL}) WHERE relation = 'friend' AND verb = 'follow'"
ABANDONED_FRIENDS_SQL = f"SELECT * FROM ({DERIVE_EVENTS_SQL}) WHERE relation = 'friend' AND verb = 'unfollow'"
