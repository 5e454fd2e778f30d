"""The prefix tree of conversations, built by cutting sequences at half depth.

Every sequence of turns is cut in the middle. The cut prefix gets a name, a digest of
what lies above; it is the root of the lower tree that the rest belongs to. Upper trees
and lower ones are again cut in the middle, all at once, until each part is a single
turn. So a name costs as many steps as the depth has binary digits, and equal
prefixes of any conversations have equal names.

Totals of subtrees go the other way. A node hands its own to the cut above it in each
tree that it was in the lower part of; a cut hands its sum to all nodes of the upper
tree it hangs from. Each ancestor is reached exactly once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Ids of this many neighbouring conversations at most are joined into one piece of text.
PIECE = 65_536
#: One row for each prefix of a conversation. `names[i]` is the name of its first i turns.
#: `cuts` are the cuts above the node, one for each binary digit of its depth that is set;
#: `path` is the part of the upper tree that leads to it if it is a cut itself.
PREFIXES = """
inline(transform(names, (name, i) -> named_struct(
  'depth', i,
  'name', name,
  'parent', if(i > 0, names[i - 1], null),
  'words', if(i > 0, words[i - 1], 0),
  'cuts', transform(
    filter(sequence(0, 31), b -> shiftright(i, b) % 2 = 1),
    b -> names[shiftleft(shiftright(i, b), b) - 1]
  ),
  'path', slice(names, i + 2 - ((i + 1) & -(i + 1)), (i + 1) & -(i + 1))
)))
"""


def digest(text: Column) -> Column:
    """128 bits of the SHA-256 of a text, as hexadecimal digits."""
    return F.substring(F.sha2(text, 256), 1, 32)


def _prefix_names(longest: int) -> Column:
    """Names of all prefixes of `turns`, from the empty one to the whole."""

    def halved(names: Column, size: int) -> Column:
        """Names at every half of `size` turns, from those at every `size`."""

        def cut(name: Column, number: Column) -> Column:
            above = F.slice("turns", number * size + 1, F.lit(size // 2))
            below = digest(F.concat(name, F.array_join(above, "")))
            return F.when(number * size + size // 2 <= F.size("turns"), F.array(name, below)).otherwise(F.array(name))

        return F.flatten(F.transform(names, cut))

    names = F.array(F.lit(""))
    for digit in range(longest.bit_length(), 0, -1):
        names = halved(names, 1 << digit)
    return names


def _digest_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversation ids of each name, ascending and joined by commas.

    The text is put together in pieces by all tasks; only the digest itself, which
    has to read it from front to back, is left to one task per name.
    """
    pieces = ends.groupBy("name", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own == name:
                    running.update(b",")
                else:
                    if name is not None:
                        done.append((name, running.hexdigest()))
                    name, running = own, hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*done)] or empty, names=["name", "ends_sha256"])
        if name is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([running.hexdigest()])], names=["name", "ends_sha256"])

    empty = [pa.array([], pa.string())] * 2
    return (
        pieces.repartition("name").sortWithinPartitions("name", "piece").select("name", "ids")
        .mapInArrow(digests, "name string, ends_sha256 string")
    )


def conversation_prefixes(spark: SparkSession, turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix tree of conversations, with what sharing prefixes would save.

    `turns` has conv_id, turn, role and text. Turns are ordered by number, one
    without a number first; turns of the same number by their digests. Two turns are
    the same if role and text are, where null counts as empty. `conversations` may
    list further ids (conv_id) of conversations that may have no turn. Rows without a
    conv_id and further columns are not read. An empty table has no tree. The digests
    of one conversation's turns have to fit in a row; its texts do not. `folder` is
    a shared location for the tables in between.

    Returns for each node conv_id (its least member), depth, parent_conv_id, n_convs,
    n_children, n_leaves of its subtree, saved_tokens (words of repeated turns in the
    subtree) and ends_sha256, a digest of the ids of conversations that end there.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    symbol = digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", symbol.alias("symbol"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    ordered = F.array_sort(F.collect_list("t"))
    sequences = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("t"))
    sequences.select("conv_id", F.col("t.symbol").alias("turns"), F.col("t.words").alias("words")).write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")
    longest = sequences.agg(F.max(F.size("turns"))).first()[0] or 0
    named = sequences.select("conv_id", "words", _prefix_names(longest).alias("names"))

    members = named.select("conv_id", F.size("words").alias("length"), F.expr(PREFIXES))
    # All that is grouped by follows from the name.
    nodes = members.groupBy("depth", "name", "parent", "words", "cuts", "path").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest")
    )
    leaf = (F.col("longest") == F.col("depth")).cast("bigint")
    nodes.select("*", leaf.alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    at_cuts = nodes.select(F.explode("cuts").alias("name"), "leaves", "saved").groupBy("name").agg(*sums)
    grafted = at_cuts.join(nodes.select("name", "path"), "name").select(F.explode("path").alias("name"), "leaves", "saved", F.lit(0).alias("children"))
    children = nodes.filter("parent IS NOT NULL").select(F.col("parent").alias("name"), F.lit(0), F.lit(0), F.lit(1))
    below = grafted.union(children).groupBy("name").agg(
        F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"), F.sum("children").alias("n_children")
    )
    ends = _digest_of_ids(named.select(F.element_at("names", -1).alias("name"), "conv_id"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    or_none = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (
        nodes.drop("cuts", "path").join(parents, "parent", "left").join(below, "name", "left").join(ends, "name", "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            "parent_conv_id",
            "n_convs",
            or_none("n_children").alias("n_children"),
            (F.col("leaves") + or_none("leaves_below")).alias("n_leaves"),
            (F.col("saved") + or_none("saved_below")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
