"""Groups of near-duplicate texts by SetSketch registers, likelihood and exact verification.

1. Every text becomes the set of its word shingles, and the set a SetSketch: in
   each register the least of exponentially spread hash values, truncated to its
   logarithm. Texts with equal sets are one class from here on; sets count as
   equal when their size and two 64-bit sums over all their shingles agree.
2. Classes whose registers agree in a whole band meet in a bucket. Within it the
   likelihood of all registers together tells which may be similar enough; these
   are joined into clusters. Only enough links to hold a cluster together leave
   a bucket.
3. The full sets of each cluster come together once, and links are decided on
   their exact intersections.

Large buckets and clusters are cut into blocks, and every pair of blocks is a
group of its own, so no task holds more than two blocks and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followscope.llm.columns import may_be_listed
from followscope.llm.textbatch import Texts, byte_classes, byte_values, hash_words, mix, slices, split_words
from followscope.operators.graph import connected_components

WORD_BYTES = byte_classes(b" \t\n\v\f\r")
#: Registers of a sketch, how many make a band, and the base of their logarithms.
#: Two sets of similarity 0.75 miss each other in all 32 bands five times in a million.
REGISTERS, BAND, BASE = 128, 4, 1.001
#: Clusters take pairs whose most likely similarity is this much below the one asked for: four standard errors.
MARGIN = 0.16
#: Most classes, and most shingles, in a block.
BLOCK_CLASSES, BLOCK_SHINGLES = 1024, 2_000_000
EDGES = "a bigint, b bigint"


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all rows, row by row, and where each row's begin.

    A text with fewer than `size` words has one shingle of all of them.
    """
    words = split_words(texts, WORD_BYTES)
    hashes = hash_words(texts, words, byte_values(True))
    counts = words.counts()
    row = np.repeat(np.arange(len(texts)), counts)
    made = np.full(len(hashes), size, dtype=np.uint64)
    reach = np.arange(len(hashes)) + size <= np.repeat(words.rows[1:], counts)
    for k in range(min(size, len(hashes))):
        made[: len(hashes) - k] = mix(made[: len(hashes) - k] * np.uint64(0x100000001B3) + hashes[k:])
    made, row = made[reach], row[reach]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = []
        for r in short.tolist():
            key = np.full(1, counts[r], dtype=np.uint64)
            for h in hashes[words.rows[r] : words.rows[r + 1]]:
                key = mix(key * np.uint64(0x100000001B3) + h)
            whole.append(key[0])
        made, row = np.append(made, np.array(whole, dtype=np.uint64)), np.append(row, short)
    order = np.lexsort((made, row))
    made, row = made[order], row[order]
    first = np.append(True, (made[1:] != made[:-1]) | (row[1:] != row[:-1]))[: len(made)]
    made, row = made[first], row[first]
    return made, np.searchsorted(row, np.arange(len(texts) + 1))


def sketch(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of each row's set; rows without shingles keep zeros.

    Each shingle sends a random sequence of growing values to random registers,
    the same in every text. Values beyond the largest that a row still needs are
    not drawn, so the work per row hardly depends on the size of its set.
    """
    sizes = np.diff(bounds)
    least = np.full(len(sizes) * REGISTERS, np.inf)
    reach = np.zeros(len(sizes))
    filled = sizes > 0
    reach[filled] = (np.log(REGISTERS) + 4) / sizes[filled]
    todo = np.flatnonzero(filled)
    while len(todo):
        # Rows with an empty register start again with twice the reach.
        own = np.zeros(len(sizes), dtype=bool)
        own[todo] = True
        row = np.repeat(np.arange(len(sizes)), sizes)
        active = own[row]
        row, state = row[active], shingles[active]
        value = np.zeros(len(row))
        while len(row):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            value = value - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52) / REGISTERS
            near = value <= reach[row]
            row, state, value = row[near], state[near], value[near]
            register = (mix(state) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(least, row * REGISTERS + register, value)
        todo = todo[np.isinf(least.reshape(-1, REGISTERS)[todo]).any(axis=1)]
        reach[todo] *= 2
    least = least.reshape(-1, REGISTERS)
    registers = np.zeros(least.shape, dtype=np.uint16)
    # Values lie between about 1e-12 and 20; their logarithms are counted down from 20.
    logs = np.floor((np.log(20.0) - np.log(least[filled])) / np.log(BASE))
    registers[filled] = np.clip(logs + 1, 1, 65535)
    return registers


def may_be_similar(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely similarity of a set and each of the others is at least `least`.

    The log-likelihood of the counts of larger, smaller and equal registers is
    concave in the similarity, so its slope at `least` tells on which side of it
    the maximum lies.
    """
    larger, smaller = (one > others).sum(axis=1), (one < others).sum(axis=1)
    equal = REGISTERS - larger - smaller
    u, v = size / (size + sizes), sizes / (size + sizes)
    only_one, only_other = np.maximum(u - v * least, 1e-9), np.maximum(v - u * least, 1e-9)
    both = np.maximum(1 - only_one - only_other, 1e-9)
    return equal / both - larger * v / only_one - smaller * u / only_other >= 0


def _spanning(n: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever `neighbours` connects: one fewer than members per component.

    `neighbours` tells for a member and an array of others which of them it is linked with.
    """
    links, waiting = [], np.arange(n)
    while len(waiting) > 1:
        frontier, waiting = [int(waiting[0])], waiting[1:]
        while frontier and len(waiting):
            member = frontier.pop()
            near = neighbours(member, waiting)
            links += [(member, int(x)) for x in waiting[near]]
            frontier += waiting[near].tolist()
            waiting = waiting[~near]
    return links


def _sketch_links(ids: np.ndarray, sizes: np.ndarray, rows: list[bytes], least: float) -> list[tuple[int, int]]:
    registers = np.frombuffer(b"".join(rows), dtype=np.uint16).reshape(-1, REGISTERS)
    near = lambda i, rest: may_be_similar(registers[i], registers[rest], sizes[i], sizes[rest], least)
    return [(ids[a], ids[b]) for a, b in _spanning(len(ids), near)]


def _exact_links(ids: np.ndarray, sizes: np.ndarray, rows: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links by full intersections, counted as products of membership matrices."""
    sets = np.frombuffer(b"".join(rows), dtype=np.uint64)
    _, column, holders = np.unique(sets, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), sizes)
    shared = holders[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    number = np.cumsum(np.append(False, column[1:] != column[:-1]))[: len(column)]
    common = np.zeros((len(ids), len(ids)), dtype=np.float32)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(number, (at, at + 4096))
        member = np.zeros((len(ids), 4096), dtype=np.float32)
        member[row[a:b], number[a:b] - at] = 1
        common += member @ member.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    return [(ids[a], ids[b]) for a, b in _spanning(len(ids), lambda i, rest: linked[i, rest])]


def _link_groups(grouped: DataFrame, links: Callable) -> DataFrame:
    """Apply `links` to each group of (group, doc_id, size, data) rows; distinct links between ids.

    Rows stream through in order of their group, and a group is handled as soon
    as it is complete, so a task holds one group at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in _with_end(batches):
            if batch is not None:
                own = pa.Table.from_batches([batch])
                rest = own if rest is None else pa.concat_tables([rest, own])
            if rest is None or not len(rest):
                continue
            groups = rest.column(0).to_numpy()
            starts = np.append(np.flatnonzero(np.append(True, groups[1:] != groups[:-1])), len(groups))
            complete = len(starts) - 1 if batch is None else len(starts) - 2
            out: list[tuple[int, int]] = []
            ids, sizes = rest.column(1).to_numpy(), rest.column(2).to_numpy()
            for a, b in zip(starts[:complete], starts[1 : complete + 1], strict=True):
                if b - a > 1:
                    out += links(ids[a:b], sizes[a:b], rest.column(3).slice(a, b - a).to_pylist())
            rest = rest.slice(starts[complete])
            if out:
                pairs = np.array(out, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], names=["a", "b"])

    return (
        grouped.select("group", "doc_id", "size", "data")
        .repartition("group")
        .sortWithinPartitions("group", "doc_id")
        .mapInArrow(run, EDGES)
        .distinct()
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _in_blocks(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Rows of `members` with `group`: one group for each pair of blocks of a `key`."""
    own = F.pmod(F.xxhash64("doc_id", key), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    return (
        members.withColumn("blocks", blocks.cast("int"))
        .withColumn("own", own)
        .withColumn("other", F.explode(other))
        .withColumn("group", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .drop("blocks", "own", "other")
    )


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Groups of texts linked by shingle sets of at least `percent` % similarity.

    Words are parted by ASCII white space and compared after lower-casing A-Z. A
    text with fewer than `size` words is one shingle; null, empty and blank texts
    have none and are linked with nothing. Ids are integers and name one text
    each; should one repeat, its rows are linked, and rows without one stay. `folder` is a shared location
    for the tables in between.

    Returns doc_id, n_shingles, component_id (the least id that links lead to,
    itself included) and kept (whether that is the document itself).
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column(1)):
                shingles, bounds = shingle_sets(rows, size)
                sums = [np.append(np.uint64(0), np.cumsum(x))[bounds] for x in (shingles, mix(shingles))]
                registers = sketch(shingles, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(rows.first, len(rows)),
                        pa.array(np.diff(bounds), pa.int64()),
                        *(pa.array(np.diff(x).view(np.int64)) for x in sums),
                        pa.array([x.tobytes() for x in registers], pa.binary()),
                    ],
                    names=["doc_id", "size", "sum", "sum_mixed", "data"],
                )

    texts.mapInArrow(sketches, "doc_id bigint, size bigint, sum bigint, sum_mixed bigint, data binary").write.parquet(
        f"{folder}/sketches"
    )
    sketched = spark.read.parquet(f"{folder}/sketches")
    same = ["size", "sum", "sum_mixed"]
    first = sketched.filter("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    # Each document with the first one of its class; those without words stand alone.
    sketched.select("doc_id", *same).join(first, same, "left").select(
        "doc_id", "size", F.coalesce("first_id", "doc_id").alias("first_id")
    ).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    leaders = classes.filter((F.col("size") > 0) & (F.col("doc_id") == F.col("first_id"))).select("doc_id")

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = REGISTERS // BAND
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, count, BAND)
            key = np.tile(np.arange(count, dtype=np.uint64), (len(batch), 1))
            for k in range(BAND):
                key = mix(key * np.uint64(0x100000001B3) + registers[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.reshape(-1).view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), count))],
                names=["bucket", "doc_id"],
            )

    leading = sketched.join(leaders, "doc_id", "left_semi").select("doc_id", "size", "data")
    banded = leading.select("doc_id", "data").mapInArrow(bands, "bucket bigint, doc_id bigint")
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    _in_blocks(banded.join(crowded, "bucket"), "bucket", F.ceil(F.col("members") / BLOCK_CLASSES)).select(
        "group", "doc_id"
    ).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets").join(leading, "doc_id")
    low = percent / 100 - MARGIN
    _link_groups(buckets, lambda ids, sizes, rows: _sketch_links(ids, sizes, rows, low)).write.parquet(f"{folder}/near")
    clusters = connected_components(spark.read.parquet(f"{folder}/near").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sized = clusters.withColumnRenamed("vertex_id", "doc_id").join(classes.select("doc_id", F.col("size").alias("n")).distinct(), "doc_id")
    totals = sized.groupBy("component_id").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_CLASSES), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    placed = sized.join(totals, "component_id").select("doc_id", "component_id", blocks.alias("needed"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column(0)):
                shingles, bounds = shingle_sets(rows, size)
                ends = bounds.tolist()
                data = [shingles[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                kept = [c.slice(rows.first, len(rows)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(np.diff(bounds), pa.int64()), pa.array(data, pa.binary())], names=fields
                )

    fields = ["doc_id", "component_id", "needed", "size", "data"]
    # Most texts are in no cluster and stay where they are.
    full = (
        may_be_listed(texts, "doc_id", clusters.select("vertex_id"))
        .where("listed")
        .join(placed.hint("shuffle_hash"), "doc_id")
        .select("text", "doc_id", "component_id", "needed")
        .mapInArrow(sets, "doc_id bigint, component_id bigint, needed bigint, size bigint, data binary")
    )
    _link_groups(
        _in_blocks(full, "component_id", F.col("needed")),
        lambda ids, sizes, rows: _exact_links(ids, sizes, rows, percent),
    ).write.parquet(f"{folder}/links")
    found = connected_components(spark.read.parquet(f"{folder}/links").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return (
        classes.join(found.select(F.col("vertex_id").alias("first_id"), F.col("component_id").alias("least")), "first_id", "left")
        .withColumn("component_id", F.coalesce("least", "first_id"))
        .select("doc_id", F.col("size").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
