"""Passages that an earlier document holds too, found level by level and removed.

A window of words can repeat only if the half windows in it do. So the first level
looks at half windows, and only those that several documents hold are extended to
twice that length:

1. Every window hangs on one of its half windows, the one of least hash. Equal
   windows choose alike, wherever they stand, so comparing the chosen ones misses
   nothing, though they are few: consecutive windows mostly share theirs.
2. Half windows that occur in a single document are dropped with all that hangs on
   them. Of the others, the stretch of text that a run of windows covers is
   compared as a whole; if an earlier document holds it, the run is settled.
3. What is left are the edges of passages, where one half window stands in
   different stretches. There single windows of full length are compared.

Windows and stretches are compared by two 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followscope.llm.columns import result_schema
from followscope.llm.textbatch import byte_classes, byte_values, hash_runs, hash_words, mix, ragged, slices, split_words

WORD_BYTES = byte_classes(b" \t\n\v\f\r")
#: Low bits that hold a position while the least hash is sought; no string has more words.
PLACE_BITS = 30
#: Hashes of texts tell rows apart that share an id.
ROW = ["doc_id", "text_key"]


def runs_of_windows(hashes: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that hang on the same half window.

    `hashes` are those of all words, `rows` tells where each text's begin. Returns
    the start of each run's first and last window, and the hash of its half window.
    """
    half = window // 2
    places = np.arange(len(hashes) - half + 1)
    if len(hashes) < window:
        return places[:0], places[:0], hashes[:0]
    halves = hash_runs(hashes, places, places + half)
    # Of equal hashes the rightmost is the least.
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (halves & ~low) | (low - places.astype(np.uint64))
    reach, size = window - half + 1, 1
    while 2 * size <= reach:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < reach:
        least = np.minimum(least[: size - reach], least[reach - size :])
    starts = np.flatnonzero(np.repeat(rows[1:], np.diff(rows))[: len(least)] >= np.arange(len(least)) + window)
    chosen = (low - (least[starts] & low)).astype(np.int64)
    edge = np.append(True, chosen[1:] != chosen[:-1])[: len(starts)]
    ends = np.append(edge[1:], True)[: len(starts)]
    return starts[edge], starts[ends], halves[chosen[edge]]


def remove_repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every text without the words of windows that a document with a smaller id holds too.

    A window is `window` consecutive words of one text; words are parted by ASCII
    white space and compared as they are. All windows are judged on the texts as
    given. Null texts have no words, and texts shorter than a window stay whole.
    Ids are integers. Rows that share an id do not count as earlier than each other,
    and rows without one stay whole and make nothing a repetition. `folder` is a
    shared location for the tables in between; extra columns are not read.

    Returns doc_id, n_words, n_removed and text: the words left, joined by blanks.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")
    )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column(2)):
                words = split_words(rows, WORD_BYTES)
                hashes = hash_words(rows, words, values)
                first, last, half = runs_of_windows(hashes, words.rows, window)
                row = np.searchsorted(words.rows, first, side="right") - 1
                own = [c.take(pa.array(row + rows.first)) for c in batch.columns[:2]]
                keys = [hash_runs(x, first, last + window) for x in (hashes, mix(~hashes))]
                columns = [pa.array(x.view(np.int64)) for x in (half, *keys)]
                columns += [pa.array((x - words.rows[row]).astype(np.int32)) for x in (first, last)]
                yield pa.RecordBatch.from_arrays([*own, *columns], names=run_schema.names)

    values = byte_values(False)
    run_schema = result_schema(texts, "doc_id", "text_key bigint, half bigint, key bigint, key_too bigint, first int, last int")
    known = texts.filter("doc_id IS NOT NULL")
    found = _written(known.mapInArrow(runs, run_schema), f"{folder}/runs")

    # Half windows of several documents, and whether they stand in different stretches.
    halves = found.groupBy("half").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), (F.min("key") != F.max("key")).alias("mixed")
    )
    alive = _written(found.join(halves.filter("least < most").select("half", "mixed"), "half").drop("half"), f"{folder}/alive")
    holders = alive.groupBy("key", "key_too").agg(F.min("doc_id").alias("least"))
    judged = alive.join(holders, ["key", "key_too"]).select(*ROW, "first", "last", "mixed", (F.col("doc_id") > F.col("least")).alias("repeated"))
    judged = _written(judged.filter("repeated OR mixed"), f"{folder}/judged")

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column(2)):
                words = split_words(rows, WORD_BYTES)
                hashes = hash_words(rows, words, values)
                spans = batch.column(3).slice(rows.first, len(rows))
                row = np.repeat(np.arange(len(rows)), np.diff(spans.offsets.to_numpy()))
                first, last = (spans.flatten().field(k).to_numpy() for k in (0, 1))
                sizes = last - first + 1
                start, row = ragged(first, sizes), np.repeat(row, sizes)
                at = start + words.rows[row]
                keys = [pa.array(hash_runs(x, at, at + window).view(np.int64)) for x in (hashes, mix(~hashes))]
                own = [c.take(pa.array(row + rows.first)) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*own, *keys, pa.array(start.astype(np.int32))], names=window_schema.names)

    window_schema = result_schema(texts, "doc_id", "text_key bigint, key bigint, key_too bigint, first int")
    edges = known.join(_spans(judged.filter("NOT repeated")), ROW).select(*ROW, "text", "spans")
    windows = _written(edges.mapInArrow(single_windows, window_schema), f"{folder}/windows")
    holders = windows.groupBy("key", "key_too").agg(F.min("doc_id").alias("least"))
    later = windows.join(holders, ["key", "key_too"]).filter("doc_id > least").select(*ROW, "first", F.col("first").alias("last"))
    repeated = _spans(judged.filter("repeated").select(*ROW, "first", "last").union(later))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, left = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                kept, at = [], 0
                for span in sorted(spans.as_py() or (), key=lambda s: s["first"]):
                    kept += words[at : span["first"]]
                    at = max(at, span["last"] + window)
                kept += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                left.append(b" ".join(kept).decode())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    marked = texts.join(repeated, ROW, "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(cut, result_schema(texts, "doc_id", "n_words bigint, n_removed bigint, text string"))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _spans(runs: DataFrame) -> DataFrame:
    """All runs of a document in one row; they are fewer than its words."""
    return runs.groupBy(*ROW).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
