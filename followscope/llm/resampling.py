"""A sample of documents that resembles a target: importance resampling on hashed n-grams.

Words and pairs of words fall into a fixed number of buckets. How much more often the
target fills a bucket than the documents do is the gain of its features; the mean gain
of a text is the logarithm of its importance. Adding Gumbel noise to it and taking the
highest sums draws without replacement in proportion to the importances.

The features come from Arrow's kernels: a batch is lower-cased, split and
dictionary-encoded as a whole, and pairs of words are pairs of dictionary indices, so
each distinct word and pair is hashed once.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followscope.llm.columns import result_schema
from followscope.llm.textbatch import slices

#: Everything but digits, lower-case a-z (A-Z are folded first) and characters beyond ASCII parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What a zero byte makes of the lowest byte of a CRC-32.
ZERO_BYTE = np.array([zlib.crc32(bytes([255 - n])) ^ 0xFF000000 for n in range(256)], dtype=np.uint32)
#: Words of more bytes are rare enough to be appended one by one.
LONG = 60


def joined_crcs(words: list[bytes], crcs: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of words with a blank between them, given the words' own.

    Appending to a text is appending as many zero bytes and combining with the CRC of what is appended.
    """
    rest = np.array([len(w) + 1 for w in words], dtype=np.int64)[right]
    made = crcs[left]
    places = np.flatnonzero(rest <= LONG)
    while len(places):
        value = made[places]
        made[places] = (value >> np.uint32(8)) ^ ZERO_BYTE[value & np.uint32(255)]
        rest[places] -= 1
        places = places[rest[places] > 0]
    made ^= np.array([zlib.crc32(b" " + w) for w in words], dtype=np.uint32)[right]
    for k in np.flatnonzero(rest).tolist():
        made[k] = zlib.crc32(b" " + words[right[k]], int(crcs[left[k]]))
    return made


def bucketed_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and all pairs of neighbouring words, the row of each, and words per row."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=SEPARATORS)
    encoded = pc.dictionary_encode(pc.list_flatten(lists))
    row, index = pc.list_parent_indices(lists).to_numpy(), encoded.indices.to_numpy()
    words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    if b"" in words:  # what lies before the first separator or after the last one
        filled = index != words.index(b"")
        row, index = row[filled], index[filled]
    crcs = np.array([*map(zlib.crc32, words)], dtype=np.uint32)
    together = row[1:] == row[:-1]
    pairs = index[:-1][together].astype(np.int64) * len(words) + index[1:][together]
    pairs = pc.dictionary_encode(pa.array(pairs))
    joined = joined_crcs(words, crcs, *np.divmod(pairs.dictionary.to_numpy(), max(len(words), 1)))
    single, double = crcs % np.uint32(buckets), joined % np.uint32(buckets)
    return (
        np.concatenate([single[index], double[pairs.indices.to_numpy()]]),
        np.concatenate([row, row[1:][together]]),
        np.bincount(row, minlength=len(texts)),
    )


def _in_parts(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows of bounded size, each with the number of its first row; null texts are empty."""
    column = pc.fill_null(column, "")
    for part in slices(column):
        yield part.first, column.slice(part.first, len(part))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a one-column table of texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, part in _in_parts(batch.column(0)):
                total += np.bincount(bucketed_features(part, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = np.zeros(buckets, dtype=np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in the target, in whole thousandths; every bucket counts one more."""
    own, wanted = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    gains = [math.log((t + 1.0) * own / ((s + 1.0) * wanted)) for s, t in zip(documents.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * x) for x in gains], dtype=np.int64)


def noise(seed: int, name: object) -> int:
    """Gumbel noise in whole thousandths, always the same for one seed and name."""
    drawn = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    folder: str,
    percent: int = 25,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
) -> DataFrame:
    """Draw `percent` % of the documents that have `least_words` words, preferring those like the target.

    Features are the words and pairs of neighbouring words of whole texts after
    lower-casing A-Z, repeats counted. Null and empty texts have none, weigh nothing and are
    not drawn; an empty target or table of documents is no error. Ties go to the
    smaller id, a missing one first. Rows that repeat an id are drawn one by one.
    `folder` is a shared location for the table in between.

    Returns for every document doc_id, n_features, weight, score and rank: 1 for the
    highest score drawn, null for documents not drawn.
    """
    gains = bucket_gains(bucket_counts(docs.select(text_column), buckets), bucket_counts(target.select(target_text_column), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in _in_parts(batch.column(1)):
                found, row, words = bucketed_features(part, buckets)
                sizes = np.bincount(row, minlength=len(part))
                order = np.argsort(row, kind="stable")
                sums = np.append(0, np.cumsum(gains[found[order]]))
                ends = np.cumsum(sizes)
                weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
                names = batch.column(0).slice(first, len(part))
                drawn = np.array([noise(seed, "" if x is None else x) for x in names.to_pylist()], dtype=np.int64)
                columns = [names, *map(pa.array, (sizes, weights, weights + drawn, words >= least_words))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = result_schema(docs, id_column, "n_features bigint, weight bigint, score bigint, enough boolean")
    docs.select(id_column, text_column).mapInArrow(weigh, schema).write.parquet(f"{folder}/scores")
    scored = spark.read.schema(schema).parquet(f"{folder}/scores")

    # Scores are logarithms, so there are fewer than 100,000 different ones however many documents.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.filter("enough").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    levels = levels.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    levels = levels.select("score", "before", F.expr(f"{percent} * total div 100").alias("wanted")).filter("before < wanted")
    placed = scored.join(F.broadcast(levels), "score", "left").select(*schema.names, "before", "wanted")
    inside = F.col("enough") & F.col("before").isNotNull()
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.filter(inside).withColumn("place", place).withColumn("rank", F.expr("if(place <= wanted, place, null)"))
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*result).union(placed.filter(~inside).withColumn("rank", F.lit(None).cast("bigint")).select(*result))
