"""Token ids in compressed planes: encode a corpus once, read it back in order.

A store is a Parquet table of chunks. A chunk holds whole documents, one after
the other: their ids are cut into blocks of BLOCK_IDS, each block is transposed
into four byte planes, and each plane is compressed with zstandard on its own.
The high planes hardly vary, so they take next to no room. The other columns
are the chunk's index: its shard and number, the ids before it in the shard, and
the documents with their sizes. Shards, chunks and documents all follow the
order of the document ids.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followscope.llm.textbatch import WordResults, ragged, slices
from followscope.llm.vocabulary import vocabulary

BLOCK_IDS = 1 << 16
#: A chunk is closed at the end of the document that takes it to this many ids.
CHUNK_IDS = 1 << 20


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ids, lowest bytes first."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return [
        pack(np.ascontiguousarray(plane))
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that `to_planes` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [
        np.stack([np.frombuffer(unpack(p), dtype=np.uint8) for p in planes[at : at + 4]], axis=1)
        for at in range(0, len(planes), 4)
    ]
    return np.concatenate(blocks).reshape(-1).view("<u4") if blocks else np.zeros(0, dtype="<u4")


@functools.cache
def _results(path: str) -> WordResults:
    """The library's ids of each word, as bytes."""
    own = vocabulary(path)
    tokenize = own.library.model.tokenize

    def ids(word: bytes) -> bytes:
        found: list[int] = []
        for piece in own.pieces(word):
            found += [piece] if isinstance(piece, int) else [t.id for t in tokenize(piece)]
        return struct.pack(f"<{len(found)}I", *found)

    return WordResults(lambda words: [*map(ids, words)], room=700_000)


def _encoded(column: pa.Array, tokenizer: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, all ids with `end_id` after each text, and ids per row."""
    results = _results(tokenizer)
    for texts in slices(column):
        words, found, index = vocabulary(tokenizer).word_results(texts, results)
        pool = np.frombuffer(b"".join(found), dtype="<u4")
        lengths = np.array([len(x) // 4 for x in found], dtype=np.int64)
        starts = (np.cumsum(lengths) - lengths)[index]
        ids = pool[ragged(starts, lengths[index])]
        ends = np.append(0, np.cumsum(lengths[index]))[words.rows[1:]]
        yield texts.first, np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, append `end_id` and store all ids under `path` in order of the document ids.

    Null counts as the empty text, whose only id is `end_id`; rows with one
    document id are stored one after the other, and a null id comes first. A
    document longer than a chunk is a chunk of its own. An empty table gives an
    empty store.
    """
    kind = dict(docs.dtypes)[id_column]
    id_type = docs.select(id_column).limit(0).toArrow().schema.field(0).type

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        names: list = []
        sizes: list[int] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal number, before
            total = sum(sizes)
            row = {"shard": shard, "chunk": number, "before": before, "n_ids": total}
            columns = [pa.array([x]) for x in row.values()]
            columns += [pa.array([names], pa.list_(id_type)), pa.array([sizes], pa.list_(pa.int64()))]
            columns.append(pa.array([to_planes(np.concatenate(ids))], pa.list_(pa.binary())))
            number, before = number + 1, before + total
            names.clear(), sizes.clear(), ids.clear()
            return pa.RecordBatch.from_arrays(columns, names=[*row, "doc_ids", "sizes", "planes"])

        for batch in batches:
            for first, found, lengths in _encoded(batch.column(1), tokenizer, end_id):
                own = batch.column(0).slice(first, len(lengths)).to_pylist()
                done = 0
                while done < len(own):
                    room = CHUNK_IDS - sum(sizes)
                    ends = np.cumsum(lengths[done:])
                    taken = min(int(np.searchsorted(ends, room)) + 1, len(ends))
                    names += own[done : done + taken]
                    sizes += lengths[done : done + taken].tolist()
                    ids.append(found[: ends[taken - 1]])
                    found, done = found[ends[taken - 1] :], done + taken
                    if sum(sizes) >= CHUNK_IDS:
                        yield close()
        if names:
            yield close()

    schema = f"shard bigint, chunk bigint, before bigint, n_ids bigint, doc_ids array<{kind}>, sizes array<bigint>, planes array<binary>"
    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(chunks, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    `start` counts the ids of all documents before. The checksum is the unsigned
    CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    # One row for each task that wrote; adding those up is all that one task has to do.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        stored.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        .select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    )
    placed = stored.join(F.broadcast(bases), "shard").select(
        (F.col("base") + F.col("before")).alias("start"), "doc_ids", "sizes", "planes"
    )
    kind = dict(stored.dtypes)["doc_ids"][len("array<") : -1]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, names, sizes, planes = (batch.column(k).slice(row, 1) for k in range(4))
                found, lengths = from_planes(planes[0].as_py()), np.array(sizes[0].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                bounds = zip((ends - lengths).tolist(), ends.tolist(), strict=True)
                columns = [
                    names.flatten(),
                    pa.array(ends - lengths + start[0].as_py()),
                    pa.array(lengths),
                    pa.array([zlib.crc32(found[a:b]) for a, b in bounds], pa.int64()),
                ]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=fields)

    schema = f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * ids
    fields = [x.split()[0] for x in schema.split(", ")]
    return placed.mapInArrow(documents, schema)
