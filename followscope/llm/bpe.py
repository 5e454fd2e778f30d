"""Byte-pair encoding of many words at once in numpy, and decoding."""

from __future__ import annotations

import functools
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from followscope.llm.columns import result_schema
from followscope.llm.textbatch import WordResults, ragged, slices
from followscope.llm.vocabulary import Vocabulary, vocabulary

NEVER = np.int64(1 << 62)
#: Bytes of text encoded at once. Ids and words take many times the room of their text, and workers keep what they once took.
ENCODED_BYTES = 1 << 20


class BatchMerger:
    """Merges the symbols of many words, held in one flat array, in rounds.

    Each round looks up all changed adjacent pairs by binary search over the
    sorted pair keys and merges the pair of lowest rank of every word.
    """

    def __init__(self, pairs: tuple[np.ndarray, np.ndarray, np.ndarray]):
        self.keys, self.ranks, self.made = pairs
        # A merge may be done everywhere in a word at once if no pair with the
        # symbol it makes ranks before it; else only at the leftmost place.
        first = np.full(max(self.made.max(), self.keys.max() >> 32, (self.keys & 0xFFFFFFFF).max()) + 1, NEVER)
        np.minimum.at(first, self.keys >> 32, self.ranks)
        np.minimum.at(first, self.keys & 0xFFFFFFFF, self.ranks)
        self.everywhere = first[self.made] > self.ranks

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER), at

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        owner = np.repeat(np.arange(len(lengths)), lengths)
        done_ids, done_owners = [], []
        rank, rule = np.full(len(symbols), NEVER), np.zeros(len(symbols), dtype=np.int64)
        stale = np.ones(len(symbols), dtype=bool)
        while len(symbols):
            inner = np.append(owner[1:] == owner[:-1], False)
            rank[stale & ~inner] = NEVER
            at = np.flatnonzero(stale & inner)
            rank[at], rule[at] = self._look_up(symbols[at], symbols[at + 1])
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = best < NEVER
            if not live.all():
                done_ids.append(symbols[~live])
                done_owners.append(owner[~live])
                symbols, owner, rank, rule, best = (x[live] for x in (symbols, owner, rank, rule, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            # Of overlapping places, as in "aaa", every second one; and only the first where the rule asks for it.
            run = np.append(True, np.diff(hits) != 1)
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            leading = np.append(True, owner[hits[1:]] != owner[hits[:-1]])
            hits = hits[leading | self.everywhere[rule[hits]]]
            symbols[hits] = self.made[rule[hits]]
            stale = np.zeros(len(symbols), dtype=bool)
            stale[hits] = True
            stale[np.maximum(hits - 1, 0)] = True
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            symbols, owner, rank, rule, stale = (x[keep] for x in (symbols, owner, rank, rule, stale))
        if not done_ids:
            return np.zeros(0, dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
        owners = np.concatenate(done_owners)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_ids)[order], np.bincount(owners, minlength=len(lengths))


class WordEncoder:
    """Encodes lists of words with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.merger = BatchMerger(vocabulary.pairs)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word."""
        pieces: list[str] = []
        owners: list[int] = []
        special: dict[int, int] = {}
        for owner, word in enumerate(words):
            for piece in self.vocabulary.pieces(word):
                if isinstance(piece, int):
                    special[len(pieces)] = piece
                    piece = "?"
                owners.append(owner)
                pieces.append(piece)
        if not pieces:
            return [[] for _ in words]
        lengths = np.array([*map(len, pieces)], dtype=np.int64)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        inner, last = self.vocabulary.characters
        symbols, ends = inner[codes], np.cumsum(lengths) - 1
        symbols[ends] = last[codes[ends]]
        for place, token in special.items():  # one symbol each, and no merge has it
            symbols[ends[place]] = token
        made, sizes = self.merger.merge(symbols, lengths)
        by_word = np.bincount(owners, weights=sizes, minlength=len(words)).astype(np.int64)
        ends, flat = np.cumsum(by_word).tolist(), made.tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """Tokens joined by blanks, special ones included; unknown ids are left out.

    That is how files without a decoder are decoded; a file with one is refused.
    """
    if vocabulary.library.decoder is not None:
        raise ValueError("this tokenizer file has a decoder of its own")
    return " ".join(vocabulary.tokens[i] for i in ids if i in vocabulary.tokens)


@functools.cache
def _results(path: str) -> WordResults:
    """The ids of each word as bytes, the smallest form, as a worker keeps them for all it does later."""
    encoder = WordEncoder(vocabulary(path))
    return WordResults(lambda words: [struct.pack(f"<{len(x)}I", *x) for x in encoder.encode(words)], room=100_000)


def encode_and_decode(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
    with_text: bool = False,
) -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are of the decimal ids joined by blanks and of the decoded text;
    `with_ids` adds the ids themselves as `ids`, `with_text` the text as `decoded`.
    Null counts as the empty text. Every row stands alone, so ties, repeated
    rows and hot sources make no difference; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, own = _results(tokenizer), vocabulary(tokenizer)
        for batch in batches:
            for rows in slices(batch.column(1), ENCODED_BYTES):
                words, found, index = own.word_results(rows, results)
                pool = np.frombuffer(b"".join(found), dtype="<i4")
                sizes = np.array([*map(len, found)], dtype=np.int64) // 4
                ends, flat = np.cumsum(sizes).tolist(), pool.tolist()
                by_word = [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                bounds = words.rows
                if len(sizes) and not sizes.all():  # words of nothing but other white space
                    kept = sizes[index] > 0
                    bounds = np.append(0, np.cumsum(kept))[bounds]
                    index = index[kept]
                strings = []
                for written in (lambda ids: " ".join(map(str, ids)), lambda ids: decode(ids, own)):
                    parts = np.array([*map(written, by_word)], dtype=object)[index]
                    strings.append([" ".join(parts[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                tokens = np.append(0, np.cumsum(sizes[index]))
                columns = [
                    batch.column(0).slice(rows.first, len(rows)),
                    pa.array(np.diff(tokens[bounds]), pa.int64()),
                    *(pa.array([hashlib.sha256(x.encode()).hexdigest() for x in part], pa.string()) for part in strings),
                ]
                if with_ids:
                    ids = pool[ragged((np.cumsum(sizes) - sizes)[index], sizes[index])]
                    columns.append(pa.ListArray.from_arrays(pa.array(tokens[bounds], pa.int32()), pa.array(ids)))
                if with_text:
                    columns.append(pa.array(strings[1], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = result_schema(
        docs,
        id_column,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        + ", ids array<int>" * with_ids
        + ", decoded string" * with_text,
    )
    names = schema.names
    return docs.select(id_column, text_column).mapInArrow(encode, schema)
