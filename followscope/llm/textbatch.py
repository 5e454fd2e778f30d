"""Words and word hashes of many texts at once, straight from Arrow buffers.

A batch of texts is one run of UTF-8 bytes and the offsets of its rows. Numpy
finds the words of the whole run and hashes them with a polynomial over their
bytes, so no Python string is made for a word until somebody needs it. Null
texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once, so that the intermediate arrays stay in the CPU's cache.
HASH_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_classes(separators: bytes) -> np.ndarray:
    """A table telling for each byte value whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def byte_values(fold_case: bool) -> np.ndarray:
    """A 64-bit value for each byte; A-Z take those of a-z when case is folded."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@dataclass
class Texts:
    """Consecutive rows of a text column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a Texts: byte ranges, and the range of words of each row."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column in runs of at most `size` bytes, or one row."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def split_words(texts: Texts, in_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; no word reaches over the end of its row."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = in_word[texts.data]
    edges = inside[1:] != inside[:-1]
    # Rows that meet inside a run: the run ends and begins there.
    inner = texts.offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(texts.data))])
    joined = inner[inside[inner] & inside[inner + 1]]
    bounds = np.flatnonzero(edges)
    if len(joined):
        bounds = np.sort(np.concatenate([bounds, joined, joined]))
    starts, ends = bounds[::2], bounds[1::2]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least `size` of them."""
    size = 1 << max(int(size), HASH_BYTES).bit_length()
    if size not in _powers:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            made.append(np.multiply.accumulate(table))
        if size > 4 * HASH_BYTES:  # for one very long word; not worth keeping
            return made[0], made[1]
        _powers[size] = (made[0], made[1])
    return _powers[size]


def hash_words(texts: Texts, words: Words, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every word."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    first = 0
    while first < len(out):
        begin = words.starts[first]
        last = max(int(np.searchsorted(words.ends, begin + HASH_BYTES, side="right")), first + 1)
        end = words.ends[last - 1]
        powers, inverses = _power_tables(end - begin + 1)
        sums = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum(values[texts.data[begin:end]] * powers[: end - begin], out=sums[1:])
        starts = words.starts[first:last] - begin
        out[first:last] = (sums[words.ends[first:last] - begin] - sums[starts]) * inverses[starts]
        first = last
    return mix(out)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of words, given the hashes of all words."""
    powers, inverses = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


class WordResults:
    """What a slow function gives for each distinct word, worked out once.

    `work` maps a list of words (as bytes) to a list of results. Most words come
    again soon, so a Python worker keeps results in two generations of at most
    `room` words: when the younger one is full it takes the place of the older,
    which bounds the memory and keeps what is in use.
    """

    def __init__(self, work: Callable[[list[bytes]], list], room: int):
        self.work = work
        self.room = room
        self.young: dict[bytes, object] = {}
        self.old: dict[bytes, object] = {}

    def of(self, texts: Texts, words: Words, hashes: np.ndarray, fold_case: bool = False) -> tuple[list, np.ndarray]:
        """Results of the distinct words, and for each word the index of its own."""
        _, first, index = np.unique(hashes, return_index=True, return_inverse=True)
        data = texts.data.tobytes()
        if fold_case:
            data = data.lower()
        distinct = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        if len(self.young) > self.room:
            self.young, self.old = {}, self.young
        missing = [w for w in distinct if w not in self.young]
        new = [w for w in missing if w not in self.old]
        self.young.update((w, self.old[w]) for w in missing if w in self.old)
        if new:
            self.young.update(zip(new, self.work(new), strict=True))
        return [*map(self.young.__getitem__, distinct)], index


def sums_by_row(values: np.ndarray, words: Words) -> np.ndarray:
    """Sum of a number per word over the words of each row."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[words.rows])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
