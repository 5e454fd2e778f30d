"""Passages of benchmark items in training texts, found with a suffix automaton of the items."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followscope.llm.columns import result_schema
from followscope.llm.textbatch import Texts, Words, byte_classes, byte_values, hash_words, slices, split_words

#: Everything but digits, lower-case a-z (A-Z are folded first) and characters beyond ASCII parts words.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SPANS = "array<struct<first:int,end:int>>"
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: The same words before A-Z are folded, as Spark counts them.
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: bytes) -> list[bytes]:
    """Normalised words of a text."""
    return WORD.findall(text.lower())


class SuffixAutomaton:
    """All runs of words that occur in any of the items, in linear space.

    A state stands for runs that end at the same places. `window` is the number
    of consecutive words that make a match; an item with fewer is matched whole.
    """

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set] = [set()]
        self.whole: dict[int, list[tuple[int, object]]] = {}
        self.least = window
        items = [(item, words) for item, words in items if words]
        for item, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
                self.items[state].add(item)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            # Runs too short to match need no owners.
            if self.length[self.link[state]] >= window:
                self.items[self.link[state]] |= self.items[state]
        for item, words in items:
            if len(words) < window:
                self.least = min(self.least, len(words))
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.whole.setdefault(state, []).append((len(words), item))
        self.vocabulary = {word for _, words in items for word in words}

    def _new(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A state of its own for the run of `target` that ends with `word` after `state`."""
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run of `last` and `word`."""
        target = self.next[last].get(word)
        if target is not None:
            exact = self.length[target] == self.length[last] + 1
            return target if exact else self._split(last, word, target)
        made = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = made
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[made] = target if exact else self._split(last, word, target)
        return made

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """For each place where windows end: first and last word (exclusive) of the longest, and all their items."""
        state, matched = 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            found, longest, at = set(), 0, state
            while self.length[self.link[at]] >= self.window:  # from the longest run to the window's own
                at = self.link[at]
            if min(matched, self.length[at]) >= self.window:
                found, longest = set(self.items[at]), self.window
            while self.whole and at > 0:
                for size, item in self.whole.get(at, ()):
                    if size <= matched:
                        found.add(item)
                        longest = max(longest, size)
                at = self.link[at]
            if found:
                yield end - longest, end, found


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    words_at_once: int = 500_000,
    cut: bool = False,
) -> DataFrame:
    """Words of every text that lie in passages of benchmark items.

    A passage is `window` consecutive words of an item, or the whole of a shorter
    one. Words are compared after lower-casing A-Z. Items are dealt by hash into
    groups of about `words_at_once` words, each of which becomes one automaton and
    one pass; a larger benchmark takes more passes, not more memory in the driver
    or a task. Null texts and items have no words. Rows with one document id are
    counted one by one. Returns doc_id, n_words, items (sorted as strings),
    whether a whole `window` was hit, and spans: [first, end) of the words hit, counted
    from 0; with `cut` also rest, the text without those spans.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    total = items.agg(F.sum(F.regexp_count("text", F.lit(ANY_WORD)))).first()[0] or 0
    count = max(-(-total // words_at_once), 1)
    group = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    found = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast(SPANS).alias("spans"),
        F.lit(False).alias("window"),
    )
    for number in range(count):
        own = [(str(r.item), words_of((r.text or "").encode())) for r in items.filter(group == number).collect()]
        found = _scan(found, own, window, last=number == count - 1, cut=cut)
    found = found.withColumnRenamed("text", "rest")
    return found.select("doc_id", "n_words", "items", "window", "spans", *["rest"] * cut)


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    most_coverage: float = 0.1,
    short_coverage: float = 0,
    text_column: str = "text",
    **options,
) -> DataFrame:
    """`docs` without the passages of benchmark items.

    Documents of whose words more than `most_coverage` lie in such passages go;
    from the others the passages are cut out. Items shorter than a window may be
    everyday words: a document that holds no others counts as clean if they make up at
    most `short_coverage` of it. Clean documents stay as they are, null texts included. `options` are those of `find_benchmark_passages`.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[text_column].alias("text"))
    found = find_benchmark_passages(rows, benchmark, id_column="row", cut=most_coverage > 0, **options)
    hit = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["first"])
    clean = ~F.col("window") & (hit <= short_coverage * F.col("n_words"))
    kept = found.filter(clean | (hit <= most_coverage * F.col("n_words")))
    if "rest" not in found.columns:
        return kept.select("doc_id.*")
    text = F.when(~clean, F.col("rest")).otherwise(F.col("doc_id")[text_column])
    return kept.select(*(text.alias(c) if c == text_column else F.col("doc_id")[c].alias(c) for c in docs.columns))


def _join(spans: list[dict]) -> list[dict]:
    """Spans in order, those that meet as one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and out[-1]["end"] >= span["first"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(span)
    return out


def _scan(docs: DataFrame, items: list[tuple[str, list[bytes]]], window: int, last: bool, cut: bool) -> DataFrame:
    """One pass over all texts with one automaton, added to what earlier passes found."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    built: dict[int, tuple] = {}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not built:
            automaton = SuffixAutomaton(shared.value, window)
            text = b" ".join(automaton.vocabulary)
            known = next(slices(pa.array([text.decode()])))
            built[0] = automaton, np.unique(hash_words(known, split_words(known, in_word), values))
        automaton, vocabulary = built[0]
        for batch in batches:
            for texts in slices(batch.column(1)):
                words = split_words(texts, in_word)
                found = _matches_in(texts, words, automaton, vocabulary, values)
                earlier = batch.slice(texts.first, len(texts))
                items, spans, whole = (earlier.column(k).to_pylist() for k in (2, 3, 4))
                for row, (own, places) in found.items():
                    items[row] = sorted({*items[row], *own})
                    whole[row] |= any(s["end"] - s["first"] >= window for s in places)
                    spans[row] = _join(spans[row] + places)
                columns = {
                    "doc_id": earlier.column(0),
                    "text": earlier.column(1),
                    "n_words": pa.array(words.counts(), pa.int64()),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                    "window": pa.array(whole, pa.bool_()),
                }
                if last:
                    rest = [_without(texts, words, r, places) if places and cut else None for r, places in enumerate(spans)]
                    columns["text"] = pa.array(rest, pa.string())
                yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    in_word, values = byte_classes(SEPARATORS), byte_values(True)
    schema = result_schema(docs, "doc_id", f"text string, n_words bigint, items array<string>, spans {SPANS}, window boolean")
    rows = docs.select("doc_id", "text", "items", "spans", "window")
    return rows.mapInArrow(scan, schema)


def _without(texts: Texts, words: Words, row: int, spans: list[dict]) -> str:
    """The text of a row without the given spans of words."""
    first, at, out = words.rows[row], texts.offsets[row], []
    for span in spans:
        out.append(texts.data[at : words.starts[first + span["first"]]].tobytes())
        at = words.ends[first + span["end"] - 1]
    out.append(texts.data[at : texts.offsets[row + 1]].tobytes())
    return b"".join(out).decode()


def _matches_in(
    texts: Texts, words: Words, automaton: SuffixAutomaton, vocabulary: np.ndarray, values: np.ndarray
) -> dict[int, tuple[set, list[dict]]]:
    """Items and spans of the rows that have any.

    Only runs of words that all occur in some item can hold a match, and of those
    only runs as long as the shortest window; just these go through the automaton.
    """
    if not len(vocabulary) or not len(words.starts):
        return {}
    hashes = hash_words(texts, words, values)
    known = np.zeros(len(hashes) + 2, dtype=bool)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known[1:-1] = vocabulary[at] == hashes
    bounds = np.flatnonzero(known[1:] != known[:-1])
    starts, ends = bounds[::2], bounds[1::2]
    long = ends - starts >= automaton.least
    out: dict[int, tuple[set, list[dict]]] = {}
    for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        row = int(np.searchsorted(words.rows, start, side="right")) - 1
        while start < end:  # a run may reach over the ends of rows
            stop = min(end, int(words.rows[row + 1]))
            if stop - start >= automaton.least:
                text = texts.data[words.starts[start] : words.ends[stop - 1]].tobytes()
                base = start - int(words.rows[row])
                for first, last, items in automaton.matches(words_of(text)):
                    own, spans = out.setdefault(row, (set(), []))
                    own |= items
                    spans.append({"first": first + base, "end": last + base})
            start, row = stop, row + 1
    return out
