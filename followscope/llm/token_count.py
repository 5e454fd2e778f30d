"""Token counts by heap-driven byte-pair merging, without making any token id."""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from followscope.llm.columns import result_schema
from followscope.llm.textbatch import WordResults, slices, sums_by_row
from followscope.llm.vocabulary import Vocabulary, vocabulary


def merged_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging: the initial ones minus the merges made.

    A heap gives the adjacent pair of lowest rank, leftmost first; a linked list
    holds the symbols, so each merge touches only its two neighbours.
    """
    left = len(symbols)
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    if not heap:
        return left
    heapq.heapify(heap)
    text: list[str | None] = list(symbols)
    after = [*range(1, left), -1]
    before = [*range(-1, left - 1)]
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j < 0 or (text[i], text[j]) != pair:
            continue
        text[i], text[j] = pair[0] + pair[1], None
        left -= 1
        after[i] = k = after[j]
        after[j] = -1
        if k >= 0:
            before[k] = i
            if (rank := ranks.get(new := (text[i], text[k]))) is not None:
                heapq.heappush(heap, (rank, i, new))
        if (h := before[i]) >= 0 and (rank := ranks.get(new := (text[h], text[i]))) is not None:
            heapq.heappush(heap, (rank, h, new))
    return left


def count_word(word: bytes, vocabulary: Vocabulary) -> int:
    """Tokens of one word; a special token counts as one."""
    ranks = vocabulary.ranks
    return sum(1 if isinstance(p, int) else merged_count(vocabulary.symbols(p), ranks) for p in vocabulary.pieces(word))


@functools.cache
def _results(path: str) -> WordResults:
    own = vocabulary(path)
    return WordResults(lambda words: [count_word(w, own) for w in words], room=1_000_000)


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens.

    `tokenizer` is the path of a `tokenizers` BPE file that every executor can
    read. Counts equal the library's without added begin or end tokens. Null
    counts as the empty text, which has no tokens. Rows never meet, so repeated
    ids, ties and hot sources make no difference; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _results(tokenizer)
        for batch in batches:
            for texts in slices(batch.column(1)):
                words, counts, index = vocabulary(tokenizer).word_results(texts, results)
                tokens = np.array(counts, dtype=np.int64)[index]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(np.diff(texts.offsets)),
                        pa.array(sums_by_row(tokens, words)),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    schema = result_schema(docs, id_column, "n_bytes bigint, n_tokens bigint")
    return docs.select(id_column, text_column).mapInArrow(count, schema)
