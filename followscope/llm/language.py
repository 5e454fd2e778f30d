"""Language of a text by a small convolutional network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followscope.llm.columns import result_schema
from followscope.llm.textbatch import Texts, slices

#: Bytes of a window; every text is covered by consecutive windows, the last one padded.
WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"

#: Byte classes: 0 for padding and all ASCII but letters, 1-26 for letters, the rest for the bytes beyond ASCII.
_CLASS = np.zeros(256, dtype=np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
CLASSES = 155


def windows_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte classes of all windows, the row of each window and its number of bytes."""
    sizes = np.diff(texts.offsets)
    per_row = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), per_row)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    starts = texts.offsets[rows] + number * WINDOW
    filled = np.minimum(sizes[rows] - number * WINDOW, WINDOW)
    padded = np.concatenate([_CLASS[texts.data], np.zeros(WINDOW, dtype=np.int32)])
    classes = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    classes[np.arange(WINDOW) >= filled[:, None]] = 0
    return classes, rows, filled


@dataclass
class ByteNetwork:
    """Filters of several widths over byte classes, max pooling over the window, softmax.

    A filter of width w adds one weight per place and byte class, so a pair of
    neighbouring bytes can be looked up at once when predicting.
    """

    labels: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, CLASSES, n)
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    @classmethod
    def fit(
        cls, classes: np.ndarray, targets: np.ndarray, labels: list[str], n: int = 16, epochs: int = 12, seed: int = 7
    ) -> ByteNetwork:
        """Train with Adam on windows and the index of each window's label."""
        random = np.random.default_rng(seed)
        net = cls(
            labels,
            {w: random.normal(0, 0.3, (w, CLASSES, n)).astype(np.float32) for w in WIDTHS},
            np.zeros(len(WIDTHS) * n, dtype=np.float32),
            random.normal(0, 0.2, (len(WIDTHS) * n, len(labels))).astype(np.float32),
            np.zeros(len(labels), dtype=np.float32),
        )
        weights = [*net.filters.values(), net.bias, net.dense, net.offset]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(classes))
            for at in range(0, len(order), 64):
                own = order[at : at + 64]
                step += 1
                for w, g, a, b in zip(weights, net._gradients(classes[own], targets[own]), first, second, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-7)
        return net

    def _gradients(self, classes: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        pooled, places = [], []
        for width, filters in self.filters.items():
            reach = WINDOW - width + 1
            sums = sum(filters[k][classes[:, k : k + reach]] for k in range(width))
            places.append(sums.argmax(axis=1))
            pooled.append(np.take_along_axis(sums, places[-1][:, None], axis=1)[:, 0])
        raw = np.concatenate(pooled, axis=1) + self.bias
        hidden = np.maximum(raw, 0)
        error = _softmax(hidden @ self.dense + self.offset)
        error[np.arange(len(targets)), targets] -= 1
        error /= len(targets)
        back = (error @ self.dense.T) * (raw > 0)
        out, at = [], 0
        for (width, filters), place in zip(self.filters.items(), places, strict=True):
            n = filters.shape[2]
            gradient = np.zeros_like(filters)
            for k in range(width):
                hit = np.take_along_axis(classes, place + k, axis=1)
                np.add.at(gradient[k], (hit, np.arange(n)[None]), back[:, at : at + n])
            out.append(gradient)
            at += n
        return [*out, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]

    def pair_tables(self) -> list[tuple[int, list[tuple[int, np.ndarray]]]]:
        """For each width, tables over pairs of byte classes and where in the filter each applies."""
        out = []
        for width, filters in self.filters.items():
            tables = []
            for k in range(0, width, 2):
                second = filters[k + 1] if k + 1 < width else np.zeros_like(filters[k])
                tables.append((k, (filters[k][:, None] + second[None]).reshape(CLASSES * CLASSES, -1)))
            out.append((width, tables))
        return out

    def predict(self, classes: np.ndarray, tables=None, at_once: int = 256) -> np.ndarray:
        """Probability of each label for every window."""
        tables = tables or self.pair_tables()
        out = np.empty((len(classes), len(self.labels)), dtype=np.float32)
        for at in range(0, len(classes), at_once):
            own = np.pad(classes[at : at + at_once], ((0, 0), (0, 1)))
            pairs = own[:, :-1] * CLASSES + own[:, 1:]
            pooled = []
            for width, parts in tables:
                reach = WINDOW - width + 1
                sums = np.take(parts[0][1], pairs[:, :reach], axis=0)
                for k, table in parts[1:]:
                    sums += np.take(table, pairs[:, k : k + reach], axis=0)
                pooled.append(sums.max(axis=1))
            hidden = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
            out[at : at + at_once] = _softmax(hidden @ self.dense + self.offset)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_label: int = 300,
    windows_per_text: int = 4,
) -> ByteNetwork | None:
    """Fit the network on a bounded sample: `texts_per_label` texts of each label.

    The sample is the texts with the least hash of their id, so it does not
    depend on how the table is stored; from each text, `windows_per_text` windows
    spread over all of it. Rows without text or label are not used; None if
    there are none left. The number of labels is taken to be small.
    """
    usable = labelled.filter(F.col(text_column).isNotNull() & F.col(label_column).isNotNull())
    ranked = usable.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.xxhash64(id_column).alias("at")
    ).withColumn("part", F.pmod("at", F.lit(16)))
    # First within parts of a label, then among their winners, so no task ranks a whole label.
    for group in (("label", "part"), ("label",)):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("at", "id"))
        ranked = ranked.withColumn("place", place).filter(F.col("place") <= texts_per_label)
    chosen = ranked.select("id").toArrow()["id"].to_pylist()
    sample = usable.filter(F.col(id_column).isin(chosen)).select(id_column, text_column, label_column)
    # An id may name many rows, of which only the least texts are wanted.
    for group in ((label_column, F.pmod(F.xxhash64(text_column), F.lit(16))), (label_column,)):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64(id_column), id_column, text_column))
        sample = sample.withColumn("place", place).filter(F.col("place") <= texts_per_label).drop("place")
    sample = sample.toArrow()
    sample = sample.sort_by(id_column).combine_chunks()
    if not len(sample):
        return None
    names = sample[label_column].to_pylist()
    labels = sorted(set(names))
    classes, targets = [], []
    for texts in slices(sample[text_column].chunk(0)):
        own, rows, filled = windows_of(texts)
        for row in np.unique(rows):
            at = np.flatnonzero((rows == row) & ((filled >= 64) | (np.bincount(rows)[rows] == 1)))
            at = at[np.unique(np.linspace(0, len(at) - 1, windows_per_text).astype(int))]
            classes.append(own[at])
            targets += [labels.index(names[texts.first + row])] * len(at)
    if not classes:
        return None
    return ByteNetwork.fit(np.concatenate(classes), np.array(targets), labels)


def _has_letter(texts: Texts, row: int) -> bool:
    raw = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
    if ((raw | 32) - np.uint8(97) < 26).any():
        return True
    return any(map(str.isalpha, raw.tobytes().decode("utf-8", "replace")))


def identify_language(
    docs: DataFrame, model: ByteNetwork | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Predicted language of every text: doc_id, lang_pred, score.

    The probabilities of all windows of a text are averaged by their bytes; the
    score is the average of the language that wins. Texts that are null or have
    no letter, and all texts if there is no model, are "und" with score 0. Rows
    are judged one by one, from their text alone.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pair_tables() if model else None
        for batch in batches:
            for texts in slices(batch.column(1), 1 << 20):
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if model and len(texts.data):
                    classes, rows, filled = windows_of(texts)
                    chances = model.predict(classes, tables) * filled[:, None]
                    total = np.zeros((len(texts), len(model.labels)))
                    np.add.at(total, rows, chances)
                    total /= np.maximum(np.diff(texts.offsets), 1)[:, None]
                    for row, best in enumerate(total.argmax(axis=1).tolist()):
                        if _has_letter(texts, row):
                            names[row], scores[row] = model.labels[best], min(float(total[row, best]), 1.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(names), pa.array(scores)],
                    names=["doc_id", "lang_pred", "score"],
                )

    schema = result_schema(docs, id_column, "lang_pred string, score double")
    return docs.select(id_column, text_column).mapInArrow(identify, schema)
