"""Repeated passages against a comparison of all windows."""

import random

import pytest

from followscope.llm.passages import remove_repeated_passages


def without_repeats(rows, window):
    """(id, words, words removed, text left) of every row, by looking up each window in all others."""
    holders = {}
    for i, text in rows:
        words = (text or "").split(" ")
        for k in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[k : k + window])
                holders[key] = min(holders.get(key, i), i)
    for i, text in rows:
        words = [w for w in (text or "").split(" ") if w]
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and holders[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("window", [2, 3, 7, 50])
def test_removed_words_equal_brute_force(spark, tmp_path, window):
    # Made-up texts that share passages around the length of a window, some of few different words.
    made = random.Random(window)
    draw = lambda n, of=1000: [str(made.randrange(of)) for _ in range(n)]
    passages = [draw(window + k) for k in (-1, 0, 1, 5, 60)] + [["same"] * (2 * window + 3), draw(3 * window, of=2)]
    rows = []
    for i in range(120):
        parts = [draw(made.choice((0, 1, window)))]
        for _ in range(made.randint(0, 4)):
            passage = made.choice(passages)
            begin = made.choice((0, 0, 1, window // 2))
            parts += [passage[begin:], draw(made.choice((0, 1, 3)))]
        rows.append((made.randrange(10**6), " ".join(w for part in parts for w in part)))
    rows += [(1, None), (2, ""), (None, rows[0][1]), (-5, rows[3][1]), (10**7, rows[3][1]), (10**7, rows[3][1]), (10**7, rows[4][1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, first int").repartition(5)
    got = remove_repeated_passages(spark, docs, str(tmp_path), window).collect()
    by_id = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got), key=by_id) == sorted(without_repeats(rows, window), key=by_id)


def test_white_space_and_case_of_long_texts(spark, tmp_path):
    text = "Wort é x " * 40_000
    rows = [(1, text), (2, text.replace(" ", " \t\r\n\v\f")), (3, text.lower())]
    got = remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id int, text string"), str(tmp_path)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, len(r.text)) for r in got} == {
        1: (80_000, 0, len(text) - 1), 2: (80_000, 80_000, 0), 3: (80_000, 0, len(text) - 1)
    }


def test_empty_table(spark, tmp_path):
    assert remove_repeated_passages(spark, spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path)).count() == 0
