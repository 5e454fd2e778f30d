"""Exact and near duplicates against comparisons of all pairs."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from followscope.llm.exact_dedup import exact_groups
from followscope.llm.near_dedup import near_duplicates, shingle_sets
from followscope.llm.textbatch import slices

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_groups(spark):
    rows = [(1, "Same É"), (2, "same É"), (3, "same é"), (4, None), (5, ""), (5, ""), (6, "x" * 100_000), (None, "SAME É")]
    got = exact_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        same = [i for i, t in rows if hashlib.sha256((t or "").translate(FOLD).encode()).hexdigest() == r.text_sha256]
        assert r.doc_id in same and r.keep_id == max(i for i in same if i) and r.group_size == len(same)
        assert r.kept == (r.doc_id == r.keep_id)


def test_exact_groups_of_an_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def edited(words, made, share):
    return " ".join(made.choice("pqrst") * 3 if made.random() < share else w for w in words)


def test_near_duplicates_equal_all_pairs(spark, tmp_path):
    # Made-up texts: copies edited so lightly or heavily that similarities lie on both sides of the limit.
    made = random.Random(5)
    texts = [None, "", " \t", "one two", "One  two", "one two three four five", "two", "w" * 5000]
    for _ in range(12):
        base = ["".join(made.choice(string.ascii_lowercase) for _ in range(4)) for _ in range(made.choice((12, 80, 400)))]
        texts += [edited(base, made, share) for share in (0, 0, 0.01, 0.02, 0.03, 0.03, 0.04, 0.05, 0.06, 0.1, 0.3)]
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, size int")
    sets = {i * 3: shingles(t) for i, t in enumerate(texts)}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, other in sets.items():
                common = len(one & other)
                if a < b and common and 100 * common >= 75 * len(one | other) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    got = near_duplicates(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), least[i], least[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_in_blocks(spark, tmp_path, monkeypatch):
    # Groups larger than a block are compared block by block.
    from followscope.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 4)
    made = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(i, edited(base, made, 0.01)) for i in range(30)], "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicates(spark, docs, str(tmp_path)).collect()} == {0}


@pytest.mark.parametrize(
    "texts", [[""], ["alone"], ["alone here"], ["one two three"], ["a b", "c"], ["a", "b", "c", "d e"], ["a b c d e"], ["a b c d e f"]]
)
def test_shingles_of_very_small_batches(texts):
    made, bounds = shingle_sets(next(slices(pa.array(texts))), 5)
    assert [int(n) for n in bounds[1:] - bounds[:-1]] == [len(shingles(t)) for t in texts]
    assert len(made) == bounds[-1]


def test_near_duplicates_with_one_short_text_left_in_a_batch(spark, tmp_path):
    rows = [(i, "one two three four five six") for i in range(10_000)] + [(10_000, "two words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    got = near_duplicates(spark, docs, str(tmp_path))
    assert {(r.component_id, r["count"]) for r in got.groupBy("component_id").count().collect()} == {(0, 10_000), (10_000, 1)}


def test_near_duplicates_of_an_empty_table(spark, tmp_path):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path)).count() == 0
