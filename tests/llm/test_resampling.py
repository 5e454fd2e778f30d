"""The drawn sample against the same formulas worked out text by text."""

import hashlib
import math
import random
import re
import zlib

import pytest

from followscope.llm.resampling import resample


def features(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def expected(docs, target, percent, least_words, buckets, seed):
    def count(texts):
        held = [0] * buckets
        for text in texts:
            for x in features(text)[1]:
                held[zlib.crc32(x.encode()) % buckets] += 1
        return held

    own, wanted = count(t for _, t in docs), count(target)
    s_all, t_all = sum(own) + buckets, sum(wanted) + buckets
    gain = [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(own, wanted, strict=True)]
    rows, enough = [], []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain[zlib.crc32(x.encode()) % buckets] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(found), weight, score))
        if len(words) >= least_words:
            enough.append((-score, i))
    drawn = sorted(enough)[: percent * len(enough) // 100]
    rank = {i: k for k, (_, i) in enumerate(drawn, 1)}
    return [(*r, rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("percent, buckets", [(25, 10_000), (60, 7), (100, 50)])
def test_sample_equals_the_formulas(spark, tmp_path, percent, buckets):
    made = random.Random(percent)
    words = ["aa", "Bb", "é", "ÉÉ", "x1", "long" * 30, "zz-top", "日本"]
    draw = lambda n: made.choice(("", " ", "..")) + " ".join(made.choice(words) for _ in range(n))
    docs = [(i, draw(made.randint(0, 12))) for i in range(400)] + [(900, None), (901, ""), (902, "aa " * 50_000), (903, "-"), (-4, "aa" * 9000)]
    target = [draw(9).replace("aa", "x1") for _ in range(30)] + [None, ""]
    got = resample(
        spark,
        spark.createDataFrame([(*r, 5) for r in docs], "doc_id bigint, text string, score int").repartition(6),
        spark.createDataFrame([(t,) for t in target], "text string"),
        str(tmp_path),
        percent,
        least_words=4,
        buckets=buckets,
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected(docs, target, percent, 4, buckets, 7))


def test_ties_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "a b")], "doc_id bigint, text string")
    got = resample(spark, docs, docs.select("text"), str(tmp_path), 100, least_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(1, "a b c d")], "doc_id bigint, text string")
    assert resample(spark, none, some, str(tmp_path / "a")).count() == 0
    assert resample(spark, some, none, str(tmp_path / "b"), 100, least_words=1).first()["rank"] == 1
