"""The corpus pipeline on the smallest tables and on odd rows."""

import os
import random

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    odd = spark.createDataFrame(
        [(None, None, "en", "s", 0), (-1, "", None, None, None), (-2, "...", "en", "s", 3), (-3, "A text on its own", None, "s", 17)] * 2,
        docs.schema,
    )
    rows = docs.unionByName(docs.limit(20)).unionByName(odd)
    before = rows.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder)
        assert rows.columns == docs.columns, name
        rows = rows.checkpoint()
        assert 0 < rows.count() <= before
        before = rows.count()
    left = [r.doc_id for r in rows.collect()]
    assert len(left) == len(set(left)) and -3 in left and not {None, -1, -2} & {*left}
    assert corpus_pipeline.STAGES[-1][1](spark, rows, folder).count() == len(left)


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    # Made-up texts: one is a near copy of another, and its id names an unrelated text as well.
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text), (7, f"{text} more"), (7, "an unrelated text of seven words only"), (None, "no id and no copy of anything")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = {r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert len(left) == 3 and {rows[2][1], rows[3][1]} < left


def test_near_copies_are_found_with_each_text_written_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "new_run_folder", lambda spark, purpose: str(tmp_path / purpose))
    # Made-up texts of random words, which compression cannot shorten by much.
    made = random.Random(7)
    texts = [" ".join(f"{made.getrandbits(64):x}" for _ in range(200)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate([*texts, f"{texts[0]} more"])], "doc_id bigint, text string")
    left = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert len(left) == 300 and {*range(1, 300)} < left
    written = sum(f.stat().st_size for f in (tmp_path / "near").rglob("*.parquet") if f.is_file())
    assert written < 1.5 * sum(map(len, texts))


def test_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, folder)
    assert rows.count() == 0
