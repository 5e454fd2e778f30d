"""From raw documents to training tokens, in stages that each write a table.

`run` applies the stages to the table `documents`. Each stage gets what the one
before has kept, reads it from Parquet and returns the columns of `documents`;
the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followscope.llm import bpe, decontaminate, exact_dedup, language, near_dedup
from followscope.llm.columns import fold_ascii, may_be_listed
from followscope.llm.queries import tokenizer_path
from followscope.plans.workspace import new_run_folder
from followscope.sources.tables import read_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column beside its text, so that an operator hands it back."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and those without letters.

    If no document is labelled, there is no model to judge by and all stay.
    """
    model = language.train_language_model(docs)
    if model is None:
        return docs
    judged = language.identify_language(whole_rows(docs), model, id_column="row")
    return judged.filter(F.col("lang_pred") != language.UNKNOWN).select("doc_id.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text; of rows that repeat an id and its text, one."""
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(fold_ascii(F.coalesce(F.col("text"), F.lit(""))), 256)
    dropped = exact_dedup.exact_groups(docs).filter(~F.col("kept")).select(id_key.alias("id_key"), F.col("text_sha256").alias("digest"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), id_key.alias("id_key"), digest.alias("digest"))
    # The join and the window part the rows by the same columns, so texts move once.
    copy = F.row_number().over(Window.partitionBy("id_key", "digest").orderBy("id_key", "digest"))
    kept = rows.join(dropped, ["id_key", "digest"], "left_anti").withColumn("copy", copy)
    return kept.filter("copy = 1").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are numbered and judged by their number, so that those which share an id
    or have none are told apart. The numbers are written down before they are used.
    """
    folder = new_run_folder(spark, "near")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    rows.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    texts = numbered.select("number", F.col("row.text").alias("text"))
    groups = near_dedup.near_duplicates(spark, texts, folder, id_column="number")
    groups.filter(~F.col("kept")).select(F.col("doc_id").alias("number")).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    # Only rows that may be copies are moved to be compared with them.
    marked = may_be_listed(numbered, "number", copies)
    kept = marked.filter("listed").join(copies, "number", "left_anti")
    return marked.filter("NOT listed").select("row.*").union(kept.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that holds a passage of a benchmark item.

    Items of fewer words than a passage count if they make up more than half of the document.
    """
    items = read_table(spark, sf_dir, "benchmark")
    return decontaminate.remove_benchmark_passages(docs, items, most_coverage=0, short_coverage=0.5)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
