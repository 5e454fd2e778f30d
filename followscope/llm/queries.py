"""Packaged corpus jobs: each takes (spark, folder of tables) and returns a DataFrame.

They apply an operator with its production settings to the whole of its table
and reduce large outputs, such as texts and ids, to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followscope.llm import boilerplate, bpe, decontaminate, exact_dedup, language, near_dedup, passages, resampling, secrets, surrogates
from followscope.llm import token_count, token_store
from followscope.plans.workspace import new_run_folder
from followscope.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
#: Tokens that fit the context a model is trained with.
CONTEXT = 2048


def tokenizer_path() -> str:
    """The tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Pages without the lines that their site repeats."""
    return boilerplate.drop_site_boilerplate(read_table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of them, picked by id, is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token store of all documents and check it by reading it back."""
    path = new_run_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), path, tokenizer_path(), END_OF_DOCUMENT)
    return token_store.read_tokens(spark, path, ids=False)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which."""
    found = decontaminate.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counted = token_count.count_tokens(read_table(spark, root, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with similar wording."""
    return near_dedup.near_duplicates(spark, read_table(spark, root, "documents"), new_run_folder(spark, "near"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with digests of where the three basic rules found them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ledger = secrets.SecretLedger(spark, new_run_folder(spark, "secrets"))
    ledger.scan(docs)
    found = ledger.findings(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.BASIC),
        F.sha2(listed(of(*secrets.BASIC)), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "replace-this-key") -> DataFrame:
    """Documents with personal data replaced; real runs pass a secret `key` of their own."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(spark, docs, new_run_folder(spark, "surrogates"), key)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document."""
    return bpe.encode_and_decode(read_table(spark, root, "documents"), tokenizer_path())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of an earlier one, and a digest of those left."""
    left = passages.remove_repeated_passages(spark, read_table(spark, root, "documents"), new_run_folder(spark, "passages"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn for it."""
    docs, target = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return resampling.resample(spark, docs, target, new_run_folder(spark, "sample"))
