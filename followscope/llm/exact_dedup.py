"""Groups of equal texts, combined in stages that no hot text can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followscope.llm.columns import fold_ascii


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as the
    empty text, and all empty texts form one group. The row with the largest id
    stays. Every task first merges its own copies, salted groups merge what a
    share of the tasks found, and the salts' winners are combined last; each
    stage groups by the digest and the full text. A text with any number of
    copies therefore sends one row per task at most. Every row gives a row, also one
    that repeats an id; null ids come before all others. An empty table gives none. Other columns of `docs` are not read.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    folded = docs.select(
        F.col(id_column).alias("doc_id"), fold_ascii(F.coalesce(F.col(text_column), F.lit(""))).alias("body")
    )
    # The second hash keeps two texts apart should they ever share a digest.
    keyed = folded.withColumns({"text_sha256": F.sha2("body", 256), "check": F.xxhash64("body")})
    merged = (
        keyed.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "check", "salt", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    )
    groups = (
        merged.groupBy("text_sha256", "check", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .select("text_sha256", "check", "keep_id", "group_size")
    )
    return (
        keyed.select("doc_id", "text_sha256", "check")
        .join(groups, ["text_sha256", "check"], "left")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
