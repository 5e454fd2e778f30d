"""Secret scans over every historical version, each distinct content scanned once.

A ledger remembers which content (by its SHA-256) has been scanned with which
version of which rule. A scan looks only at pairs that the ledger lacks, and the
findings are joined back to every path or document that holds the content.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followscope.llm.columns import match_spans
from followscope.sources.tables import finished_tables


@dataclass(frozen=True)
class Rule:
    """A pattern; matches with fewer than `least` characters in `group` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


#: Rules in the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # A run is matched whole, so asking for its least length within the pattern drops the same matches.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)

#: Kinds that every rule set has; others may be added beside them.
BASIC = ("assign", "access", "hex")

FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _blob(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


class SecretLedger:
    """Scanned pairs of content and rule version, stored as Parquet under `path`.

    A ledger opened on a path that has batches goes on from them. A batch counts
    once Spark has marked it with its _SUCCESS file; `path` holds nothing else.
    """

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark = spark
        self.path = path
        self.rules = rules
        self.batches = finished_tables(spark, path)

    def entries(self) -> DataFrame:
        """One row per scanned content and rule version, with the spans found."""
        return self.spark.read.parquet(*self.batches)

    def scan(self, versions: DataFrame, text_column: str = "text") -> None:
        """Scan the contents of `versions` that the ledger lacks for a current rule.

        Null texts count as empty. Copies are merged before the scan, so a text
        with any number of versions is scanned once.
        """
        blobs = (
            versions.select(F.coalesce(F.col(text_column), F.lit("")).alias("body"))
            .withColumn("blob", F.sha2("body", 256))
            .groupBy("blob", "body")
            .agg(F.lit(1).alias("one"))
        )
        if self.batches:
            seen = self.entries().groupBy("blob").agg(F.collect_set("rule").alias("seen"))
            blobs = blobs.join(seen, "blob", "left")
        else:
            blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
        scans = F.array(
            *(
                F.when(
                    ~F.coalesce(F.array_contains("seen", rule.key), F.lit(False)),
                    F.struct(
                        F.lit(rule.key).alias("rule"),
                        match_spans(F.col("body"), rule.pattern, rule.group, rule.least).alias("spans"),
                    ),
                )
                for rule in self.rules
            )
        )
        batch = f"{self.path}/{uuid.uuid4().hex}"
        (
            blobs.select("blob", F.explode(scans).alias("scan"))
            .filter("scan IS NOT NULL")
            .select("blob", "scan.rule", "scan.spans")
            .write.parquet(batch)
        )
        self.batches.append(batch)

    def findings(self, versions: DataFrame, text_column: str = "text") -> DataFrame:
        """`versions` with `findings`: what the current rules found in each text, by place."""
        rank = F.create_map(*(x for i, r in enumerate(self.rules) for x in (F.lit(r.key), F.lit(i))))
        found = (
            self.entries()
            .filter((F.size("spans") > 0) & F.col("rule").isin([r.key for r in self.rules]))
            .select("blob", "rule", F.explode("spans").alias("span"))
            .distinct()
            .groupBy("blob")
            .agg(
                F.array_sort(
                    F.collect_list(
                        F.struct(
                            F.col("span.start").alias("start"),
                            rank[F.col("rule")].alias("rank"),
                            F.split_part("rule", F.lit(":"), F.lit(1)).alias("kind"),
                            F.col("span.end").alias("end"),
                        )
                    )
                ).alias("findings")
            )
        )
        return (
            versions.withColumn("blob", _blob(F.col(text_column)))
            .join(found, "blob", "left")
            .withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))
            .drop("blob")
        )
