"""Scans of the stored and landed tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from followscope.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`: a Parquet file or folder."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored under `root` as Parquet with its declared schema.

    Tables the package does not own (for example shared tables) are read with
    the schema stored in the files.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reaches is a single file."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(location) and system.getFileStatus(location).isFile()


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the tables right under `folder` whose write has finished; none if there is no such folder."""
    location = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(location):
        return []
    names = sorted(entry.getPath().getName() for entry in system.listStatus(location) if entry.isDirectory())
    return [f"{folder}/{n}" for n in names if system.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Register each table under `root` as a temporary view of the same name, for ad-hoc SQL."""
    for name in names or list(TABLES):
        read_table(spark, root, name).createOrReplaceTempView(name)


CORRUPT = "_corrupt_record"


def read_landed_json(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read landed JSON Lines of table `name` with its declared schema.

    Returns (rows, corrupt): lines that do not fit the schema (for example a
    non-numeric id) are not guessed at but returned as text in `corrupt`
    (one column, `line`). Instants stay text, so their offsets can be
    checked and converted later.
    """
    schema = TABLES[name]
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    raw = (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )
    # Spark refuses queries that reference only the corrupt-record column of
    # an unmaterialized JSON scan, so both outputs read from one cached scan.
    raw = raw.cache()
    rows = raw.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    corrupt = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    return rows, corrupt
