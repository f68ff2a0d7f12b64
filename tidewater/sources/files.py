"""Text, CSV and JSON files: readers with declared schemas and the job's writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import SCHEMAS

ARTICLE_JSON_SCHEMA = T.StructType([
    f for f in SCHEMAS["articles"].fields if f.name != "article_id"
])


def read_articles_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
                       array: bool = False) -> DataFrame:
    """Articles stored as JSON Lines (splittable) or, with ``array``, one JSON array per file."""
    return spark.read.schema(schema or ARTICLE_JSON_SCHEMA).json(path, multiLine=array)


def write_articles_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines parts, UTF-8 with non-ASCII text kept as is."""
    df.write.mode("errorifexists").json(path, encoding="UTF-8")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A file or folder of text files as lines in a ``value`` column."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV with a header row; types inferred only when no schema is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str) -> DataFrame:
    """A headerless file separated by ``sep`` (tab, pipe, space) with a declared schema."""
    return spark.read.schema(schema).option("sep", sep).option("header", False).csv(path)


def export_corpus(records: DataFrame, path: str, order: str = "article_id", record: str = "record") -> None:
    """Write records as UTF-8 text files whose concatenation, by part number, is in ``order``.

    Rows are range-partitioned on ``order`` and sorted within each part, so the
    part files hold consecutive ranges.  Spark's text writer ends every row with
    a newline, so the record's own last newline is dropped before writing.
    """
    body = F.expr(f"substring({record}, 1, length({record}) - 1)")
    (records.repartitionByRange(order)
            .sortWithinPartitions(order)
            .select(F.when(F.col(record).endswith("\n"), body).otherwise(F.col(record)).alias("value"))
            .write.mode("errorifexists").text(path))


def write_counts(df: DataFrame, path: str, key: str, count: str = "n", fmt: str = "%s: %d") -> None:
    """One text line per key and count, such as ``'a: 12'``."""
    df.select(F.format_string(fmt, F.col(key), F.col(count)).alias("value")).write.mode("errorifexists").text(path)
