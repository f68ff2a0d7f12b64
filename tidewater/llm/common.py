"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_path
from tidewater.sources.tables import table_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    A column used inside a higher-order function is otherwise evaluated again
    for every element; binding it to a lambda variable avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a read of this table, not the work
    that made it, and several consumers share one computation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """Hashes of ``columns`` as ``_key``, and the whole document as ``_row``, so that no other column's name can clash."""
    # Nulls would not change a hash; they are told apart from empty texts.
    content = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    key = F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    return docs.select(key.alias("_key"), F.struct("*").alias("_row"))
