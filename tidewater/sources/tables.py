"""Declared schemas of the stored tables and a loader that applies them.

Reading with a declared schema (instead of inferring one) keeps the plan's
types stable whatever the files hold, and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS = T.TimestampType()
_STRINGS = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "web_pages": _schema(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)),
    "articles": _schema(("article_id", _L), ("title", _S), ("text", _S), ("img_count", _I),
                        ("categories", _STRINGS), ("date", _S), ("comments_num", _I),
                        ("link", _S)),
    "movie_titles": _schema(("movie_id", _L), ("title", _S), ("release_date", T.DateType())),
    "movie_ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _I), ("rated_at", _L)),
    "graph_nodes": _schema(("node_id", _L), ("labels", _STRINGS), ("name", _S), ("born", _I),
                           ("born_state", _S), ("title", _S), ("released", _I)),
    "graph_edges": _schema(("edge_id", _L), ("src", _L), ("dst", _L), ("type", _S),
                           ("earnings", _L), ("view_count", _L)),
    "appearance_lines": _schema(("line_no", _L), ("value", _S)),
    "text_lines": _schema(("line_id", _L), ("arrived_at", _TS), ("value", _S)),
    "weather_lines": _schema(("line_no", _L), ("value", _S)),
    "purchase_lines": _schema(("line_no", _L), ("value", _S)),
    "friends": _schema(("user_id", _L), ("name", _S), ("age", _I), ("friends", _I)),
    "house_sales": _schema(("sale_no", _L), ("transaction_date", _D), ("house_age", _D),
                           ("distance_to_station", _D), ("convenience_stores", _I),
                           ("latitude", _D), ("longitude", _D), ("price_per_area", _D)),
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def register_tables(spark: SparkSession, base_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Load tables and register each as a temporary view under its own name."""
    frames = {}
    for name in names:
        df = load_table(spark, base_dir, name)
        df.createOrReplaceTempView(name)
        frames[name] = spark.table(name)
    return frames
