"""Approximate aggregates for data too large to count exactly.

* ``approx_quantiles``: Spark's ``percentile_approx`` (Greenwald-Khanna
  summaries merged across tasks).
* ``frequent_items``: heavy hitters by Spark's ``approx_top_k``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10000,
                     value_type: str = "long") -> DataFrame:
    """One row per probability with an approximate quantile of ``col``.

    The rank error is at most ``1 / accuracy`` of the row count.  The sketches
    are built per task and merged, so no task sees more than its own rows.
    """
    q = df.agg(F.percentile_approx(F.col(col), list(probs), accuracy).alias("_q"))
    # One row per probability; the value is NULL when there are no rows at all.
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("q"), F.get("_q", i).alias("v"))
                      for i, p in enumerate(probs)])
    return (q.select(F.explode(pairs).alias("_p"))
             .select(F.col("_p.q").alias("q"), F.col("_p.v").cast(value_type).alias(col)))


def frequent_items(items: DataFrame, col: str, support: float, out: str = "item") -> DataFrame:
    """Items whose count is at least ``support * N``, with estimated counts ``n``.

    One aggregate: Spark's ``approx_top_k`` sketch, with room for 60 times as
    many items as can reach the support, and the number N of non-null items.
    """
    most = math.ceil(1 / (0.9 * support))
    item = F.col(col).cast("string")
    top = items.filter(item.isNotNull()).agg(
        F.call_function("approx_top_k", item, F.lit(most), F.lit(min(60 * most, 1_000_000))).alias("_top"),
        F.count("*").alias("_all"))
    return (top.select(F.inline("_top"), "_all").filter(F.col("count") >= support * F.col("_all"))
               .select(F.col("item").alias(out), F.col("count").alias("n")))
