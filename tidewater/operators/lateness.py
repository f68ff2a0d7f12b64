"""How late the rows of a stream arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lateness_by_hour(lines: DataFrame, delay: float, block: int = 100_000) -> DataFrame:
    """Per hour of ``arrived_at``, how many rows came late and how late, in the order of ``line_id``.

    A row's lateness is the time by which the latest ``arrived_at`` so far is
    ahead of its own.  The latest so far is found within blocks of ``block`` ids
    and, on one row per block, over the blocks before.
    """
    placed = lines.select(F.floor(F.col("line_id") / block).alias("block"), "line_id", "arrived_at")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    tops = (placed.groupBy("block").agg(F.max("arrived_at").alias("top"))
                  .select("block", F.max("top").over(earlier).alias("before")))
    so_far = F.max("arrived_at").over(Window.partitionBy("block").orderBy("line_id"))
    latest = F.greatest(so_far, "before")
    micros = F.unix_micros(latest) - F.unix_micros("arrived_at")
    late = placed.join(tops, "block").select(F.date_trunc("hour", "arrived_at").alias("hour"), (micros / 1e6).alias("late"))
    return late.groupBy("hour").agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("late") > 0).alias("n_late"),
        F.count_if(F.col("late") > delay).alias("n_over_delay"), F.max("late").alias("max_lateness"))
