"""Equal-width histograms with empty bins kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed


def equal_width_histogram(df: DataFrame, col: str, bins: int | None = None,
                          rows_per_bin: int = 100) -> DataFrame:
    """Count non-NULL values of ``col`` in equal-width bins from min to max.

    ``bins`` defaults to ``max(1, rows // rows_per_bin)``.  Bin i (1-based)
    covers ``[lo + (i-1)w, lo + i*w)`` and the last bin also holds the maximum;
    when every value is equal the range is widened by 0.5 on each side.  The
    bounds come from one aggregate row fetched to the driver; the bin list is a
    distributed ``range`` joined to the counts, so bins without values get 0.
    """
    spark = df.sparkSession
    # The values feed two passes (bounds, then counts); checkpointing them keeps
    # the work that produced them (text scans, dedup) from running twice.
    values = checkpointed(df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull()))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, bin_lo double, bin_hi double, n bigint"
    if stats is None or stats["n"] == 0:
        return spark.createDataFrame([], schema)
    n_bins = int(bins) if bins is not None else max(1, stats["n"] // rows_per_bin)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / n_bins
    # The quotient can fall on the other side of an edge by rounding, so it is
    # compared with the edges as they are returned.
    near = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1
    index = (near + F.when(F.col("v") >= F.lit(lo) + near * F.lit(width), 1)
                     .when(F.col("v") < F.lit(lo) + (near - 1) * F.lit(width), -1).otherwise(0))
    index = F.greatest(F.least(index, F.lit(n_bins)), F.lit(1)).cast("int")
    counts = values.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
                    .select("bin",
                            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
                            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
