"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def running_total(df: DataFrame, group: str, key: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over earlier rows of the same ``group``.

    The order within a group is that of a hash of ``key``, the same in every
    run.  A group is cut into 4,096 buckets by the hash's leading bits; buckets
    are summed first and each row adds the total of earlier buckets to that of
    earlier rows in its own, so no task sorts a whole group.  ``group`` must not
    be null.  Rows with one key stay in one bucket.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key)).withColumn(
        "_bucket", F.shiftrightunsigned("_hash", 64 - BUCKET_BITS))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (hashed.groupBy(group, "_bucket").agg(F.sum(amount).alias("_sum"))
                   .select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_ahead")))
    inside = (Window.partitionBy(group, "_bucket").orderBy("_hash", key, amount)
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (hashed.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
                  .join(ahead, [group, "_bucket"])
                  .select(*df.columns, (F.col("_ahead") + F.col("_inside")).alias(name)))
