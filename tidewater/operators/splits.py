"""Dataset splits: per-user holdout, contiguous k-fold and a seeded random split.

Rows of a rating log have no key and may repeat exactly; identical rows are
interchangeable.  The holdout and k-fold splits therefore work on distinct
rows with their multiplicity (a partial aggregate collapses copies on the map
side) and expand the counts back into rows at the end, in bounded chunks, so
neither a hot user nor a large group of copies lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpointed

EXPAND_CHUNK = 4096


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, dropping the count column.

    Large counts are first cut into chunks of at most ``chunk`` copies and the
    chunks are spread over tasks before they are expanded, so a row with a
    huge count is expanded by many tasks in parallel.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunked = (df.filter(n > 0)
                 .select(*cols, n.alias("_n"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk)))
                          .alias("_chunk")))
    sized = chunked.select(*cols, F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk)
                           .alias("_m"), "_chunk")
    spread = sized.repartition(*[F.col(c) for c in cols], "_chunk")
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_m"))).alias("_i")).drop("_i")


def holdout_per_key(df: DataFrame, key: str, order: list[str], start: int, stop: int,
                    global_order: list[str] | None = None, max_test: int = 0,
                    label: str = "split") -> DataFrame:
    """Mark each key's rows numbered ``start``..``stop`` (1-based, by ``order``) as test.

    With ``max_test > 0`` only the first ``max_test`` such rows in
    ``global_order`` qualify.  Returns every input row once with ``label`` set
    to 'test' or 'base'.

    The log is read once and collapsed to distinct rows with their multiplicity
    (copies meet in the map-side partial aggregate).  Only each key's first
    ``stop`` distinct rows can hold positions up to ``stop``, so the numbering
    is a window with a group limit, which Spark applies before the shuffle as
    well: a key with a huge share of the rows ships at most ``stop`` rows per
    task.  Copies of one row may straddle the test range; each side gets its
    share.
    """
    cols = df.columns
    ordering = [F.col(c).asc() for c in order] + [F.col(c).asc() for c in cols if c not in order and c != key]
    # Structs with nulls in the same fields are equal, so a plain join on the whole
    # row keeps nulls and finds the log partitioned as the aggregate left it.
    counted = (df.select(F.struct(*cols).alias("_row")).groupBy("_row").agg(F.count(F.lit(1)).alias("_a"))
                 .select("_row", "_row.*", "_a"))
    by_key = Window.partitionBy(key).orderBy(*ordering)
    head = counted.withColumn("_rn", F.row_number().over(by_key)).filter(F.col("_rn") <= stop)
    before = F.coalesce(F.sum("_a").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = head.withColumn("_before", before)
    first = F.greatest(F.col("_before") + 1, F.lit(start))
    last = F.least(F.col("_before") + F.col("_a"), F.lit(stop))
    test = (placed.select("_row", *cols, (last - first + 1).alias("_t"))
                  .filter(F.col("_t") > 0))
    if max_test > 0:
        overall = [F.col(c).asc() for c in (global_order or order)] + [F.col(c).asc() for c in cols]
        # At most ``max_test`` rows: each carries at least one test copy.
        leading = test.orderBy(*overall).limit(max_test)
        ahead = F.coalesce(F.sum("_t").over(Window.orderBy(*overall).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
        test = (leading.withColumn("_ahead", ahead)
                       .select("_row", F.least(F.col("_t"), F.greatest(F.lit(max_test) - F.col("_ahead"), F.lit(0)))
                               .alias("_t"))
                       .filter(F.col("_t") > 0))
    both = counted.select("_row", "_a").join(test.select("_row", "_t"), "_row", "left").select(
        "_row.*", F.coalesce("_t", F.lit(0)).alias("_t"), "_a")
    tagged = both.select(*cols, F.explode(F.array(
        F.struct(F.lit("test").alias("s"), F.col("_t").alias("c")),
        F.struct(F.lit("base").alias("s"), (F.col("_a") - F.col("_t")).alias("c")),
    )).alias("_p")).select(*cols, F.col("_p.s").alias(label), F.col("_p.c").alias("_c"))
    return expand_counts(tagged, "_c")


def positions(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Distinct rows of ``df`` with multiplicity ``_c``, 0-based start ``_pos`` and total ``_n``.

    ``_pos`` is the number of rows that sort before the row in ``order`` (all
    columns of ``df``).  Computed without a single-task window over rows:
    distinct rows are range-partitioned on the order and checkpointed (so the
    aggregate and the range shuffle run once), each range numbers its own rows,
    and the range totals become offsets (one small row per range) that are
    broadcast.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ordering = [F.col(c).asc() for c in order]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    ranged = checkpointed(distinct.repartitionByRange(n_parts, *ordering)
                                  .withColumn("_part", F.spark_partition_id()))
    in_part = Window.partitionBy("_part").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_c").over(in_part), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_c").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per range partition: small and bounded by the partition count.
    offsets = totals.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_size").over(everything).alias("_n"))
    return (local.join(F.broadcast(offsets), "_part")
                 .select(*cols, "_c", (F.col("_offset") + F.col("_local")).alias("_pos"), "_n"))


def kfold(df: DataFrame, order: list[str], k: int = 5, label: str = "fold") -> DataFrame:
    """Assign rows to ``k`` contiguous folds of the sort order ``order``.

    With n rows and 1-based position pos, fold = floor((pos - 1) * k / n) + 1,
    so fold sizes differ by at most one.  Copies of one row may straddle a fold
    boundary; each fold gets its share of the copies.
    """
    cols = df.columns
    placed = positions(df, order)
    # Fold f holds 0-based positions [ceil((f-1) n / k), ceil(f n / k)).
    first = F.floor(F.col("_pos") * k / F.col("_n")) + 1
    last = F.floor((F.col("_pos") + F.col("_c") - 1) * k / F.col("_n")) + 1
    spans = placed.select(*cols, "_pos", "_c", "_n", F.explode(F.sequence(first, last)).alias(label))

    def fold_start(f: Column) -> Column:
        return F.ceil((f - 1) * F.col("_n") / k)

    lo = F.greatest(F.col("_pos"), fold_start(F.col(label)))
    hi = F.least(F.col("_pos") + F.col("_c"), fold_start(F.col(label) + 1))
    counted = spans.select(*cols, F.col(label).cast("int").alias(label), (hi - lo).alias("_m"))
    return expand_counts(counted, "_m")


def random_split(df: DataFrame, key: str, weights: tuple[float, float] = (0.9, 0.1), seed: int = 0,
                 names: tuple[str, str] = ("train", "test"), label: str = "split") -> DataFrame:
    """Seeded split by a hash of ``key``: the same key always lands on the same side.

    Unlike ``randomSplit`` the result does not depend on partitioning or on the
    order of rows, so it repeats exactly on any cluster.
    """
    total = float(sum(weights))
    cut = weights[0] / total
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53))
    return df.withColumn(label, F.when(u < cut, F.lit(names[0])).otherwise(F.lit(names[1])))
