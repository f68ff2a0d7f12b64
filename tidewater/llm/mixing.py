"""A training mix whose source weights change over time.

A source's weight runs in a straight line from one value at the start of
training to another at the end.  Its integral is the source's share of the mix.
Documents of a source line up in a fixed random order; a document starts at the
number of words before it, and the training position at which the source's
cumulative demand reaches that number is the document's.  Sorting by position
interleaves the sources as their schedules ask.

Sources are limited to a few passes over their documents; what a small source
cannot give is shared among the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, stored
from tidewater.llm.ordering import running_total

#: (weight at the start, weight at the end), repeated over the sources.
Schedule = tuple[tuple[float, float], ...]


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str, size: str, schedule: Schedule, share: float,
                   passes: float) -> DataFrame:
    """Per source: ``source_size``, ``target`` words and its schedule.

    Takes one row per source or more.  Sources are ordered by code point, null
    last.  Targets rise together, in proportion to weight, until each has met
    its limit or the mix is full; the common level follows from one pass over
    the sources in the order in which they meet their limits.
    """
    total = sizes.groupBy(source).agg(F.coalesce(F.sum(size), F.lit(0)).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    line = F.array(*[F.struct(F.lit(float(a)).alias("start"), F.lit(float(b)).alias("end")) for a, b in schedule])
    weighed = (total.withColumn("_line", F.get(line, place % len(schedule)))
                    .withColumns({"_weight": (F.col("_line.start") + F.col("_line.end")) / 2,
                                  "_limit": F.col("source_size") * F.lit(float(passes))}))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col(source).asc_nulls_last())
    everything = Window.partitionBy()
    asked = share * F.sum("source_size").over(everything)
    given = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("_level", (asked - given) / weight_left)
    free = F.col("_limit") >= F.col("_level") * F.col("_weight")
    level = F.max(F.when(free, F.col("_level"))).over(everything)
    return levelled.select(source, "source_size", "_line",
                           F.least("_limit", F.coalesce(level * F.col("_weight"), F.col("_limit"))).alias("target"))


def _position(done: Column, start: Column, end: Column) -> Column:
    """Time in [0, 1] at which the share ``done`` of a linear schedule's integral is reached."""
    change = end - start
    return F.when(change == 0, done).otherwise(
        (F.sqrt(start * start + change * (start + end) * done) - start) / F.nullif(change, F.lit(0.0)) + 0.0)


def mix(docs: DataFrame, schedule: Schedule, source: str = "source", key: str = "doc_id", size: str = "size",
        share: float = 1.5, passes: int = 2) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times the mix takes the document.

    ``copies`` is an array of ``(position, words)``.  Each source's words add up
    to its target, rounded down; the last copy may be taken in part.  Documents
    without words are never taken.  Null sources form one source.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    sizes = docs.select(name.alias("_source"), F.col(source).alias("_name"), F.col(size).alias("_size"))
    targets = (source_targets(sizes, "_name", "_size", schedule, share, passes)
               .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("_name")), F.lit(""))).drop("_name"))
    placed = running_total(docs.withColumn("_source", name), "_source", key, size, "_start")
    # One row per source; adaptive execution broadcasts it when it is small.
    joined = placed.join(targets, "_source")
    budget = F.floor("target")

    def copy(number: int) -> Column:
        start = F.col("_start") + number * F.col("source_size")
        return F.struct(_position(start / F.nullif(F.col("target"), F.lit(0.0)), F.col("_line.start"), F.col("_line.end")).alias("position"),
                        F.least(F.col(size), budget - start).alias("words"))

    copies = F.filter(F.array(*[copy(i) for i in range(passes)]), lambda c: c["words"] > 0)
    taken = F.when(F.col("target") > 0, copies).otherwise(F.slice(copies, 1, 0))
    return joined.select(*docs.columns, "source_size", "target", taken.alias("copies"))


def mix_whole(docs: DataFrame, schedule: Schedule, source: str = "source", key: str = "doc_id", size: str = "size",
              share: float = 1.5, passes: int = 2, bits: int = 8) -> DataFrame:
    """Add ``copies`` like :func:`mix`, but of whole documents, and without moving any.

    A source's documents fall into 256 buckets by a hash of ``key``.  The buckets'
    sizes, one small table, place a bucket in the source's order, and the hash places a
    document in its bucket.  So a source's words miss its target by a small part of
    a bucket.  Documents with one key take their turns together.
    """
    hashed = F.xxhash64(key)
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    bucketed = docs.withColumns({"_source": name, "_bucket": F.shiftrightunsigned(hashed, 64 - bits)})
    sums = stored(bucketed.groupBy("_source", F.col(source).alias("_name"), "_bucket").agg(F.sum(size).alias("_words")),
                  "bucket-sizes")
    targets = (source_targets(sums.select("_name", "_words"), "_name", "_words", schedule, share, passes)
               .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("_name")), F.lit(""))).drop("_name"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(sums.drop("_name").withColumn("_ahead", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
                        .join(targets, "_source"), "bucket-places")
    part = hashed.bitwiseAND(F.lit((1 << 32) - 1)) / float(1 << 32)
    start = F.col("_ahead") + part * F.col("_words")

    def copy(number: int) -> Column:
        at = start + number * F.col("source_size")
        return F.when((F.col(size) > 0) & (at < F.col("target")), F.struct(
            _position(at / F.col("target"), F.col("_line.start"), F.col("_line.end")).alias("position"),
            F.col(size).alias("words")))

    copies = F.array_compact(F.array(*[copy(i) for i in range(passes)]))
    return bucketed.join(places, ["_source", "_bucket"]).select(*docs.columns, copies.alias("copies"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy with its ``position``, range-partitioned and sorted by it."""
    others = [c for c in mixed.columns if c != "copies"]
    return (mixed.select(*others, F.explode("copies").alias("_copy"))
                 .select(*others, F.col("_copy.position").alias("position"), F.col("_copy.words").alias("taken"))
                 .orderBy("position"))
