"""Aggregates over a rating log ``(user_id, movie_id, rating, rated_at)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread before their distinct values are estimated.
KEY_PARTS = 8


def top_rated_share(ratings: DataFrame, titles: DataFrame, score: int = 5, k: int = 10,
                    item: str = "movie_id") -> DataFrame:
    """The ``k`` items with the highest share of ratings equal to ``score``.

    One aggregate counts both the hits and all rows per item (a single scan and
    a single shuffle, with partial aggregation on the map side, so an item that
    holds a large share of the log costs one row per task).  Items without a
    hit or without a title row drop out; ties go to the smaller item id.  The
    title join runs on the aggregated rows only.
    """
    per_item = (ratings.groupBy(item)
                       .agg(F.count_if(F.col("rating") == score).alias("five_star_count"),
                            F.count(F.lit(1)).alias("total_rating_count"))
                       .filter(F.col("five_star_count") > 0))
    titled = per_item.join(titles.select(item, "title"), item)
    ratio = (F.col("five_star_count").cast("double") / F.col("total_rating_count")).alias("rating_ratio")
    return (titled.select(item, "title", "five_star_count", "total_rating_count", ratio)
                  .orderBy(F.col("rating_ratio").desc(), F.col(item).asc())
                  .limit(k))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def _dealt(df: DataFrame, key: str, value: str) -> DataFrame:
    """``df`` with the rows of each key in at most ``KEY_PARTS`` tasks, and so few keys in each task."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(key, value).repartition(parts, key, F.pmod(F.hash(value), F.lit(KEY_PARTS)))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.01,
                            out: str = "n_distinct") -> DataFrame:
    """Estimated distinct ``value`` per ``key`` (HyperLogLog++, relative error ``rsd``).

    A sketch takes kilobytes however few values it has seen, so tasks that meet
    all keys would need memory for a sketch of each.  The rows are dealt first:
    each task holds sketches of its share of the keys, and a frequent key is
    still spread over several tasks.
    """
    return _dealt(df, key, value).groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(out))


def _span_start(width: int) -> Column:
    """Start of the fixed stretch of ``width`` seconds that holds ``rated_at``."""
    return F.col("rated_at") - F.pmod("rated_at", F.lit(width))


def rating_sessions(ratings: DataFrame, gap: int) -> DataFrame:
    """Runs of each user's ratings in which no two neighbours are more than ``gap`` seconds apart.

    Ratings within one fixed stretch of ``gap`` seconds always belong together,
    so sessions are found on one row per user and stretch; a user with very many
    ratings costs a row per day or so, and their log is never sorted.
    """
    days = ratings.groupBy("user_id", "movie_id", _span_start(gap).alias("span")).agg(
        F.count("*").alias("n"), F.min("rated_at").alias("first"), F.max("rated_at").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("span")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    numbered = (days.groupBy("user_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                    .withColumn("starts", starts.cast("int"))
                    .select("user_id", "span", F.sum("starts").over(by_time).cast("int").alias("session")))
    return days.join(numbered, ["user_id", "span"]).groupBy("user_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("n").alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"))


def busiest_period(ratings: DataFrame, span: int) -> DataFrame:
    """For each movie the ``span`` seconds, from one of its ratings on, with the most ratings; ties to the earliest.

    A period from time t holds the rest of t's fixed stretch of ``span`` seconds
    and the next stretch up to t + span.  Both parts are running totals within a
    stretch, so a movie with a large share of the log is spread over as many
    tasks as it has stretches, and no period is added up row by row.
    """
    moments = ratings.groupBy("movie_id", "rated_at").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    start = moments.select("movie_id", _span_start(span).alias("stretch"), F.col("rated_at").alias("start"),
                           F.col("rated_at").alias("at"), F.lit(1).alias("is_start"), "n", "stars")
    # Ends come before the ratings of the same second, which they leave out.
    end = start.select("movie_id", (F.col("stretch") + span).alias("stretch"), "start",
                       (F.col("at") + span).alias("at"), F.lit(0).alias("is_start"),
                       F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("stars"))
    whole = Window.partitionBy("movie_id", "stretch")
    so_far = whole.orderBy("at", "is_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def part(column: str) -> Column:
        before = F.sum(column).over(so_far)
        return F.when(F.col("is_start") == 1, F.sum(column).over(whole) - before + F.col(column)).otherwise(before)

    parts = start.union(end).select("movie_id", "start", "n", part("n").alias("held"), part("stars").alias("held_stars"))
    periods = parts.groupBy("movie_id", "start").agg(
        F.sum("n").alias("n"), F.sum("held").alias("held"), F.sum("held_stars").alias("held_stars"))
    best = F.max(F.struct("held", (-F.col("start")).alias("earliness"), "held_stars"))
    return periods.groupBy("movie_id").agg(best.alias("best"), F.sum("n").alias("n_ratings")).select(
        "movie_id", (-F.col("best.earliness")).alias("peak_start"), F.col("best.held").alias("n_peak"),
        (F.col("best.held_stars") / F.col("best.held")).alias("peak_rating"), "n_ratings")
