"""Rating log jobs: five-star share ranking, star counts, distinct raters and splits.

``movie_ratings(user_id, movie_id, rating, rated_at)`` has no key and may
repeat rows; ``movie_titles(movie_id, title, release_date)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ratings as rt
from tidewater.operators import recommend, splits
from tidewater.session import checkpointed, work_path
from tidewater.sources import load_table, register_tables

RATING_ORDER = ["rated_at", "movie_id", "rating"]
KFOLD_ORDER = ["user_id", "movie_id", "rated_at", "rating"]


def top_rated_share(spark: SparkSession, base: str, score: int = 5, k: int = 10) -> DataFrame:
    """Top 10 titled movies by share of five-star ratings (ties by movie id).

    The inputs are registered as named tables with declared schemas.
    """
    tables = register_tables(spark, base, ["movie_ratings", "movie_titles"])
    return rt.top_rated_share(tables["movie_ratings"], tables["movie_titles"], score, k)


TOP_RATED_SHARE_SQL = """
WITH per AS (SELECT movie_id, count(*) FILTER (WHERE rating = 5)::BIGINT AS five_star_count,
                    count(*)::BIGINT AS total_rating_count
             FROM movie_ratings GROUP BY movie_id)
SELECT p.movie_id, t.title, p.five_star_count, p.total_rating_count,
       p.five_star_count::DOUBLE / p.total_rating_count AS rating_ratio
FROM per p JOIN movie_titles t ON p.movie_id = t.movie_id
WHERE p.five_star_count > 0
ORDER BY rating_ratio DESC, p.movie_id LIMIT 10
"""


def rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per star value."""
    return rt.value_counts(load_table(spark, base, "movie_ratings"), "rating")


RATING_COUNTS_SQL = "SELECT rating, count(*)::BIGINT AS n FROM movie_ratings GROUP BY rating"


def approx_distinct_raters_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per movie (HyperLogLog++, 1% relative error)."""
    return rt.approx_distinct_per_key(load_table(spark, base, "movie_ratings"), "movie_id", "user_id",
                                      rsd=0.01, out="n_users")


def holdout_split(spark: SparkSession, base: str, start: int = 1, stop: int = 10,
                  max_test: int = 0, out: str | None = None) -> DataFrame:
    """Per user, ratings numbered start..stop (by time, movie, rating) are test, the rest base.

    Writes the base and test sets as separate outputs (``split=base`` and
    ``split=test`` below ``out``, by default a new folder below the shared
    checkpoint folder) and returns the labelled rows read back from them.
    """
    ratings = load_table(spark, base, "movie_ratings")
    labelled = splits.holdout_per_key(ratings, "user_id", RATING_ORDER, start, stop,
                                      global_order=["rated_at", "user_id", "movie_id"], max_test=max_test)
    out = out or work_path(spark, f"holdout_{start}_{stop}")
    labelled.write.partitionBy("split").parquet(out)
    return spark.read.schema(labelled.schema).parquet(out).select("user_id", "movie_id", "rating", "rated_at", "split")


HOLDOUT_SPLIT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating)
                 BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS split
FROM movie_ratings
"""


def recommend_movies(spark: SparkSession, base: str, k: int = 10, report: bool = True) -> DataFrame:
    """For every user, the ``k`` titled movies of highest predicted rating that they have not rated.

    With ``report``, prints the error on each user's first ten ratings, held out
    from learning, beside that of predicting the mean.
    """
    tables = register_tables(spark, base, ["movie_ratings", "movie_titles"])
    ratings, titles = tables["movie_ratings"], tables["movie_titles"].select("movie_id", "title")
    if report:
        print_held_out_error(ratings)
    pairs = ratings.select("user_id", "movie_id").distinct()
    best = recommend.best_unrated(recommend.learn_tastes(ratings), pairs, titles.select("movie_id"), k)
    return best.join(titles, "movie_id").select("user_id", "rank", "movie_id", "title", "prediction")


def print_held_out_error(ratings: DataFrame) -> None:
    labelled = splits.holdout_per_key(ratings, "user_id", RATING_ORDER, 1, 10)
    labelled = checkpointed(labelled)
    error = recommend.held_out_error(labelled.filter("split = 'base'"), labelled.filter("split = 'test'")).first()
    if error["rmse"] is not None:
        print(f"held-out RMSE: {error['rmse']:.4f}, of the training mean: {error['baseline_rmse']:.4f}")


def kfold_split(spark: SparkSession, base: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Ratings in user, movie order cut into k contiguous folds.

    Writes below ``out`` (by default a new folder below the shared checkpoint
    folder) the labelled rows, and a training and a test set for every fold
    (``sets/for_fold=I/part=train`` and ``part=test``); ``fold_sets`` reads them.
    """
    ratings = load_table(spark, base, "movie_ratings")
    labelled = splits.kfold(ratings, KFOLD_ORDER, k)
    out = out or work_path(spark, f"kfold_{k}")
    labelled.write.partitionBy("fold").parquet(os.path.join(out, "rows"))
    rows = spark.read.schema(labelled.schema).parquet(os.path.join(out, "rows")).select("user_id", "movie_id", "rating", "rated_at", "fold")
    part = F.when(F.col("fold") == F.col("for_fold"), "test").otherwise("train")
    (rows.withColumn("for_fold", F.explode(F.sequence(F.lit(1), F.lit(k)))).withColumn("part", part)
         .write.partitionBy("for_fold", "part").parquet(os.path.join(out, "sets")))
    return rows


def fold_sets(spark: SparkSession, folder: str, fold: int) -> tuple[DataFrame, DataFrame]:
    """(training, test) sets of one fold from a folder written by ``kfold_split``."""
    schema = "user_id long, movie_id long, rating int, rated_at long, fold int, for_fold int, part string"
    sets = spark.read.schema(schema).parquet(os.path.join(folder, "sets"))
    own = sets.filter(F.col("for_fold") == fold).drop("for_fold")
    return own.filter("part = 'train'").drop("part"), own.filter("part = 'test'").drop("part")


KFOLD_SPLIT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       (floor((row_number() OVER (ORDER BY user_id, movie_id, rated_at, rating) - 1) * 5
              / count(*) OVER ()) + 1)::INTEGER AS fold
FROM movie_ratings
"""


def rating_sessions(spark: SparkSession, base: str, gap: int = 86400) -> DataFrame:
    """Each user's rating sessions: runs of ratings at most ``gap`` seconds (a day) apart."""
    return rt.rating_sessions(load_table(spark, base, "movie_ratings"), gap)


RATING_SESSIONS_SQL = """
WITH s AS (SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > 86400, true) AS starts
           FROM movie_ratings),
n AS (SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY rated_at))::INTEGER AS session FROM s)
SELECT user_id, session, min(rated_at) AS started_at, max(rated_at) AS ended_at,
       count(*)::BIGINT AS n_ratings, count(DISTINCT movie_id)::BIGINT AS n_movies
FROM n GROUP BY user_id, session
"""


def movie_hype_peaks(spark: SparkSession, base: str, span: int = 30 * 86400) -> DataFrame:
    """For each movie the ``span`` seconds (30 days) in which it was rated most often."""
    peaks = rt.busiest_period(load_table(spark, base, "movie_ratings"), span)
    titles = load_table(spark, base, "movie_titles").select("movie_id", "title")
    return peaks.join(titles, "movie_id", "left").select(
        "movie_id", "title", "peak_start", "n_peak", "peak_rating", "n_ratings")


MOVIE_HYPE_PEAKS_SQL = """
WITH p AS (SELECT movie_id, rated_at, count(*) OVER w AS n_peak, avg(rating) OVER w AS peak_rating,
                  count(*) OVER (PARTITION BY movie_id) AS n_ratings
           FROM movie_ratings
           WINDOW w AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN CURRENT ROW AND 2591999 FOLLOWING)),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY n_peak DESC, rated_at) = 1)
SELECT b.movie_id, t.title, b.rated_at AS peak_start, b.n_peak, b.peak_rating, b.n_ratings
FROM b LEFT JOIN movie_titles t ON t.movie_id = b.movie_id
"""
