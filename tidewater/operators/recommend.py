"""Predicted ratings from users' tastes, and the best unrated movies of every user.

A prediction is the mean rating, plus how far a movie's and a user's ratings lie
from it, plus the product of two short vectors learned from what is left by
alternating least squares.  Few ratings move a prediction little.

The best movies are found without forming all pairs.  Movies are taken in blocks,
most promising first; a user leaves the search as soon as no later movie can reach
their list, which the largest offset and the longest vector still to come tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ml import rmse_against_mean
from tidewater.operators.splits import positions
from tidewater.session import checkpointed

RANK = 8
#: Ratings that a movie or a user needs for half of their offset to count.
SHRINK = 10
BLOCK = 2048
#: Users scored at a time against a block of movies.
USERS = 256


class Tastes(NamedTuple):
    """Mean rating; ``offset`` and ``factors`` of every rated movie and every user."""

    mean: float
    movies: DataFrame
    users: DataFrame


def _offsets(rows: DataFrame, key: str, value: Column) -> DataFrame:
    return rows.groupBy(key).agg((F.sum(value) / (F.count("*") + SHRINK)).alias("offset"))


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """Number ids from 0; the least-squares solver takes 32-bit integers only."""
    return positions(ids, ids.columns).select(*ids.columns, F.col("_pos").cast("int").alias(name))


def learn_tastes(ratings: DataFrame, rank: int = RANK, rounds: int = 8, penalty: float = 0.3, seed: int = 0) -> Tastes:
    """Learn from ``user_id``, ``movie_id`` and ``rating``; several ratings of one movie count as their mean."""
    pairs = checkpointed(ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating")))
    mean = pairs.agg(F.avg("rating")).first()[0]
    if mean is None:
        none = "offset double, factors array<float>"
        spark = ratings.sparkSession
        return Tastes(0.0, spark.createDataFrame([], "movie_id long, " + none),
                      spark.createDataFrame([], "user_id long, " + none))
    movies = _offsets(pairs, "movie_id", F.col("rating") - mean)
    left = pairs.join(movies, "movie_id").withColumn("left", F.col("rating") - mean - F.col("offset")).drop("offset")
    users = _offsets(left, "user_id", F.col("left"))
    movies = checkpointed(movies.join(_numbered(movies.select("movie_id"), "m"), "movie_id"))
    users = checkpointed(users.join(_numbered(users.select("user_id"), "u"), "user_id"))
    rest = (left.join(users, "user_id").join(movies.select("movie_id", "m"), "movie_id")
                .select("u", "m", (F.col("left") - F.col("offset")).cast("float").alias("left")))
    model = ALS(rank=rank, maxIter=rounds, regParam=penalty, seed=seed, userCol="u", itemCol="m",
                ratingCol="left").fit(rest)

    def with_factors(rows: DataFrame, factors: DataFrame, number: str) -> DataFrame:
        return checkpointed(rows.join(factors.select(F.col("id").alias(number), F.col("features").alias("factors")),
                                      number, "left").drop(number))

    return Tastes(mean, with_factors(movies, model.itemFactors, "m"), with_factors(users, model.userFactors, "u"))


def predict(tastes: Tastes, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` to rows with ``user_id`` and ``movie_id``; unknown users and movies have no offset."""
    movies = tastes.movies.select("movie_id", F.col("offset").alias("_m"), F.col("factors").alias("_mf"))
    users = tastes.users.select("user_id", F.col("offset").alias("_u"), F.col("factors").alias("_uf"))
    product = F.aggregate(F.zip_with("_mf", "_uf", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    zero = F.lit(0.0)
    return pairs.join(movies, "movie_id", "left").join(users, "user_id", "left").select(
        *pairs.columns, (F.lit(tastes.mean) + F.coalesce("_m", zero) + F.coalesce("_u", zero)
                         + F.coalesce(product, zero)).alias("prediction"))


def held_out_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """Root mean squared error on ``test`` and that of the training mean, in one row."""
    predicted = predict(learn_tastes(train), test).withColumnRenamed("rating", "label")
    return rmse_against_mean(train.withColumnRenamed("rating", "label"), predicted)


def _search_block(block: list, k: int):
    """Merge the movies of one block into the lists of users."""
    ids = np.array([r["movie_id"] for r in block], np.int64)
    offsets = np.array([r["offset"] for r in block])
    factors = np.array([r["factors"] for r in block], np.float64)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few users at a time, so that memory depends neither on Arrow's batches nor on the number of users.
        for batch in (b.slice(at, USERS) for b in batches for at in range(0, b.num_rows, USERS)):
            own = np.array(batch.column("factors").to_pylist(), np.float64).reshape(batch.num_rows, -1)
            scores = offsets + own @ factors.T
            names, values = [], []
            rows = zip(scores, *[batch.column(c).to_pylist() for c in ("seen", "movies", "scores")])
            for score, seen, before, their in rows:
                free = np.ones(len(ids), bool)
                free[seen or []] = False
                name = np.concatenate((np.array(before, np.int64), ids[free]))
                value = np.concatenate((np.array(their, np.float64), score[free]))
                order = np.lexsort((name, -value))[:k]
                names.append(name[order])
                values.append(value[order])
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_id"), batch.column("offset"), batch.column("factors"), batch.column("norm"),
                 pa.array(names, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.float64()))],
                ["user_id", "offset", "factors", "norm", "movies", "scores"])

    return merged


def best_unrated(tastes: Tastes, rated: DataFrame, candidates: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For every user, the ``k`` candidates of highest prediction that ``rated`` does not pair with them.

    Returns ``user_id``, ``rank`` from 1, ``movie_id`` and ``prediction``; ties go
    to the smaller id.  The driver and each task hold one block of movies at a time.
    """
    def norm(factors: str) -> Column:
        return F.sqrt(F.aggregate(factors, F.lit(0.0), lambda a, b: a + b.cast("double") * b))

    movies = tastes.movies.join(candidates.distinct(), "movie_id").withColumn("norm", norm("factors"))
    promise = movies.select((-F.col("offset") - F.col("norm")).alias("_order"), "movie_id")
    places = positions(promise, ["_order", "movie_id"]).select(
        "movie_id", F.floor(F.col("_pos") / block).alias("block"), (F.col("_pos") % block).cast("int").alias("place"))
    movies = checkpointed(movies.join(places, "movie_id"))
    limits = movies.groupBy("block").agg(F.max("offset"), F.max("norm")).orderBy("block").collect()
    # Largest offset and norm in the blocks after each.
    after = [(max((r[1] for r in limits[i + 1:]), default=None), max((r[2] for r in limits[i + 1:]), default=None))
             for i in range(len(limits))]
    seen = checkpointed(rated.join(movies.select("movie_id", "block", "place"), "movie_id")
                             .groupBy("block", "user_id").agg(F.collect_set("place").alias("seen")))
    searching = tastes.users.select("user_id", "offset", "factors", norm("factors").alias("norm"),
                                    F.array().cast("array<long>").alias("movies"),
                                    F.array().cast("array<double>").alias("scores"))
    finished = []
    for number, (offset, longest) in enumerate(after):
        rows = movies.filter(F.col("block") == number).orderBy("place").select("movie_id", "offset", "factors").collect()
        with_seen = searching.join(seen.filter(F.col("block") == number).select("user_id", "seen"), "user_id", "left")
        found = checkpointed(with_seen.mapInArrow(_search_block(rows, k), searching.schema))
        if offset is None:
            finished.append(found)
            break
        settled = F.coalesce(F.get("scores", F.lit(k - 1)) > offset + longest * F.col("norm"), F.lit(False))
        finished.append(found.filter(settled))
        searching = found.filter(~settled)
        if searching.isEmpty():
            break
    if not finished:
        return searching.select("user_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("movie_id"),
                                F.lit(0.0).alias("prediction")).limit(0)
    listed = reduce(DataFrame.union, finished).select(
        "user_id", "offset", F.posexplode(F.arrays_zip("movies", "scores")).alias("place", "best"))
    return listed.select("user_id", (F.col("place") + 1).alias("rank"), F.col("best.movies").alias("movie_id"),
                         (F.lit(tastes.mean) + F.col("offset") + F.col("best.scores")).alias("prediction"))
