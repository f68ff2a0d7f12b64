"""Splits: holdout and k-fold against brute force on small made-up logs, with
repeated rows and a hot user; the seeded random split repeats exactly."""

import collections
import random

from pyspark.sql import functions as F

from tidewater.operators import splits
from tidewater.plans import ml

SCHEMA = "user_id long, movie_id long, rating int, rated_at long"


def ratings_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(400):
        rows.append((rnd.choice([1, 1, 1, 2, 3, 4]), rnd.randint(1, 30), rnd.randint(1, 5), rnd.randint(0, 50)))
    rows += [(1, 5, 5, 10)] * 6          # a group of exact copies
    rows += [(9, 1, 3, 1), (9, 2, 3, 2)]  # a user with fewer rows than 'start'
    return rows


def brute_holdout(rows, start, stop):
    by_user = collections.defaultdict(list)
    for r in rows:
        by_user[r[0]].append(r)
    out = collections.Counter()
    for user_rows in by_user.values():
        user_rows.sort(key=lambda r: (r[3], r[1], r[2]))
        for i, r in enumerate(user_rows, start=1):
            out[(*r, "test" if start <= i <= stop else "base")] += 1
    return out


def test_holdout_matches_brute_force(spark):
    rows = ratings_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for start, stop in [(1, 10), (11, 20), (3, 4)]:
        got = splits.holdout_per_key(df, "user_id", ["rated_at", "movie_id", "rating"], start, stop)
        assert collections.Counter(tuple(r) for r in got.collect()) == brute_holdout(rows, start, stop)


def test_holdout_cap(spark):
    rows = ratings_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = splits.holdout_per_key(df, "user_id", ["rated_at", "movie_id", "rating"], 1, 10,
                                 global_order=["rated_at", "user_id", "movie_id"], max_test=7)
    assert got.filter("split = 'test'").count() == 7
    assert got.count() == len(rows)


def brute_kfold(rows, k):
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[3], r[2]))
    n = len(ordered)
    return collections.Counter((*r, (i * k) // n + 1) for i, r in enumerate(ordered))


def test_kfold_matches_brute_force(spark):
    rows = ratings_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for k in (5, 3, 7):
        got = splits.kfold(df, ["user_id", "movie_id", "rated_at", "rating"], k)
        assert collections.Counter(tuple(r) for r in got.collect()) == brute_kfold(rows, k)


def test_kfold_sizes_differ_by_at_most_one(spark):
    df = spark.createDataFrame(ratings_rows(3), SCHEMA)
    sizes = [r["count"] for r in splits.kfold(df, ["user_id", "movie_id", "rated_at", "rating"], 5)
             .groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_expand_counts_large_group(spark):
    df = spark.createDataFrame([("a", 10001), ("b", 1), ("c", 0)], "k string, n long")
    got = splits.expand_counts(df, "n", chunk=1000).groupBy("k").count()
    assert {r["k"]: r["count"] for r in got.collect()} == {"a": 10001, "b": 1}


def test_random_split_repeats_whatever_the_partitioning(spark, sf001):
    a = ml.random_split(spark, sf001)
    b = splits.random_split(a.drop("split").repartition(7), "sale_no", (0.9, 0.1), 0)
    left = {r["sale_no"]: r["split"] for r in a.collect()}
    right = {r["sale_no"]: r["split"] for r in b.collect()}
    assert left == right
    n = len(left)
    share = sum(1 for v in left.values() if v == "test") / n
    assert abs(share - 0.1) <= 3 / n ** 0.5


def test_holdout_job_writes_both_sets(spark, sf001):
    from tidewater.plans import ratings
    got = ratings.holdout_split(spark, sf001, 11, 20)
    total = spark.read.parquet(f"{sf001}/movie_ratings.parquet").count()
    assert got.count() == total
    assert set(r["split"] for r in got.select("split").distinct().collect()) == {"base", "test"}
    assert got.filter(F.col("split") == "test").count() > 0


def test_kfold_job_sets_per_fold(spark, sf001, scratch):
    from tidewater.plans import ratings
    out = scratch + "/folds"
    labelled = ratings.kfold_split(spark, sf001, 5, out=out)
    total = labelled.count()
    for i in range(1, 6):
        train, test = ratings.fold_sets(spark, out, i)
        assert train.count() + test.count() == total
        assert test.filter(F.col("fold") != i).count() == 0
