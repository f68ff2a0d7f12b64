"""Recommendations against a ranking of all pairs, on made-up ratings."""

import math
import random
import tracemalloc

import pyarrow as pa

from tidewater.operators import recommend
from tidewater.plans import ratings as jobs

SCHEMA = "user_id long, movie_id long, rating int, rated_at long"


def made_up_ratings(users=60, movies=50, seed=3):
    """Two kinds of users like two kinds of movies; one user has rated everything, one movie is rated by all."""
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        seen = range(movies) if u == 0 else {0, *rng.sample(range(movies), rng.randint(3, 30))}
        rows += [(u + 10**12, m, (5 if m % 2 == u % 2 else 2) + rng.choice([-1, 0, 0]), rng.randint(0, 99)) for m in seen]
    return rows + rows[:7]


def test_best_of_all_pairs(spark):
    ratings = spark.createDataFrame(made_up_ratings(), SCHEMA)
    tastes = recommend.learn_tastes(ratings, rank=3, penalty=0.05)
    candidates = ratings.select("movie_id").distinct().filter("movie_id % 10 != 3")
    pairs = ratings.select("user_id", "movie_id").distinct()
    unrated = ratings.select("user_id").distinct().crossJoin(candidates).join(pairs, ["user_id", "movie_id"], "left_anti")
    by_user = {}
    for r in recommend.predict(tastes, unrated).collect():
        by_user.setdefault(r["user_id"], []).append((-r["prediction"], r["movie_id"]))
    for block in (4, 2048):
        found = {}
        for r in recommend.best_unrated(tastes, pairs, candidates, k=5, block=block).orderBy("user_id", "rank").collect():
            found.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"], r["prediction"]))
        assert found.keys() == by_user.keys() and 10**12 not in found
        for user, rows in found.items():
            best = sorted(by_user[user])[:5]
            assert [r[:2] for r in rows] == [(i + 1, m) for i, (_, m) in enumerate(best)]
            assert all(math.isclose(r[2], -p, abs_tol=1e-6) for r, (p, _) in zip(rows, best))


def test_learns_more_than_the_mean_and_offsets(spark):
    rows = made_up_ratings(users=150)
    random.Random(1).shuffle(rows)
    cut = len(rows) // 5
    train, test = (spark.createDataFrame(part, SCHEMA) for part in (rows[cut:], rows[:cut]))
    error = recommend.held_out_error(train, test).first()
    assert error["rmse"] < 0.6 * error["baseline_rmse"]


def test_job_prints_the_error_and_beats_it(spark, sf001, capsys):
    rows = jobs.recommend_movies(spark, sf001).collect()
    printed = capsys.readouterr().out.split()
    assert float(printed[2].strip(",")) < float(printed[-1])
    keys = {(r["user_id"], r["rank"]) for r in rows}
    assert len(keys) == len(rows) and len({(r["user_id"], r["movie_id"]) for r in rows}) == len(rows)
    assert {r["rank"] for r in rows} == set(range(1, 11))


def test_no_ratings(spark):
    none = spark.createDataFrame([], SCHEMA)
    tastes = recommend.learn_tastes(none)
    assert recommend.best_unrated(tastes, none.select("user_id", "movie_id"), none.select("movie_id")).count() == 0


def test_memory_does_not_grow_with_the_batch():
    users, movies = 4000, 2048
    block = [{"movie_id": m, "offset": m / movies, "factors": [0.5, -0.5]} for m in range(movies)]
    batch = pa.record_batch({
        "user_id": pa.array(range(users)), "offset": pa.array([0.0] * users), "norm": pa.array([1.0] * users),
        "factors": pa.array([[1.0, 1.0]] * users), "seen": pa.array([[movies - 1]] * users, pa.list_(pa.int32())),
        "movies": pa.array([[]] * users, pa.list_(pa.int64())), "scores": pa.array([[]] * users, pa.list_(pa.float64()))})
    search = recommend._search_block(block, 2)
    tracemalloc.start()
    try:
        found = [row for part in search(iter([batch])) for row in part.column("movies").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [[movies - 2, movies - 3]] * users
    assert peak < 30e6  # all scores at once take 65 MB
