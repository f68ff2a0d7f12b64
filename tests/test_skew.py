"""Results stay exact when one key holds a third of all rows (made-up data)."""

import collections
import random

from pyspark.sql import functions as F

from tidewater.operators import articles as art
from tidewater.operators import graph as gr
from tidewater.operators import ratings as rt
from tidewater.operators import splits


def test_hot_title_dedup(spark):
    rnd = random.Random(5)
    rows = [(i, "hot" if i % 3 == 0 else f"t{rnd.randint(0, 300)}") for i in range(3000)]
    df = spark.createDataFrame(rows, "article_id long, title string").repartition(8)
    got = {r["title"]: r["article_id"] for r in art.dedup_first(df).collect()}
    expected = {}
    for i, t in rows:
        expected.setdefault(t, i)
    assert got == expected
    summary = art.duplicate_summary(df).first()
    assert summary["n_remaining"] == len(expected)
    assert summary["n_surplus"] == len(rows) - len(expected)


def test_hot_movie_share(spark):
    rnd = random.Random(6)
    rows = [(rnd.randint(1, 50), 1 if i % 3 == 0 else rnd.randint(2, 40), rnd.randint(1, 5), i) for i in range(3000)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").repartition(8)
    titles = spark.createDataFrame([(m, f"m{m}") for m in range(1, 41)], "movie_id long, title string")
    got = [(r["movie_id"], r["five_star_count"], r["total_rating_count"])
           for r in rt.top_rated_share(ratings, titles, k=40).collect()]
    per = collections.defaultdict(lambda: [0, 0])
    for _, m, s, _ in rows:
        per[m][0] += s == 5
        per[m][1] += 1
    expected = sorted(((m, f, t) for m, (f, t) in per.items() if f > 0), key=lambda x: (-x[1] / x[2], x[0]))
    assert got == expected


def test_hot_user_holdout(spark):
    rows = [(1 if i % 3 == 0 else i % 50 + 2, i % 97, i % 5 + 1, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long").repartition(8)
    got = splits.holdout_per_key(df, "user_id", ["rated_at", "movie_id", "rating"], 1, 10)
    per_user = got.filter("split = 'test'").groupBy("user_id").count()
    assert all(r["count"] == 10 for r in per_user.collect())
    hot_test = sorted(r["rated_at"] for r in got.filter("split = 'test' and user_id = 1").collect())
    assert hot_test == sorted(r[3] for r in rows if r[0] == 1)[:10]


def test_hot_node_degrees(spark):
    lines = [(i, "7 1 2 3" if i % 3 == 0 else f"{i} {i + 1}") for i in range(1, 3001)]
    df = spark.createDataFrame(lines, "line_no long, value string").repartition(8)
    got = {r["node_id"]: r["degree"] for r in gr.node_degrees(df).collect()}
    assert got[7] == 3 * 1000 + (0 if 7 % 3 == 0 else 1)
    assert len(got) == 1 + sum(1 for i in range(1, 3001) if i % 3 != 0 and i != 7)
