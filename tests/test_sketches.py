"""Approximate jobs against exact brute-force answers."""

import collections
import math
import random

from pyspark.sql import functions as F

from tidewater.functions import words
from tidewater.operators import articles as art
from tidewater.operators.ratings import _dealt, approx_distinct_per_key
from tidewater.operators.sketches import frequent_items
from tidewater.plans import articles, corpus, ratings


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["q"]: r["n_words"] for r in articles.approx_article_length_quantiles(spark, sf001).collect()}
    exact = sorted(r["n_words"] for r in art.document_stats(
        spark.read.parquet(f"{sf001}/articles.parquet")).collect())
    n = len(exact)
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(exact) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
    assert got[0.5] <= got[0.9] <= got[0.99]


def test_distinct_raters_within_bounds(spark, sf001):
    est = {r["movie_id"]: r["n_users"] for r in ratings.approx_distinct_raters_per_movie(spark, sf001).collect()}
    exact = {r["movie_id"]: r["n"] for r in spark.read.parquet(f"{sf001}/movie_ratings.parquet")
             .groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15
    assert all(est[m] == 1 for m in exact if exact[m] == 1)


def test_distinct_words_per_hour_within_bounds(spark, sf001):
    est = {r["hour"]: r["n_distinct"] for r in corpus.approx_distinct_words_per_hour(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = {r["hour"]: r["n"] for r in lines.select(F.date_trunc("hour", "arrived_at").alias("hour"),
                                                       F.explode(words("value")).alias("w"))
             .groupBy("hour").agg(F.count_distinct("w").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[h] - exact[h]) / exact[h] for h in exact]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs) and max(errs) <= 0.15


def test_approx_top_words_guarantees(spark, sf001):
    got = {r["word"]: r["n"] for r in corpus.approx_top_words(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = collections.Counter({r["w"]: r["n"] for r in lines.select(F.explode(words("value")).alias("w"))
                                 .groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()})
    total = sum(exact.values())
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
    for w, n in got.items():
        assert exact[w] >= 0.0009 * total
        assert abs(n - exact[w]) <= 0.0001 * total


def test_frequent_items_skewed_many_partitions(spark):
    rnd = random.Random(1)
    items = ["hot"] * 3000 + [f"w{rnd.randint(0, 5000)}" for _ in range(7000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    got = {r["item"]: r["n"] for r in frequent_items(df, "item", 0.01, out="item").collect()}
    exact = collections.Counter(items)
    assert "hot" in got and abs(got["hot"] - 3000) <= math.ceil(0.001 * len(items))
    assert all(exact[w] >= 0.009 * len(items) for w in got)


def test_tasks_hold_sketches_of_few_keys(spark):
    df = spark.range(4000).selectExpr("id % 200 AS key", "id % 2000 AS value")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        held = (_dealt(df, "key", "value").groupBy(F.spark_partition_id()).agg(F.count_distinct("key").alias("n"))
                .agg(F.max("n")).first()[0])
        got = {r["key"]: r["n_distinct"] for r in approx_distinct_per_key(df, "key", "value").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert held < 100
    assert got == dict.fromkeys(range(200), 10)
