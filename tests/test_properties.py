"""Laws the article operators keep on the stored tables."""

from pyspark.sql import functions as F

from tidewater.operators import articles as art
from tidewater.operators.histogram import equal_width_histogram
from tidewater.plans import articles
from tidewater.sources import load_table


def test_dedup_is_idempotent(spark, odd):
    once = art.dedup_first(load_table(spark, odd, "articles"))
    twice = art.dedup_first(once)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    summary = art.duplicate_summary(once).first()
    assert summary["n_surplus"] == 0


def test_duplicate_counts_add_up(spark, odd):
    rows = load_table(spark, odd, "articles")
    summary = art.duplicate_summary(rows).first()
    assert summary["n_surplus"] + summary["n_remaining"] == rows.count()


def test_histogram_counts_sum_to_rows(spark, sf001):
    for job, kept in ((articles.word_count_histogram, "n_words"), (articles.word_length_histogram, None)):
        got = job(spark, sf001)
        total = got.agg(F.sum("n")).first()[0]
        stats = art.document_stats(art.dedup_first(load_table(spark, sf001, "articles")))
        expected = stats.count() if kept else stats.filter(F.col("mean_word_length").isNotNull()).count()
        assert total == expected
        bins = [r["bin"] for r in got.collect()]
        assert sorted(bins) == list(range(1, len(bins) + 1))


def test_histogram_edge_values(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "v double")
    rows = equal_width_histogram(df, "v", bins=3).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [0, 3, 0] and rows[0]["bin_lo"] == 0.5 and rows[-1]["bin_hi"] == 1.5
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (None,)], "v double")
    rows = equal_width_histogram(df, "v", bins=2).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 2]


def test_histogram_value_on_a_rounded_edge(spark):
    df = spark.createDataFrame([(float(i),) for i in (0, 9, 18)], "v double")
    rows = equal_width_histogram(df, "v", bins=14).filter("n > 0").orderBy("bin").collect()
    assert [r["bin"] for r in rows] == [1, 8, 14]
    assert all(r["bin_lo"] <= v for r, v in zip(rows, (0, 9, 18)))


def test_cumulative_ends_at_dated_rows(spark, odd):
    got = articles.articles_by_month_cumulative(spark, odd).orderBy("month").collect()
    dated = art.normalize_articles(art.dedup_first(load_table(spark, odd, "articles"))) \
        .filter(F.col("published").isNotNull()).count()
    assert got[-1]["cumulative"] == dated


def test_results_do_not_depend_on_partitioning(spark, odd):
    from tidewater.operators import corpus
    from tidewater.operators import graph as gr
    from tidewater.operators import splits
    lines = load_table(spark, odd, "text_lines")
    ratings = load_table(spark, odd, "movie_ratings")
    adjacency = load_table(spark, odd, "appearance_lines")
    jobs = [
        (lambda d: corpus.top_words(d, "value", 20), lines),
        (lambda d: corpus.initial_counts(d, "value"), lines),
        (lambda d: splits.kfold(d, ["user_id", "movie_id", "rated_at", "rating"], 5), ratings),
        (lambda d: gr.node_degrees(d), adjacency),
    ]
    for job, df in jobs:
        base = sorted(tuple(r) for r in job(df).collect())
        assert sorted(tuple(r) for r in job(df.repartition(7)).collect()) == base
