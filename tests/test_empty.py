"""Operators on empty inputs return empty or zero results instead of failing."""

from pyspark.sql import functions as F

from tidewater.operators import articles as art
from tidewater.operators import corpus, splits
from tidewater.operators.histogram import equal_width_histogram
from tidewater.operators.sketches import approx_quantiles, frequent_items

ARTICLES = ("article_id long, title string, text string, img_count int, categories array<string>, "
            "date string, comments_num int, link string")
RATINGS = "user_id long, movie_id long, rating int, rated_at long"


def test_empty_articles(spark):
    df = art.normalize_articles(spark.createDataFrame([], ARTICLES))
    assert art.article_summary(df).count() == 1
    assert art.month_extremes(df).count() == 0
    assert art.count_where(df, F.col("comments_num") > 100).first()["n"] == 0
    assert art.distinct_categories(df).first()["n_categories"] == 0
    assert corpus.total_words(df, "text").first()["total_words"] == 0
    assert art.length_extremes(df).count() == 0
    assert art.cumulative_by_month(df).count() == 0
    assert equal_width_histogram(art.document_stats(df), "n_words").count() == 0
    assert approx_quantiles(art.document_stats(df), "n_words", [0.5]).count() == 1


def test_empty_splits(spark):
    df = spark.createDataFrame([], RATINGS)
    assert splits.holdout_per_key(df, "user_id", ["rated_at", "movie_id", "rating"], 1, 10).count() == 0
    assert splits.kfold(df, ["user_id", "movie_id", "rated_at", "rating"], 5).count() == 0


def test_empty_sketch(spark):
    df = spark.createDataFrame([], "item string")
    assert frequent_items(df, "item", 0.01).count() == 0
