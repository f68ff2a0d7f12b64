"""Physical plans have the shape that keeps the jobs cheap at scale."""

from tidewater.operators import articles as art
from tidewater.operators import splits
from tidewater.plans import articles, corpus, graph, ratings
from tidewater.sources import load_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_row_per_title_is_limited_before_the_shuffle(spark, sf001):
    text = plan(art.dedup_first(load_table(spark, sf001, "articles")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dedup_jobs_read_only_needed_columns(spark, sf001):
    text = plan(articles.articles_per_year(spark, sf001))
    assert "ReadSchema: struct<article_id:bigint,title:string,date:string>" in text


def test_text_is_counted_before_the_dedup_shuffle(spark, sf001):
    text = plan(articles.total_words(spark, sf001))
    # Children print below their parents: the word count sits under the exchange.
    assert text.index("regexp_extract_all") > text.index("Exchange hashpartitioning(title")


def test_aggregates_combine_on_the_map_side(spark, sf001):
    for df in (ratings.top_rated_share(spark, sf001), corpus.top_words(spark, sf001),
               graph.node_degrees(spark, sf001)):
        text = plan(df)
        assert "partial_" in text


def test_no_python_outside_html_and_sketch(spark, sf001):
    for df in (articles.article_report(spark, sf001), articles.term_trend(spark, sf001),
               corpus.top_long_words(spark, sf001), graph.film_cast(spark, sf001),
               ratings.top_rated_share(spark, sf001)):
        text = plan(df)
        assert "EvalPython" not in text and "MapInPandas" not in text


def test_holdout_numbering_is_limited_per_user_before_the_shuffle(spark, sf001):
    df = splits.holdout_per_key(load_table(spark, sf001, "movie_ratings"), "user_id",
                                ["rated_at", "movie_id", "rating"], 1, 10)
    text = plan(df)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(graph.actor_films(spark, sf001))
    assert "EqualTo(type,ACTED_IN)" in text and "EqualTo(name,Oskar Venhold)" in text
