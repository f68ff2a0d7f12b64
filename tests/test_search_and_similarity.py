"""Phrase search from a stored index, and similar word sets against all pairs.  All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import search, similarity


@pytest.mark.parametrize("least", [0.3, 0.6, 0.75, 1.0])
def test_all_similar_sets(spark, least):
    rng = random.Random(9)
    # One word is in every second set, most are rare, and some sets repeat.
    words = ["the", *(f"w{i}" for i in range(12))]
    rows = [(i, rng.sample(words[:rng.choice([4, 13])], rng.randint(0, 4)) + ["the"] * rng.randint(0, 2)) for i in range(150)]
    rows += [(500, None), (501, [])]
    found = similarity.similar_rows(spark.createDataFrame(rows, "id long, w array<string>"), "id", F.col("w"), least)
    exact = {}
    for i, a in rows:
        for j, b in rows:
            if i < j and a and b and len({*a} & {*b}) / len({*a} | {*b}) >= least:
                exact[i, j] = len({*a} & {*b}) / len({*a} | {*b})
    got = found.collect()
    assert len(got) == len(exact) and {(r["id"], r["other"]): r["similarity"] for r in got} == exact


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    texts = ["The covid-19 wave", "covid 19, Covid-19!", "19 covid", None, "", "wave of the wave", "a a a", "a b a"]
    docs = spark.createDataFrame([(i, f"t{i}", t) for i, t in enumerate(texts)], "id long, title string, body string")
    search.write_index(docs, folder, "id", "title", "body")
    return folder


def hits(spark, index, *queries, k=10):
    rows = search.search(spark, index, list(queries), k).orderBy("query", "rank").collect()
    return [(r["query"], r["doc"]) for r in rows]


def test_words_and_phrases(spark, index):
    assert hits(spark, index, "COVID-19") == [("COVID-19", 1), ("COVID-19", 0)]
    assert {d for _, d in hits(spark, index, "covid 19")} == {0, 1, 2}
    assert hits(spark, index, "wave covid-19 -") == [("wave covid-19 -", 0)]
    assert hits(spark, index, "a-a") == [("a-a", 6)]
    assert hits(spark, index, "wave", "wave", k=1) == [("wave", 5)]
    assert hits(spark, index, "none", "", "- !") == []


def test_a_search_reads_only_its_words(spark, index):
    plan = search.postings(spark, index, ["wave"])._jdf.queryExecution().toString()
    assert "PushedFilters" in plan and "wave" in plan.split("PushedFilters")[1]
