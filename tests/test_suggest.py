"""Suggested categories on made-up articles whose categories each have a word of their own."""

import random

from tidewater.operators import suggest
from tidewater.plans import articles
from tidewater.sources.tables import SCHEMAS


def write(spark, scratch, rows):
    full = [(i, title, text, 0, labels, None, None, "x") for i, (title, text, labels) in enumerate(rows)]
    spark.createDataFrame(full, SCHEMAS["articles"]).write.parquet(f"{scratch}/articles.parquet")


def test_own_words_decide(spark, scratch):
    draw = random.Random(7)
    noise = [f"word{i}" for i in range(800)]
    topics = ["Sport", "Politika", "Věda", "Kultura"]

    def body(topic):
        return " ".join(draw.choices(noise, k=120) + [f"own{topics.index(topic)}"] + draw.choices(noise, k=20))

    rows = [(f"title {i}", body(topic), [topic, topic, None]) for i in range(60) for topic in topics]
    rows += [(f"usual {i}", "", ["Sport"]) for i in range(5)]
    rows += [("new", body("Věda"), []), ("new", body("Kultura"), None), ("", "", [None])]
    write(spark, scratch, rows)
    found = articles.suggest_categories(spark, scratch).orderBy("article_id").collect()
    assert [r["category"] for r in found] == ["Věda", "Kultura", "Sport"]
    stored = spark.read.parquet(f"{scratch}/articles.parquet").filter("text != ''")
    examples = stored.withColumn("labels", suggest.labels("categories")).filter("size(labels) > 0")
    score = suggest.held_out_accuracy(examples).first()
    assert score["accuracy"] >= 0.9 > 0.5 > score["usual_accuracy"]


def test_nothing_to_learn_from(spark, scratch):
    write(spark, scratch, [("a", "b", []), ("c", "d", None)])
    assert articles.suggest_categories(spark, scratch).count() == 0
