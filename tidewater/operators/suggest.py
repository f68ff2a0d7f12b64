"""Labels for articles without one, by the single most telling word of each article."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import text


def labels(column: str) -> Column:
    """The distinct labels of a list; an empty list for null."""
    return F.coalesce(F.array_distinct(F.array_compact(column)), F.array().cast("array<string>"))


def _words(articles: DataFrame, *keep: str) -> DataFrame:
    """One row per article and distinct word of its title and text."""
    return articles.select(*keep, F.explode(F.array_distinct(text.words(F.concat_ws(" ", "title", "text")))).alias("word"))


def _at_least(hits: Column, n: Column, z: float = 2.0) -> Column:
    """Lower end of the Wilson interval of the share ``hits / n``: chance finds in few articles score low."""
    p = hits / n
    return (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def telling_words(examples: DataFrame) -> DataFrame:
    """Per word the label that most articles with the word have, and how surely: ``(word, label, sureness)``.

    ``examples`` holds ``title``, ``text`` and ``labels``.  A word is counted
    once per article and label, and once more without label for the total.
    """
    marked = examples.withColumn("marks", F.array_append("labels", F.lit(None).cast("string")))
    counts = (_words(marked, "marks").select("word", F.explode("marks").alias("label"))
              .groupBy("word", "label").agg(F.count("*").alias("n")))
    per_word = counts.groupBy("word").agg(
        F.max(F.when(F.col("label").isNotNull(), F.struct("n", "label"))).alias("best"),
        F.max(F.when(F.col("label").isNull(), F.col("n"))).alias("n"))
    return per_word.select("word", F.col("best.label").alias("label"),
                           _at_least(F.col("best.n"), F.col("n")).alias("sureness"))


def usual_label(examples: DataFrame) -> DataFrame:
    """One row with the most frequent label, none without examples."""
    return (examples.select(F.explode("labels").alias("usual")).groupBy("usual").agg(F.count("*").alias("n"))
                    .orderBy(F.desc("n"), "usual").limit(1).select("usual"))


def suggest(articles: DataFrame, examples: DataFrame, key: str = "article_id") -> DataFrame:
    """``(key, label, usual)``: the label of each article's surest word, else the usual one.

    There are no rows without examples.
    """
    best = (_words(articles, key).join(telling_words(examples), "word")
            .groupBy(key).agg(F.max(F.struct("sureness", "label"))["label"].alias("found")))
    return (articles.select(key).join(best, key, "left").crossJoin(F.broadcast(usual_label(examples)))
                    .select(key, F.coalesce("found", "usual").alias("label"), "usual"))


def held_out_accuracy(examples: DataFrame, key: str = "article_id") -> DataFrame:
    """Share of right suggestions for a tenth of the examples, held out by title, and that of the usual label."""
    held = F.pmod(F.xxhash64("title"), F.lit(10)) == 0
    test = examples.filter(held)
    given = suggest(test, examples.filter(~held), key).join(test.select(key, "labels"), key)
    right = [F.avg(F.array_contains("labels", F.col(c)).cast("double")).alias(name)
             for c, name in (("label", "accuracy"), ("usual", "usual_accuracy"))]
    return given.agg(*right)
