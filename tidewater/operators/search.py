"""A stored index of word positions, and searches for words and phrases in it.

The index has one row per word occurrence, sorted by word over all files, so a
search reads only the row groups that hold its words.  A frequent word spreads over
several files.  A second table holds every document's length and title.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import text

POSTINGS = "word string, doc long, position int"
DOCS = "doc long, title string, length long"


def write_index(docs: DataFrame, folder: str, key: str, title: str, body: str) -> None:
    """Write the index of ``body`` below ``folder``; keys are unique, null texts have no words."""
    words = docs.select(F.col(key).alias("doc"), F.posexplode(text.words(body)).alias("position", "word"))
    (words.select("word", "doc", "position").repartitionByRange("word", "doc", "position")
          .sortWithinPartitions("word", "doc", "position").write.parquet(os.path.join(folder, "postings")))
    (docs.select(F.col(key).alias("doc"), F.col(title).alias("title"), text.word_count(body).alias("length"))
         .write.parquet(os.path.join(folder, "docs")))


def parse_queries(queries: list[str]) -> list[tuple[str, int, int, str, int]]:
    """``(query, phrase, place, word, words in the phrase)`` for every word of every query.

    Phrases stand between spaces; one without words is left out.
    """
    out = []
    for query in dict.fromkeys(queries):
        phrases = [re.findall(r"\w+", part) for part in query.lower().split(" ")]
        for number, words in enumerate(filter(None, phrases)):
            out += [(query, number, place, word, len(words)) for place, word in enumerate(words)]
    return out


def postings(spark: SparkSession, folder: str, words: list[str]) -> DataFrame:
    """The index rows of some words."""
    stored = spark.read.schema(POSTINGS).parquet(os.path.join(folder, "postings"))
    return stored.filter(F.col("word").isin(words))


def search(spark: SparkSession, folder: str, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best documents per query that hold all of its phrases, as ``query``, ``rank``, ``doc``, ``title``, ``score``.

    The score (BM25) grows with the number of a phrase's occurrences, with its
    rarity among documents, and for short documents; ties go to the smaller key.
    """
    words = parse_queries(queries)
    # As long as the queries themselves.
    wanted = F.broadcast(spark.createDataFrame(words, "query string, phrase int, place int, word string, size int"))
    # Words that stand in their places agree on where the phrase starts.
    starts = (postings(spark, folder, sorted({w[3] for w in words})).join(wanted, "word")
              .groupBy("query", "phrase", "size", "doc", (F.col("position") - F.col("place")).alias("start"))
              .count().filter("count = size"))
    found = starts.groupBy("query", "phrase", "doc").agg(F.count("*").alias("n"))
    holding = found.groupBy("query", "phrase").agg(F.count("*").alias("d"))
    docs = spark.read.schema(DOCS).parquet(os.path.join(folder, "docs"))
    whole = docs.agg(F.count("*").alias("n_docs"), F.avg("length").alias("mean_length"))
    phrases = wanted.groupBy("query").agg(F.count_distinct("phrase").alias("phrases"))
    rarity = F.log(1 + (F.col("n_docs") - F.col("d") + 0.5) / (F.col("d") + 0.5))
    part = rarity * 2.2 * F.col("n") / (F.col("n") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length")))
    scored = (found.join(F.broadcast(holding), ["query", "phrase"]).join(docs, "doc").crossJoin(F.broadcast(whole))
              .groupBy("query", "doc").agg(F.count("*").alias("_held"), F.first("title").alias("title"),
                                           F.round(F.sum(part), 6).alias("score"))
              .join(F.broadcast(phrases), "query").filter("_held = phrases"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query", "rank", "doc", "title", "score")
