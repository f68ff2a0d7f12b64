"""Pairs of rows whose word sets are nearly equal, found without comparing all pairs.

Two sets of similarity ``t`` or more (shared words by all words) share a word
among the first few of each when words are ordered from rare to frequent: a set
of ``n`` words needs only its first ``n - ceil(t n) + 1``.  Those words are the join
keys, so very frequent words seldom are.  A key also carries the size of the
partner, which splits frequent keys and keeps sets of too different size apart.
Rows with one set are joined once and told apart at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed

#: Guards sizes computed from a fraction such as 0.6 against rounding.
EPS = 1e-9


def _prefix(size: Column, least: float) -> Column:
    return (size - F.ceil(size * least - EPS) + 1).cast("int")


def similar_sets(sets: DataFrame, words: str, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of rows of ``sets`` (``number``, ``words``) and their ``similarity``, at least ``least``.

    ``words`` are distinct strings; numbers are unique; empty sets have no partner.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity must lie between 0 and 1")
    uses = sets.select(F.explode(words).alias("word")).groupBy("word").count()
    ordered = checkpointed(
        sets.select("number", F.explode(words).alias("word")).join(uses, "word").groupBy("number")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("count", "word"))), lambda x: x["word"]).alias("words"))
            .withColumn("size", F.size("words")))
    keys = ordered.select("number", "size", F.explode(F.slice("words", F.lit(1), _prefix(F.col("size"), least))).alias("key"))
    # The smaller set of a pair looks for the larger ones, one size at a time.
    sought = keys.withColumn("other_size", F.explode(F.sequence(
        "size", F.floor(F.col("size") / least + EPS).cast("int"))))
    pairs = (sought.select(F.col("number").alias("x"), "key", F.col("size").alias("own_size"), "other_size")
             .join(keys.select(F.col("number").alias("y"), "key", F.col("size").alias("other_size")), ["key", "other_size"])
             .filter((F.col("own_size") < F.col("other_size")) | (F.col("x") < F.col("y")))
             .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    own, other = (ordered.select(F.col("number").alias(n), F.col("words").alias(w)) for n, w in (("a", "_a"), ("b", "_b")))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(own, "a").join(other, "b")
                 .select("a", "b", (shared / (F.size("_a") + F.size("_b") - shared)).alias("similarity"))
                 .filter(F.col("similarity") >= least))


def similar_rows(rows: DataFrame, key: str, words: Column, least: float) -> DataFrame:
    """Pairs of different rows as ``key`` < ``other`` with their ``similarity``.

    Keys are unique; null and empty word lists have no partner.
    """
    listed = checkpointed(rows.select(key, F.array_sort(F.array_distinct(words)).alias("words")).filter("size(words) > 0"))
    sets = listed.groupBy("words").agg(F.min(key).alias("number"))
    members = checkpointed(listed.join(sets, "words").select(key, "number"))
    links = similar_sets(sets, "words", least)
    one, two = (members.select(F.col("number").alias(n), F.col(key).alias(k)) for n, k in (("a", "_x"), ("b", "_y")))
    across = links.join(one, "a").join(two, "b").select("_x", "_y", "similarity")
    within = (members.select("number", F.col(key).alias("_x")).join(members.select("number", F.col(key).alias("_y")), "number")
                     .filter("_x < _y").select("_x", "_y", F.lit(1.0).alias("similarity")))
    return across.union(within).select(F.least("_x", "_y").alias(key), F.greatest("_x", "_y").alias("other"), "similarity")
