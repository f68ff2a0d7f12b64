"""Connected components of a graph given as edges, by alternating stars.

Every round links each node to the smallest node it knows of, first the larger
neighbours of a node and then the smaller ones, until each component is a star
around its smallest node.  A round costs a few shuffles of the edges, and long
chains shrink to about half per round.  Rounds are written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    large = (both.join(_least_neighbour(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    joined = large.join(_least_neighbour(large), "u")
    return (joined.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                  .select("e.*").filter("u > v").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Map every node ``u`` that is not the smallest of its component to that smallest node ``v``.

    ``edges`` has two columns of one orderable type.  Self-links, repeats and
    nulls are allowed and link nothing; without edges the result is empty.
    """
    a, b = edges.columns
    current = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                          .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                          .distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first()
        if state[0] == 0 or state == before:
            return current
        before, current = state, stored(_round(current), "components")
