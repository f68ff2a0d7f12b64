"""Shards by rendezvous hashing of a record's key.

Every shard draws a number for every key, and the largest draw, scaled by the
shard's weight, gets the record.  The key and the list of shards decide alone:
one more shard takes records from the others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.ordering import running_total


def shard_of(key: Column, weights: list[float]) -> Column:
    """Number of the shard that wins ``key``; a shard's share is in proportion to its weight."""
    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[draw(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def shard_records(df: DataFrame, weights: list[float], key: str = "doc_id", next_weight: float | None = None) -> DataFrame:
    """Add ``shard``, the gapless place ``slot`` within it, and ``grown_shard``.

    ``grown_shard`` is the shard after another one of ``next_weight`` joins.
    Null keys count as one key; rows that repeat a key share its shard.
    """
    grown = [*weights, weights[-1] if next_weight is None else next_weight]
    placed = df.withColumns({"shard": shard_of(F.col(key), weights), "grown_shard": shard_of(F.col(key), grown),
                             "_one": F.lit(1).cast("long")})
    return running_total(placed, "shard", key, "_one", "slot").drop("_one")


def sized(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size``, UTF-8 bytes of the text plus one, and ``text_crc32``; null texts are empty."""
    body = F.coalesce(text, F.lit(""))
    return docs.withColumns({"size": (F.octet_length(body) + 1).cast("long"), "text_crc32": F.crc32(body)})
