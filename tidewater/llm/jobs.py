"""Corpus jobs on stored tables: each takes a session and the folder that holds the tables.

Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (bpe, credentials, dialogue, mixing, personal_data, pieces, prefix_tree, quality, repeats,
                           sharding, simhash, unigram, vantage)
from tidewater.llm.common import documents, stored
from tidewater.llm.digests import joined_sha256
from tidewater.sources.tables import table_path

#: Source weights at the start and the end of training; they average 3, 1 and 2.
SCHEDULE = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
SHARDS = 8


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and positions."""
    return personal_data.report(personal_data.personal_data(documents(spark, base_dir)))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(documents(spark, base_dir), shingle=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def find_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, positions, and whether others hold them too."""
    return credentials.report(credentials.credentials(documents(spark, base_dir), owner="source", repository="doc_id"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    return quality.quality(documents(spark, base_dir))


def assign_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard once there is one more."""
    sized = sharding.sized(documents(spark, base_dir).select("doc_id", "text")).drop("text")
    placed = sharding.shard_records(sized, [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def strip_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, and what is left without passages of earlier ones."""
    left = repeats.remove_repeats(documents(spark, base_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """BPE tokens of every document and the text they decode to, as digests."""
    path = tokenizer_file("word_bpe_49k.json")
    ids = bpe.encode(documents(spark, base_dir).select("doc_id", "text"), path)
    return bpe.decode(ids, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return unigram.token_counts(documents(spark, base_dir), tokenizer_file("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings"))
    return vantage.nearest(vectors, vectors.filter("vec_id % 50 = 0"), count=5)


def plan_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document the training mix takes, in training order."""
    docs = documents(spark, base_dir).select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(docs, SCHEDULE)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return (mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                         F.get("copies", F.lit(0))["position"].alias("position"))
                 # Documents left out have no position; their ids spread them over the sort's tasks.
                 .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece tokens of every document and the text they decode to, as digests."""
    path = tokenizer_file("piece_bpe_32k.model")
    ids = pieces.encode(documents(spark, base_dir).select("doc_id", "text"), path)
    return pieces.decode(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repair_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text, as a digest, of every conversation in ``ids``.

    Conversations without turns have no edits and an empty text.
    """
    rows = dialogue.number_turns(turns)
    edits = stored(dialogue.plan_edits(rows), "edits")
    lines = dialogue.repaired(rows, edits).select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
    found = (dialogue.report(rows, edits)
             .join(joined_sha256(lines, "conv_id", "step", "line", "\n", "repaired_sha256"), "conv_id", "left"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("gaps", *dialogue.FAULTS, "illegal", "cost")]
    return ids.select("conv_id").join(found, "conv_id", "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def tree_of_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``ids``, what sharing it saves, and who ends there, as a digest."""
    beginnings = stored(prefix_tree.prefixes(turns, ids), "beginnings")
    nodes = prefix_tree.nodes_of(beginnings)
    members = prefix_tree.ends(beginnings, nodes).withColumn("name", F.col("member").cast("string"))
    digests = joined_sha256(members, "node", "member", "name", ",", "ends_sha256")
    return prefix_tree.prefix_tree(nodes).join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
