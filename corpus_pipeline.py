"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept and returns those it keeps;
the last returns tokens.  Stages are written below ``spark.checkpoint.dir`` and
read again, so a lost executor costs part of a stage at most.

Stages that decide on few documents find them again by hashes of their contents,
since ids may be missing or repeated.  What a decision names is stored first:
where it is small, Spark sends it to the documents instead of moving them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, credentials, mixing, quality, simhash
from tidewater.llm.common import documents, keyed, stored
from tidewater.llm.jobs import SCHEDULE, tokenizer_file


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and garbled documents, which depends on text and language alone."""
    # The whole document stays beside its counts, so that a verdict needs no join to find it.
    rows = docs.select(F.struct("*").alias("_document"), "text", "lang")
    return quality.quality(rows, keep=("_document",)).filter("kept").select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of repeated rows."""
    return simhash.drop_near_duplicates(docs, shingle=4, bits=4)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask, but for random-looking strings that many sources share."""
    rows = keyed(docs, "text")
    found = credentials.credentials(rows.select("_key", "_row.text", "_row.source", "_row.doc_id"),
                                    owner="source", repository="doc_id", keep=("_key",))
    # Equal texts hold the same strings.
    live = stored(found.filter(F.size("live") > 0).dropDuplicates(["_key"]).select("_key", "live"), "live")
    text = credentials.masked(F.col("_row.text"), F.coalesce("live", F.array().cast(live.schema["live"].dataType)))
    masked = rows.join(live, "_key", "left").select(F.col("_row").withField("text", text).alias("_row"))
    length = F.char_length("_row.text").cast(docs.schema["n_chars"].dataType)
    return masked.select(F.col("_row").withField("n_chars", length).alias("_row")).select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents as the sources' schedules ask."""
    sized = keyed(docs, "doc_id", "text").select(
        "_key", "_row", "_row.source", mixing.word_count("_row.text").alias("size"))
    return mixing.training_order(mixing.mix_whole(sized, SCHEDULE, key="_key")).select("_row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts."""
    ids = bpe.encode(docs.select("doc_id", "source", "text"), tokenizer_file("word_bpe_49k.json"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("credentials", mask_credentials),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
