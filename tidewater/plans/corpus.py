"""Jobs over the ``text_lines`` corpus ``(line_id, arrived_at, value)``: word and token
frequencies, initial letters, frequent words and distinct words per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators import corpus
from tidewater.operators.lateness import lateness_by_hour
from tidewater.operators.ratings import approx_distinct_per_key
from tidewater.operators.sketches import frequent_items
from tidewater.plans import sqltext as q
from tidewater.session import use_utc, work_path
from tidewater.sources import load_table, write_counts


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base, "text_lines")


def top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The 20 most frequent words over all lines (ties by word)."""
    return corpus.top_words(_lines(spark, base), "value", k)


TOP_WORDS_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({q.words('value')}) AS word FROM text_lines)
GROUP BY word ORDER BY n DESC, word LIMIT 20
"""


def top_long_words(spark: SparkSession, base: str, k: int = 20, min_len: int = 6) -> DataFrame:
    """The 20 most frequent words of at least 6 characters."""
    return corpus.top_words(_lines(spark, base), "value", k, min_len=min_len)


TOP_LONG_WORDS_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({q.words('value')}) AS word FROM text_lines)
WHERE length(word) >= 6 GROUP BY word ORDER BY n DESC, word LIMIT 20
"""


def word_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Every white-space token with its count; also written as 'token: n' lines."""
    counts = corpus.token_frequencies(_lines(spark, base), "value")
    out = work_path(spark, "token_counts")
    counts.write.parquet(out + "/table")
    written = spark.read.parquet(out + "/table")
    write_counts(written, out + "/text", "token")
    return written


WORD_FREQUENCIES_SQL = f"""
SELECT token, count(*)::BIGINT AS n FROM (SELECT unnest({q.ws_tokens('value')}) AS token FROM text_lines)
GROUP BY token
"""


def initial_letter_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words per Czech initial letter; also written as 'initial: n' lines."""
    counts = corpus.initial_counts(_lines(spark, base), "value")
    out = work_path(spark, "initial_counts")
    counts.write.parquet(out + "/table")
    written = spark.read.parquet(out + "/table")
    write_counts(written, out + "/text", "initial")
    return written


INITIAL_LETTER_COUNTS_SQL = f"""
SELECT substring(word, 1, 1) AS initial, count(*)::BIGINT AS n
FROM (SELECT unnest({q.words('value')}) AS word FROM text_lines)
WHERE substring(word, 1, 1) IN ({', '.join(repr(c) for c in text.CZECH_INITIALS)})
GROUP BY 1
"""


def approx_top_words(spark: SparkSession, base: str, support: float = 0.001) -> DataFrame:
    """Words with at least 0.1% of all word occurrences, in one pass with bounded error."""
    words = _lines(spark, base).select(F.explode(text.words("value")).alias("word"))
    return frequent_items(words, "word", support, out="word")


def approx_distinct_words_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct words per UTC hour of arrival (HyperLogLog++, 1% error)."""
    words = _lines(spark, base).select(F.date_trunc("hour", "arrived_at").alias("hour"),
                                       F.explode(text.words("value")).alias("word"))
    return approx_distinct_per_key(words, "hour", "word", rsd=0.01, out="n_distinct")


def stream_lateness(spark: SparkSession, base: str, delay: float = 60.0) -> DataFrame:
    """Hour by hour how late lines arrive, and how many a watermark delay of ``delay`` seconds might drop."""
    return lateness_by_hour(_lines(spark, base), delay)


STREAM_LATENESS_SQL = """
WITH l AS (SELECT arrived_at, epoch_us(max(arrived_at) OVER (ORDER BY line_id)) - epoch_us(arrived_at) AS late
           FROM text_lines)
SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS n_lines, count(*) FILTER (WHERE late > 0) AS n_late,
       count(*) FILTER (WHERE late > 60000000) AS n_over_delay, max(late) / 1e6 AS max_lateness
FROM l GROUP BY hour
"""
