"""Word statistics over a corpus of text rows (lines, article texts or titles)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import text


def top_words(df: DataFrame, col: str, k: int, min_len: int = 1) -> DataFrame:
    """The ``k`` most frequent words (of at least ``min_len`` code points), ties by word.

    Words are exploded and filtered before the shuffle and counted with a
    partial aggregate in every map task, so a very common word costs one row
    per task in the exchange.  The final ordering is a bounded top-k.
    """
    w = text.words(col) if min_len <= 1 else text.long_words(col, min_len)
    counts = df.select(F.explode(w).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)


def word_counts(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of every word (letters, digits, underscore; lowercased)."""
    return (df.select(F.explode(text.words(col)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def token_frequencies(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of every white-space separated token, case and punctuation kept."""
    return (df.select(F.explode(text.ws_tokens(col)).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def initial_counts(df: DataFrame, cols: list[str] | str, alphabet: list[str] | None = None) -> DataFrame:
    """Words per first letter, for initials in ``alphabet`` (default: Czech a to ž).

    Only the initials are extracted (one regular expression per text), so the
    exchange carries one short string per word start, not the words.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    letters = [text.initial_letters(c, alphabet) for c in cols]
    merged = letters[0] if len(letters) == 1 else F.concat(*[F.coalesce(l, F.array()) for l in letters])
    return (df.select(F.explode(merged).alias("initial"))
              .groupBy("initial").agg(F.count(F.lit(1)).alias("n")))


def total_words(df: DataFrame, col: str) -> DataFrame:
    """Number of words in all rows of ``col``."""
    return df.agg(F.coalesce(F.sum(text.word_count(col)), F.lit(0)).cast("long").alias("total_words"))


def format_counts(df: DataFrame, key: str, count: str = "n", fmt: str = "%s: %d") -> DataFrame:
    """One text line per key and count, e.g. ``'a: 12'``."""
    return df.select(F.format_string(fmt, F.col(key), F.col(count)).alias("value"))
