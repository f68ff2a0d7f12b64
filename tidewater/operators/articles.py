"""Statistics over a collection of news articles.

Articles carry ``article_id`` (their order in the stored file), ``title``,
``text``, ``img_count``, ``categories``, ``date`` (text), ``comments_num`` and
``link``.  Row order matters in a few places (which duplicate survives, which
tie wins), so every such operator takes an explicit, unique ``order`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import dates, text


def normalize_articles(df: DataFrame, date_col: str = "date", out_col: str = "published") -> DataFrame:
    """Replace the date text with a UTC timestamp column ``published``.

    No row is dropped; unreadable dates become NULL.
    """
    cols = [dates.parse_article_date(date_col).alias(out_col) if c == date_col else F.col(c)
            for c in df.columns]
    return df.select(*cols)


def dedup_first(df: DataFrame, key: str | list[str] = "title", order: str = "article_id") -> DataFrame:
    """Keep, per exact key, the row with the smallest ``order``.

    Planned as a window with a group limit of one: Spark keeps the first row
    of each key inside every map task before the shuffle, so a key that repeats
    millions of times ships one row per task, not all of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def duplicate_summary(df: DataFrame, key: str = "title") -> DataFrame:
    """Rows beyond the first per key (``n_surplus``) and distinct keys (``n_remaining``)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_surplus"),
        F.count(F.lit(1)).cast("long").alias("n_remaining"),
    )


def duplicate_bodies(df: DataFrame, col: str = "text", key: str = "title", order: str = "article_id") -> DataFrame:
    """Texts stored more than once, grouped by the text's MD5.

    Per such text: ``n_articles`` rows, ``n_titles`` distinct titles and the
    first ``order`` value.  The texts are hashed where they are read, so the
    shuffle carries 16-byte digests, and a text repeated very often collapses
    in the partial aggregate.
    """
    hashed = df.select(F.md5(F.col(col)).alias("text_md5"), key, order).filter(F.col("text_md5").isNotNull())
    return (hashed.groupBy("text_md5")
                  .agg(F.count(F.lit(1)).alias("n_articles"), F.count_distinct(key).alias("n_titles"),
                       F.min(order).alias(f"first_{order}"))
                  .filter(F.col("n_articles") > 1))


def article_summary(df: DataFrame, ts: str = "published") -> DataFrame:
    """Oldest date, most images, total comments and mean images, in one pass."""
    return df.agg(
        F.min(ts).alias("oldest"),
        F.max("img_count").alias("max_images"),
        F.sum(F.col("comments_num").cast("long")).alias("total_comments"),
        F.avg(F.col("img_count").cast("double")).alias("mean_images"),
    )


def count_where(df: DataFrame, condition: Column, name: str = "n") -> DataFrame:
    """One row with the number of rows meeting ``condition`` (NULL counts as false)."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).cast("long").alias(name))


def text_in_range(c: Column | str, lo: str, hi: str) -> Column:
    """Half-open range test on raw text, compared in code-point order."""
    col = F.col(c) if isinstance(c, str) else c
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def count_by_year(df: DataFrame, ts: str = "published") -> DataFrame:
    """Rows per UTC year; NULL instants are left out."""
    return (df.filter(F.col(ts).isNotNull())
              .groupBy(F.year(ts).alias("year"))
              .agg(F.count(F.lit(1)).alias("n_articles")))


def month_extremes(df: DataFrame, ts: str = "published") -> DataFrame:
    """Busiest and quietest calendar month, all years pooled; ties to the smaller month."""
    per_month = (df.filter(F.col(ts).isNotNull())
                   .groupBy(F.month(ts).alias("m"))
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_month.agg(
        F.max_by(F.struct("m", "n"), F.struct(F.col("n"), -F.col("m"))).alias("busiest"),
        F.min_by(F.struct("m", "n"), F.struct(F.col("n"), F.col("m"))).alias("quietest"),
    ).select(
        F.col("busiest.m").alias("busiest_month"), F.col("busiest.n").alias("busiest_n"),
        F.col("quietest.m").alias("quietest_month"), F.col("quietest.n").alias("quietest_n"),
    ).filter(F.col("busiest_month").isNotNull())


def count_by_weekday(df: DataFrame, ts: str = "published") -> DataFrame:
    """Rows per UTC weekday, Monday 0 to Sunday 6, with its English name."""
    return (df.filter(F.col(ts).isNotNull())
              .groupBy(F.weekday(ts).alias("weekday"), F.date_format(ts, "EEEE").alias("weekday_name"))
              .agg(F.count(F.lit(1)).alias("n_articles")))


def cumulative_by_month(df: DataFrame, ts: str = "published") -> DataFrame:
    """Rows per month (its first instant in UTC) and the running total.

    The running total is a window over the monthly counts, a handful of rows
    per year, so it needs no partitioning.
    """
    monthly = (df.filter(F.col(ts).isNotNull())
                 .groupBy(F.date_trunc("month", ts).alias("month"))
                 .agg(F.count(F.lit(1)).alias("n_articles")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative", F.sum("n_articles").over(running))


def category_counts(df: DataFrame, col: str = "categories") -> DataFrame:
    """Occurrences of each category; repeats within a list count each time."""
    return (df.select(F.explode(col).alias("category"))
              .groupBy("category")
              .agg(F.count(F.lit(1)).alias("n")))


def distinct_categories(df: DataFrame, col: str = "categories") -> DataFrame:
    """Exact number of distinct category strings."""
    return df.select(F.explode(col).alias("c")).agg(F.count_distinct("c").alias("n_categories"))


def top_k(df: DataFrame, k: int, by: list[Column]) -> DataFrame:
    """The first ``k`` rows in the total order ``by`` (planned as a bounded top-k)."""
    return df.orderBy(*by).limit(k)


def top_category_share(df: DataFrame, k: int = 20, col: str = "categories") -> DataFrame:
    """Top ``k`` categories and each one's percentage of the top group's total.

    The share is computed on exact decimals and rounded half away from zero to
    one place.  The unpartitioned window runs on at most ``k`` rows.
    """
    top = top_k(category_counts(df, col), k, [F.col("n").desc(), F.col("category").asc()])
    total = F.sum("n").over(Window.partitionBy())
    share = F.round(F.col("n").cast("decimal(38,0)") * 100 / total.cast("decimal(38,0)"), 1)
    return top.select("category", "n", share.cast("double").alias("share_pct"))


def most_commented(df: DataFrame, order: str = "article_id") -> DataFrame:
    """The row with most comments, ties to the smallest ``order``; none if all are NULL."""
    return top_k(df.filter(F.col("comments_num").isNotNull()), 1,
                 [F.col("comments_num").desc(), F.col(order).asc()]
                 ).select(order, "title", "comments_num")


def top_mentions(df: DataFrame, pattern: str = "covid-?19", k: int = 3,
                 col: str = "text", order: str = "article_id") -> DataFrame:
    """The ``k`` rows with most whole-word matches of a regex; zero counts can rank."""
    counted = df.select(order, "title", text.term_count(col, pattern, regex=True).alias("mentions"))
    return top_k(counted, k, [F.col("mentions").desc(), F.col(order).asc()])


def word_stats(col: str = "text") -> dict[str, Column]:
    """Expressions for the word count and the mean word length (NULL without words)."""
    n = text.word_count(col)
    return {"n_words": n,
            "mean_word_length": F.when(n > 0, text.word_char_count(col).cast("double") / n)}


def document_stats(df: DataFrame, col: str = "text", order: str = "article_id") -> DataFrame:
    """Word count and mean word length (NULL without words) per row."""
    return df.select(order, *[e.alias(name) for name, e in word_stats(col).items()])


def length_extremes(df: DataFrame, col: str = "text", order: str = "article_id") -> DataFrame:
    """Longest row by words (ties to the first) and shortest (ties to the last)."""
    counted = df.select(order, "title", text.word_count(col).alias("n_words"))
    row = F.struct(F.col(order).alias("article_id"), "title", "n_words")
    both = counted.agg(
        F.max_by(row, F.struct(F.col("n_words"), -F.col(order))).alias("longest"),
        F.min_by(row, F.struct(F.col("n_words"), -F.col(order))).alias("shortest"),
    )
    return (both.select(F.explode(F.array(
                F.struct(F.lit("longest").alias("which"), F.col("longest").alias("r")),
                F.struct(F.lit("shortest").alias("which"), F.col("shortest").alias("r")),
            )).alias("x"))
            .filter(F.col("x.r").isNotNull())
            .select(F.col("x.which").alias("which"), F.col("x.r.article_id").alias("article_id"),
                    F.col("x.r.title").alias("title"), F.col("x.r.n_words").alias("n_words")))


def mean_word_length(df: DataFrame, col: str = "text", min_len: int = 6) -> DataFrame:
    """Mean over rows of each row's mean long-word length (0 without long words).

    The result is rounded to an integer with halves to even.
    """
    n = text.long_word_count(col, min_len)
    per_row = F.when(n > 0, text.long_word_chars(col, min_len).cast("double") / n).otherwise(F.lit(0.0))
    return df.agg(F.bround(F.avg(per_row), 0).cast("long").alias("mean_length"))


def total_words(df: DataFrame, col: str = "text") -> DataFrame:
    """Number of words in all texts."""
    return df.agg(F.coalesce(F.sum(text.word_count(col)), F.lit(0)).cast("long").alias("total_words"))


def length_vs_comments(df: DataFrame, col: str = "text", order: str = "article_id") -> DataFrame:
    """White-space token count and comment count per row."""
    return df.select(order, text.ws_token_count(col).alias("n_tokens"), "comments_num")


def term_columns(terms: list[str], col: str = "text") -> dict[str, Column]:
    """Per-row whole-word mention counts of each term, as columns ``_t0``, ``_t1``, ..."""
    return {f"_t{i}": text.term_count(col, t) for i, t in enumerate(terms)}


def term_trend(df: DataFrame, terms: list[str], col: str | None = "text", ts: str = "published") -> DataFrame:
    """Whole-word mentions of each term per UTC year; 0 for a year without any.

    One aggregate computes every term's yearly sum, then the columns are
    turned into rows, so each text is scanned once per term and shuffled once.
    With ``col=None`` the per-row counts must already be in ``_t0``, ``_t1``, ...
    (see ``term_columns``), which lets a caller count before a shuffle.
    """
    counts = df if col is None else df.select(ts, *[e.alias(n) for n, e in term_columns(terms, col).items()])
    sums = [F.sum(f"_t{i}").alias(f"_t{i}") for i in range(len(terms))]
    yearly = (counts.filter(F.col(ts).isNotNull())
                    .groupBy(F.year(ts).alias("year"))
                    .agg(*sums))
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"_t{i}").alias("n"))
                      for i, t in enumerate(terms)])
    return (yearly.select("year", F.explode(pairs).alias("p"))
                  .select("year", F.col("p.term").alias("term"), F.col("p.n").cast("long").alias("n")))


def preview_articles(df: DataFrame, n: int = 5, order: str = "article_id", width: int = 100) -> DataFrame:
    """The first ``n`` rows in a short form: joined categories, 100-character text and '...'."""
    first = top_k(df, n, [F.col(order).asc()])
    return first.select(
        order, "title",
        F.coalesce(F.array_join("categories", ", "), F.lit("")).alias("categories"),
        F.concat(F.coalesce(F.substring("text", 1, width), F.lit("")), F.lit("...")).alias("text_preview"),
        "date", "comments_num", "img_count", "link",
    )


def first_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest values of the unique column ``order``.

    Only the order column goes through the single-task top-n; the rows
    themselves are kept by a distributed filter on the cut-off value, so wide
    rows (whole texts) never gather in one task.
    """
    cut = df.select(order).orderBy(F.col(order).asc()).limit(n).agg(F.max(order).alias("_cut"))
    # ``cut`` is a single aggregate row.
    return df.crossJoin(F.broadcast(cut)).filter(F.col(order) <= F.col("_cut")).drop("_cut")


def corpus_records(df: DataFrame, order: str = "article_id") -> DataFrame:
    """Per row: the title in double quotes, a newline, the text, three newlines."""
    record = F.concat(F.lit('"'), F.coalesce("title", F.lit("")), F.lit('"\n'),
                      F.coalesce("text", F.lit("")), F.lit("\n\n\n"))
    return df.select(order, record.alias("record"))


def keywords(df: DataFrame, k: int = 5, key: str = "article_id", body: str = "text") -> DataFrame:
    """The ``k`` words per article that are frequent in it and rare in the others.

    A word's score is its count times the logarithm of the share of articles
    without it, ``ln((N + 1) / (d + 1))``; ties go to the first word by code point.
    """
    counts = (df.select(key, F.explode(text.words(body)).alias("word"))
                .groupBy(key, "word").agg(F.count("*").alias("n")))
    spread = counts.groupBy("word").agg(F.count("*").alias("d"))
    total = df.agg(F.count("*").alias("total"))
    score = F.round(F.col("n") * F.log((F.col("total") + 1) / (F.col("d") + 1)), 6)
    best = Window.partitionBy(key).orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").crossJoin(F.broadcast(total))
                  .select(key, "word", "n", score.alias("score"))
                  .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                  .select(key, "rank", "word", "n", "score"))
