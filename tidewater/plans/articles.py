"""Article collection jobs: statistics, chart datasets, previews and exports.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the
``articles`` table, and returns a DataFrame.  Jobs that deduplicate keep the
first stored article (smallest ``article_id``) per exact title.  Beside each
job, ``*_SQL`` states the same result in SQL for checking on small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators import articles as art
from tidewater.operators import corpus, search, similarity, suggest
from tidewater.operators.histogram import equal_width_histogram
from tidewater.operators.sketches import approx_quantiles
from tidewater.plans import sqltext as q
from tidewater.session import checkpointed, use_utc, work_path
from tidewater.sources import export_corpus, load_table, read_lines

COVID_PATTERN = "covid-?19"
TREND_TERMS = ["koronavirus", "vakcína"]
RANGE_2022 = ("2022-01-01T00:00:00", "2023-01-01T00:00:00")
RECENT_SINCE = "2021-01-01 00:00:00"


def _articles(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base, "articles")


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return art.normalize_articles(_articles(spark, base))


def _dedup(spark: SparkSession, base: str) -> DataFrame:
    return art.dedup_first(_articles(spark, base), "title", "article_id")


def _dedup_parsed(spark: SparkSession, base: str) -> DataFrame:
    return art.normalize_articles(_dedup(spark, base))


def _dedup_narrow(spark: SparkSession, base: str, *cols: str, **derived) -> DataFrame:
    """Deduplicated articles with only ``cols`` and values ``derived`` from each row.

    Text-derived values are computed before the dedup shuffle, so the shuffle
    carries a few numbers per article instead of its text.
    """
    rows = _articles(spark, base)
    narrow = rows.select("article_id", "title", *cols, *[e.alias(n) for n, e in derived.items()])
    return art.dedup_first(narrow, "title", "article_id")


# -- whole collection -----------------------------------------------------------

def normalize_articles(spark: SparkSession, base: str) -> DataFrame:
    """Every article with its date text replaced by a UTC timestamp ``published``."""
    return _parsed(spark, base)


NORMALIZE_ARTICLES_SQL = f"""
SELECT article_id, title, text, img_count, categories, {q.published('date')} AS published,
       comments_num, link
FROM articles
"""


def dedup_by_title(spark: SparkSession, base: str) -> DataFrame:
    """The first stored article per exact title, all columns unchanged."""
    return _dedup(spark, base)


DEDUP_BY_TITLE_SQL = f"WITH {q.DEDUP_ARTICLES} SELECT * FROM dedup"


def duplicate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows that repeat an earlier title, and rows left after removing them."""
    return art.duplicate_summary(_articles(spark, base), "title")


DUPLICATE_SUMMARY_SQL = """
SELECT (count(*) - count(DISTINCT title))::BIGINT AS n_surplus, count(DISTINCT title)::BIGINT AS n_remaining
FROM articles
"""


def duplicate_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Article texts stored more than once (re-scraped or re-published content), with
    how many rows and distinct titles carry each."""
    return art.duplicate_bodies(_articles(spark, base))


DUPLICATE_BODIES_SQL = """
SELECT md5(text) AS text_md5, count(*)::BIGINT AS n_articles, count(DISTINCT title)::BIGINT AS n_titles,
       min(article_id) AS first_article_id
FROM articles WHERE text IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def article_summary(spark: SparkSession, base: str) -> DataFrame:
    """Oldest date, most images, total comments and mean images over all rows."""
    return art.article_summary(_parsed(spark, base))


ARTICLE_SUMMARY_SQL = f"""
WITH {q.PARSED_ARTICLES}
SELECT min(published) AS oldest, max(img_count) AS max_images,
       sum(comments_num)::BIGINT AS total_comments, avg(img_count)::DOUBLE AS mean_images
FROM parsed
"""


def count_commented_over_100(spark: SparkSession, base: str) -> DataFrame:
    """Rows with strictly more than 100 comments."""
    return art.count_where(_articles(spark, base), F.col("comments_num") > 100)


COUNT_COMMENTED_OVER_100_SQL = "SELECT count(*)::BIGINT AS n FROM articles WHERE comments_num > 100"


def count_dated_2022(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose raw date text lies in [2022-01-01T00:00:00, 2023-01-01T00:00:00)."""
    return art.count_where(_articles(spark, base), art.text_in_range("date", *RANGE_2022))


COUNT_DATED_2022_SQL = f"""
SELECT count(*)::BIGINT AS n FROM articles
WHERE date >= '{RANGE_2022[0]}' AND date < '{RANGE_2022[1]}'
"""


def category_counts_2022(spark: SparkSession, base: str) -> DataFrame:
    """Category use among rows whose raw date text falls in 2022, most used first."""
    df = _articles(spark, base).filter(art.text_in_range("date", *RANGE_2022))
    return art.category_counts(df).orderBy(F.col("n").desc(), F.col("category").asc())


CATEGORY_COUNTS_2022_SQL = f"""
SELECT category, count(*)::BIGINT AS n
FROM (SELECT unnest(categories) AS category FROM articles
      WHERE date >= '{RANGE_2022[0]}' AND date < '{RANGE_2022[1]}')
GROUP BY category ORDER BY n DESC, category
"""


def month_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Busiest and quietest calendar month over all years (UTC)."""
    return art.month_extremes(_parsed(spark, base))


MONTH_EXTREMES_SQL = f"""
WITH {q.PARSED_ARTICLES},
m AS (SELECT month(published)::INTEGER AS m, count(*)::BIGINT AS n FROM parsed
      WHERE published IS NOT NULL GROUP BY 1),
b AS (SELECT m, n FROM m ORDER BY n DESC, m LIMIT 1),
l AS (SELECT m, n FROM m ORDER BY n, m LIMIT 1)
SELECT b.m AS busiest_month, b.n AS busiest_n, l.m AS quietest_month, l.n AS quietest_n FROM b, l
"""


def top_mentions(spark: SparkSession, base: str) -> DataFrame:
    """The 3 articles whose texts mention covid-19 (whole word) most often."""
    return art.top_mentions(_articles(spark, base), COVID_PATTERN, 3)


TOP_MENTIONS_SQL = f"""
SELECT article_id, title, {q.term_mentions('text', COVID_PATTERN)}::BIGINT AS mentions
FROM articles ORDER BY mentions DESC, article_id LIMIT 3
"""


def document_stats(spark: SparkSession, base: str) -> DataFrame:
    """Word count and mean word length per article."""
    return art.document_stats(_articles(spark, base))


DOCUMENT_STATS_SQL = f"""
SELECT article_id, {q.n_words('text')}::BIGINT AS n_words,
       CASE WHEN {q.n_words('text')} > 0
            THEN list_sum(list_transform({q.words('text')}, lambda w: length(w)))::DOUBLE / {q.n_words('text')}
       END AS mean_word_length
FROM articles
"""


def length_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Longest article (ties to the first) and shortest (ties to the last) by words."""
    return art.length_extremes(_articles(spark, base))


LENGTH_EXTREMES_SQL = f"""
WITH c AS (SELECT article_id, title, {q.n_words('text')}::BIGINT AS n_words FROM articles),
lo AS (SELECT 'longest' AS which, * FROM c ORDER BY n_words DESC, article_id LIMIT 1),
sh AS (SELECT 'shortest' AS which, * FROM c ORDER BY n_words, article_id DESC LIMIT 1)
SELECT * FROM lo UNION ALL SELECT * FROM sh
"""


def mean_word_length(spark: SparkSession, base: str) -> DataFrame:
    """Mean over articles of each one's mean long-word (6+) length, rounded half to even."""
    return art.mean_word_length(_articles(spark, base), "text", 6)


MEAN_WORD_LENGTH_SQL = f"""
WITH w AS (SELECT list_filter({q.words('text')}, lambda x: length(x) >= 6) AS lw FROM articles)
SELECT round_even(avg(CASE WHEN len(lw) > 0
                           THEN list_sum(list_transform(lw, lambda x: length(x)))::DOUBLE / len(lw)
                           ELSE 0 END), 0)::BIGINT AS mean_length
FROM w
"""


def top_long_words_articles(spark: SparkSession, base: str) -> DataFrame:
    """The 8 most frequent words of 6 or more characters over all article texts."""
    return corpus.top_words(_articles(spark, base), "text", 8, min_len=6)


TOP_LONG_WORDS_ARTICLES_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({q.words('text')}) AS word FROM articles)
WHERE length(word) >= 6 GROUP BY word ORDER BY n DESC, word LIMIT 8
"""


def preview_articles(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` articles in short form."""
    return art.preview_articles(_articles(spark, base), n)


PREVIEW_ARTICLES_SQL = """
SELECT article_id, title, coalesce(array_to_string(categories, ', '), '') AS categories,
       coalesce(substring(text, 1, 100), '') || '...' AS text_preview, date, comments_num, img_count, link
FROM articles ORDER BY article_id LIMIT 5
"""


def export_corpus_text(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Export quoted titles and texts as a UTF-8 corpus in file order; return the records.

    The corpus is written below the shared checkpoint folder; the returned
    rows are read back from the written files' source records.
    """
    df = art.first_rows(_articles(spark, base), "article_id", limit) if limit is not None else _articles(spark, base)
    records = art.corpus_records(df)
    export_corpus(records, work_path(spark, "corpus"))
    return records


EXPORT_CORPUS_TEXT_SQL = """
SELECT article_id, '"' || coalesce(title, '') || '"' || chr(10) || coalesce(text, '') || chr(10) || chr(10) || chr(10)
       AS record
FROM articles
"""


def article_initial_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words of every title and text counted by their Czech initial letter."""
    return corpus.initial_counts(_articles(spark, base), ["title", "text"])


ARTICLE_INITIAL_COUNTS_SQL = f"""
SELECT substring(word, 1, 1) AS initial, count(*)::BIGINT AS n
FROM (SELECT unnest({q.words('title')}) AS word FROM articles
      UNION ALL SELECT unnest({q.words('text')}) AS word FROM articles)
WHERE substring(word, 1, 1) IN ({', '.join(repr(c) for c in text.CZECH_INITIALS)})
GROUP BY 1
"""


def approx_article_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of article word counts (rank error 1e-4)."""
    stats = art.document_stats(_articles(spark, base))
    return approx_quantiles(stats, "n_words", [0.5, 0.9, 0.99])


# -- deduplicated collection --------------------------------------------------

def articles_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated articles per UTC publication year."""
    return art.count_by_year(_dedup_parsed(spark, base))


ARTICLES_PER_YEAR_SQL = f"""
WITH {q.DEDUP_ARTICLES}, {q.PARSED_DEDUP}
SELECT year(published)::INTEGER AS year, count(*)::BIGINT AS n_articles
FROM parsed_dedup WHERE published IS NOT NULL GROUP BY 1
"""


def articles_by_month_cumulative(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated articles per month with a running total."""
    return art.cumulative_by_month(_dedup_parsed(spark, base))


ARTICLES_BY_MONTH_CUMULATIVE_SQL = f"""
WITH {q.DEDUP_ARTICLES}, {q.PARSED_DEDUP},
m AS (SELECT date_trunc('month', published) AS month, count(*)::BIGINT AS n_articles
      FROM parsed_dedup WHERE published IS NOT NULL GROUP BY 1)
SELECT month, n_articles, sum(n_articles) OVER (ORDER BY month)::BIGINT AS cumulative FROM m
"""


def articles_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated articles per UTC weekday (Monday 0)."""
    return art.count_by_weekday(_dedup_parsed(spark, base))


ARTICLES_BY_WEEKDAY_SQL = f"""
WITH {q.DEDUP_ARTICLES}, {q.PARSED_DEDUP}
SELECT (isodow(published) - 1)::INTEGER AS weekday, dayname(published) AS weekday_name,
       count(*)::BIGINT AS n_articles
FROM parsed_dedup WHERE published IS NOT NULL GROUP BY 1, 2
"""


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Category occurrences over deduplicated articles."""
    return art.category_counts(_dedup(spark, base))


CATEGORY_COUNTS_SQL = f"""
WITH {q.DEDUP_ARTICLES}
SELECT category, count(*)::BIGINT AS n FROM (SELECT unnest(categories) AS category FROM dedup) GROUP BY 1
"""


def distinct_categories(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct categories over deduplicated articles."""
    return art.distinct_categories(_dedup(spark, base))


DISTINCT_CATEGORIES_SQL = f"""
WITH {q.DEDUP_ARTICLES}
SELECT count(DISTINCT category)::BIGINT AS n_categories FROM (SELECT unnest(categories) AS category FROM dedup)
"""


def top_category_share(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Top 20 categories and each one's percentage of the top group."""
    return art.top_category_share(_dedup(spark, base), k)


TOP_CATEGORY_SHARE_SQL = f"""
WITH {q.DEDUP_ARTICLES},
c AS (SELECT category, count(*)::BIGINT AS n FROM (SELECT unnest(categories) AS category FROM dedup)
      GROUP BY 1 ORDER BY n DESC, category LIMIT 20)
SELECT category, n, round(n * 100.0 / sum(n) OVER (), 1)::DOUBLE AS share_pct FROM c
"""


def category_trend(spark: SparkSession, base: str) -> DataFrame:
    """Category occurrences per UTC publication year over deduplicated articles,
    the dataset behind a category trend chart (undated articles left out)."""
    dated = _dedup_narrow(spark, base, "date", "categories")
    parsed = art.normalize_articles(dated).filter(F.col("published").isNotNull())
    return (parsed.select(F.year("published").alias("year"), F.explode("categories").alias("category"))
                  .groupBy("year", "category").agg(F.count(F.lit(1)).alias("n")))


CATEGORY_TREND_SQL = f"""
WITH {q.DEDUP_ARTICLES}, {q.PARSED_DEDUP}
SELECT year(published)::INTEGER AS year, category, count(*)::BIGINT AS n
FROM (SELECT published, unnest(categories) AS category FROM parsed_dedup WHERE published IS NOT NULL)
GROUP BY 1, 2
"""


def most_commented(spark: SparkSession, base: str) -> DataFrame:
    """The deduplicated article with most comments (ties to the first)."""
    return art.most_commented(_dedup(spark, base))


MOST_COMMENTED_SQL = f"""
WITH {q.DEDUP_ARTICLES}
SELECT article_id, title, comments_num FROM dedup WHERE comments_num IS NOT NULL
ORDER BY comments_num DESC, article_id LIMIT 1
"""


def top_title_words(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The 5 most used title words of deduplicated articles published since 2021."""
    recent = _dedup_parsed(spark, base).filter(F.col("published") >= F.lit(RECENT_SINCE).cast("timestamp"))
    return corpus.top_words(recent, "title", k)


TOP_TITLE_WORDS_SQL = f"""
WITH {q.DEDUP_ARTICLES}, {q.PARSED_DEDUP}
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({q.words('title')}) AS word FROM parsed_dedup
      WHERE published >= TIMESTAMP '{RECENT_SINCE}')
GROUP BY word ORDER BY n DESC, word LIMIT 5
"""


def total_words(spark: SparkSession, base: str) -> DataFrame:
    """All words in the texts of deduplicated articles."""
    counted = _dedup_narrow(spark, base, n_words=text.word_count("text"))
    return counted.agg(F.coalesce(F.sum("n_words"), F.lit(0)).cast("long").alias("total_words"))


TOTAL_WORDS_SQL = f"""
WITH {q.DEDUP_ARTICLES}
SELECT coalesce(sum({q.n_words('text')}), 0)::BIGINT AS total_words FROM dedup
"""


def length_vs_comments(spark: SparkSession, base: str) -> DataFrame:
    """White-space token count and comment count per deduplicated article."""
    counted = _dedup_narrow(spark, base, "comments_num", n_tokens=text.ws_token_count("text"))
    return counted.select("article_id", "n_tokens", "comments_num")


LENGTH_VS_COMMENTS_SQL = f"""
WITH {q.DEDUP_ARTICLES}
SELECT article_id, coalesce(len({q.ws_tokens('text')}), 0)::BIGINT AS n_tokens, comments_num FROM dedup
"""


def word_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated articles binned by word count into max(1, rows // 100) bins."""
    stats = _dedup_narrow(spark, base, n_words=text.word_count("text"))
    return equal_width_histogram(stats, "n_words")


def word_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated articles binned by mean word length into 100 bins."""
    stats = _dedup_narrow(spark, base, mean_word_length=art.word_stats("text")["mean_word_length"])
    return equal_width_histogram(stats, "mean_word_length", bins=100)


def _histogram_sql(value_sql: str, bins_sql: str) -> str:
    return f"""
WITH {q.DEDUP_ARTICLES},
v AS (SELECT ({value_sql})::DOUBLE AS v FROM dedup),
s0 AS (SELECT count(v) AS n, min(v) AS lo, max(v) AS hi FROM v WHERE v IS NOT NULL),
s AS (SELECT n, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi, {bins_sql} AS bins FROM s0 WHERE n > 0),
w AS (SELECT *, (hi - lo) / bins AS width FROM s),
c AS (SELECT least(floor((v - lo) / width) + 1, bins)::INTEGER AS bin, count(*)::BIGINT AS n
      FROM v, w WHERE v IS NOT NULL GROUP BY 1),
b AS (SELECT unnest(range(1, bins + 1))::INTEGER AS bin, lo, width FROM w)
SELECT b.bin, b.lo + (b.bin - 1) * b.width AS bin_lo, b.lo + b.bin * b.width AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM b LEFT JOIN c ON b.bin = c.bin
"""


WORD_COUNT_HISTOGRAM_SQL = _histogram_sql(q.n_words("text"), "greatest(1, n // 100)")
WORD_LENGTH_HISTOGRAM_SQL = _histogram_sql(
    f"CASE WHEN {q.n_words('text')} > 0 THEN "
    f"list_sum(list_transform({q.words('text')}, lambda w: length(w)))::DOUBLE / {q.n_words('text')} END",
    "100")


def term_trend(spark: SparkSession, base: str, terms: list[str] | None = None, col: str = "text") -> DataFrame:
    """Yearly whole-word mentions of each term in deduplicated articles (0 when none)."""
    terms = terms or TREND_TERMS
    counted = _dedup_narrow(spark, base, "date", **art.term_columns(terms, col))
    return art.term_trend(art.normalize_articles(counted), terms, col=None)


TERM_TREND_SQL = f"""
WITH {q.DEDUP_ARTICLES}, {q.PARSED_DEDUP},
t AS (SELECT unnest({TREND_TERMS!r}) AS term)
SELECT year(published)::INTEGER AS year, term,
       sum(CASE term {' '.join(f"WHEN '{t}' THEN {q.term_mentions('text', t)}" for t in TREND_TERMS)} END)::BIGINT AS n
FROM parsed_dedup, t WHERE published IS NOT NULL GROUP BY 1, 2
"""


def article_report(spark: SparkSession, base: str) -> DataFrame:
    """The main one-row summary: sizes, duplicates, oldest date, top article, images,
    categories and words.

    Word counts are taken before the dedup shuffle, and every statistic of the
    deduplicated rows comes from a single aggregate; the row count is a second
    one-row aggregate joined to it.
    """
    rows = _articles(spark, base)
    narrow = _dedup_narrow(spark, base, "date", "comments_num", "img_count", "categories",
                           n_words=text.word_count("text"))
    dedup = art.normalize_articles(narrow)
    # One row per category (or one row for an empty list): min, max and max_by
    # are unaffected by the repetition, and sums count only the first row.
    spread = dedup.select("*", F.posexplode_outer("categories").alias("_pos", "_category"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    main = spread.agg(
        F.count_if(first).alias("n_unique"),
        F.min("published").alias("oldest"),
        F.max_by(F.struct("title", "comments_num"),
                 F.when(F.col("comments_num").isNotNull(),
                        F.struct(F.col("comments_num"), -F.col("article_id")))).alias("_top"),
        F.max("img_count").alias("max_images"),
        F.count_distinct("_category").alias("n_categories"),
        F.coalesce(F.sum(F.when(first, F.col("n_words"))), F.lit(0)).cast("long").alias("total_words"),
    )
    sizes = rows.agg(F.count(F.lit(1)).alias("n_articles"))
    return (sizes.crossJoin(main)
                 .select(F.col("n_articles").cast("long"),
                         (F.col("n_articles") - F.col("n_unique")).cast("long").alias("n_duplicates"),
                         F.col("n_unique").cast("long"), "oldest",
                         F.col("_top.title").alias("top_title"), F.col("_top.comments_num").alias("top_comments"),
                         "max_images", F.col("n_categories").cast("long"), "total_words"))


ARTICLE_REPORT_SQL = f"""
WITH {q.DEDUP_ARTICLES}, {q.PARSED_DEDUP},
top AS (SELECT title, comments_num FROM dedup WHERE comments_num IS NOT NULL
        ORDER BY comments_num DESC, article_id LIMIT 1)
SELECT (SELECT count(*) FROM articles)::BIGINT AS n_articles,
       (SELECT count(*) - count(DISTINCT title) FROM articles)::BIGINT AS n_duplicates,
       (SELECT count(DISTINCT title) FROM articles)::BIGINT AS n_unique,
       (SELECT min(published) FROM parsed_dedup) AS oldest,
       (SELECT title FROM top) AS top_title,
       (SELECT comments_num FROM top) AS top_comments,
       (SELECT max(img_count) FROM dedup) AS max_images,
       (SELECT count(DISTINCT c) FROM (SELECT unnest(categories) AS c FROM dedup))::BIGINT AS n_categories,
       (SELECT coalesce(sum({q.n_words('text')}), 0) FROM dedup)::BIGINT AS total_words
"""


def article_keywords(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` words that set each deduplicated article apart from the rest."""
    first = art.dedup_first(_articles(spark, base).select("article_id", "title", "text"))
    return art.keywords(checkpointed(first.select("article_id", "text")), k)


ARTICLE_KEYWORDS_SQL = f"""
WITH {q.DEDUP_ARTICLES},
counts AS (SELECT article_id, word, count(*) AS n
           FROM (SELECT article_id, unnest({q.words('text')}) AS word FROM dedup) GROUP BY ALL),
scored AS (SELECT article_id, word, n,
                  round(n * ln(((SELECT count(*) FROM dedup) + 1) / (count(*) OVER (PARTITION BY word) + 1)), 6) AS score
           FROM counts)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, word) AS rank, word, n, score
FROM scored QUALIFY rank <= 5
"""


# -- search and comparison --------------------------------------------------------

SEARCHES = ["koronavirus", "covid-19", "vakcína covid-19"]


def search_articles(spark: SparkSession, base: str, queries: list[str] | None = None, k: int = 10,
                    index: str | None = None) -> DataFrame:
    """The ten best articles for each query of words and phrases.

    Writes an index of all texts to a new folder, or answers from the folder
    ``index`` of an earlier one without reading the articles.
    """
    if index is None:
        index = work_path(spark, "article-index")
        search.write_index(_articles(spark, base), index, "article_id", "title", "text")
    return search.search(spark, index, queries or SEARCHES, k).withColumnRenamed("doc", "article_id")


SEARCH_ARTICLES_SQL = f"""
WITH a AS (SELECT article_id, title, {q.words('text')} AS w FROM articles),
l AS (SELECT article_id, title, len(w) AS l, ' ' || array_to_string(w, '  ') || ' ' AS t FROM a),
s AS (SELECT count(*) AS n_all, avg(l) AS mean FROM l),
p(query, phrase, words) AS (VALUES ('koronavirus', 0, ' koronavirus '), ('covid-19', 0, ' covid  19 '),
                                   ('vakcína covid-19', 0, ' vakcína '), ('vakcína covid-19', 1, ' covid  19 ')),
f AS (SELECT query, phrase, article_id, title, l,
             (length(t) - length(replace(t, words, ''))) / length(words) AS n FROM l, p WHERE contains(t, words)),
d AS (SELECT *, count(*) OVER (PARTITION BY query, phrase) AS d FROM f),
r AS (SELECT query, article_id, title, round(sum(ln(1 + (n_all - d + 0.5) / (d + 0.5)) * 2.2 * n
                                               / (n + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
      FROM d, s GROUP BY ALL HAVING count(*) = CASE query WHEN 'vakcína covid-19' THEN 2 ELSE 1 END)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, article_id)::INTEGER AS rank,
       article_id, title, score
FROM r QUALIFY rank <= 10
"""


def similar_titles(spark: SparkSession, base: str, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of articles whose titles share at least 60% of their words, one article per exact title."""
    titles = checkpointed(_dedup_narrow(spark, base))
    pairs = similarity.similar_rows(titles, "article_id", text.words("title"), min_similarity)
    others = titles.select(F.col("article_id").alias("other"), F.col("title").alias("other_title"))
    return pairs.join(titles, "article_id").join(others, "other").select(
        "article_id", F.col("other").alias("other_id"), "title", "other_title", "similarity")


SIMILAR_TITLES_SQL = f"""
WITH t AS (SELECT min(article_id) AS id, title,
                  list_distinct({q.words('title')}) AS w
           FROM articles GROUP BY title),
p AS (SELECT a.id AS article_id, b.id AS other_id, a.title, b.title AS other_title,
             len(list_intersect(a.w, b.w)) AS shared, len(a.w) + len(b.w) AS total
      FROM t a JOIN t b ON a.id < b.id AND len(a.w) > 0 AND len(b.w) > 0)
SELECT article_id, other_id, title, other_title, shared / (total - shared) AS similarity
FROM p WHERE shared / (total - shared) >= 0.6
"""


def suggest_categories(spark: SparkSession, base: str, report: bool = True) -> DataFrame:
    """A category for every article stored without one, learned from the others.

    With ``report``, prints the accuracy on held-out articles beside that of
    always suggesting the most frequent category.
    """
    rows = _articles(spark, base).select("article_id", "title", "text", suggest.labels("categories").alias("labels"))
    examples = rows.filter(F.size("labels") > 0)
    if report:
        score = suggest.held_out_accuracy(examples).first()
        if score["accuracy"] is not None:
            print(f"held-out accuracy: {score['accuracy']:.3f}, of the most frequent category: {score['usual_accuracy']:.3f}")
    found = suggest.suggest(rows.filter(F.size("labels") == 0), examples)
    return found.select("article_id", F.col("label").alias("category"))


def corpus_file_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of the exported corpus, read back from its text files without non-ASCII characters."""
    out = work_path(spark, "corpus_files")
    export_corpus(art.corpus_records(_articles(spark, base)), out)
    return corpus.token_frequencies(read_lines(spark, out).select(text.strip_non_ascii("value").alias("value")), "value")


CORPUS_FILE_TOKENS_SQL = rf"""
WITH t AS (SELECT regexp_replace('"' || title || '"' || chr(10) || text, '[^\x{{00}}-\x{{7F}}]', '', 'g') AS value FROM articles)
SELECT token, count(*)::BIGINT AS n FROM (SELECT unnest({q.ws_tokens('value')}) AS token FROM t) GROUP BY token
"""
