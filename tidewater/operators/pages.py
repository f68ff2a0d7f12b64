"""Stored web pages to articles and links; crawl frontier, reachability and upserts.

HTML is parsed once per page in Python workers (``mapInPandas``); everything
around it (filters, dedup, joins, crawl rounds) is native Spark.  Filters that
do not need the parsed fields run before the Python stage so that Spark pushes
them into the scan and ships fewer pages to Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.html_fields import extract_fields
from tidewater.sources.commits import CommitLog

PLACEHOLDER_TITLES = ["Example Domain"]

FIELD_TYPES = [
    ("title", T.StringType()),
    ("text", T.StringType()),
    ("img_count", T.IntegerType()),
    ("categories", T.ArrayType(T.StringType())),
    ("date", T.StringType()),
    ("comments_num", T.IntegerType()),
    ("links", T.ArrayType(T.StringType())),
]

ARTICLE_COLUMNS = ["page_id", "title", "text", "img_count", "categories", "date",
                   "comments_num", "link"]


def _extractor(carry: list[str], names: list[str]):
    dtypes = {"img_count": "int32", "comments_num": "Int32"}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [extract_fields(h) for h in batch["html"]]
            out = batch[carry].reset_index(drop=True)
            for name in names:
                values = [r[name] for r in rows]
                out[name] = pd.array(values, dtype=dtypes[name]) if name in dtypes else values
            yield out
    return run


def page_fields(pages: DataFrame, carry: list[str] | None = None, html_col: str = "html",
                fields: list[str] | None = None) -> DataFrame:
    """Parse every page's HTML into article fields and art-link hrefs (one Python pass).

    Only the ``fields`` named (default all) come back from Python.

    ``carry`` columns (default ``page_id``) pass through unchanged, so callers
    need no join back to the page table; the parse runs where the pages are
    read, and only the parsed fields, never the HTML, reach any shuffle.
    """
    carry = list(carry or ["page_id"])
    src = pages.select(*carry, F.col(html_col).alias("html"))
    schema = T.StructType([src.schema[c] for c in carry]
                          + [T.StructField(name, dtype) for name, dtype in FIELD_TYPES
                             if fields is None or name in fields])
    return src.mapInPandas(_extractor(carry, schema.names[len(carry):]), schema)


def is_crawlable(url: Column | str) -> Column:
    """A link the crawler follows: it starts with 'http' (case-sensitive)."""
    col = F.col(url) if isinstance(url, str) else url
    return col.startswith("http")


def valid_title(title: Column | str, blocked: list[str] | None = None) -> Column:
    """The page had an ``h1`` and its text is not a placeholder; an empty title stays."""
    col = F.col(title) if isinstance(title, str) else title
    return col.isNotNull() & ~col.isin(blocked or PLACEHOLDER_TITLES)


def extract_articles(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One article per valid page: url starts with 'http', has an h1, no placeholder title.

    ``keep`` lists extra page columns (e.g. ``fetched_at``) carried to the output.
    The url test runs before the Python stage, so it is pushed into the scan.
    """
    keep = list(keep or [])
    return valid_articles(page_fields(pages.filter(is_crawlable("url")), carry=["page_id", "url", *keep]), keep)


def valid_articles(fields: DataFrame, keep: list[str]) -> DataFrame:
    """The articles among parsed pages, as :func:`extract_articles` returns them."""
    return (fields.filter(is_crawlable("url") & valid_title("title"))
                  .withColumnRenamed("url", "link")
                  .select(*ARTICLE_COLUMNS, *keep))


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct art-link hrefs per page, for every page (valid or not)."""
    return page_fields(pages, fields=["links"]).select("page_id", F.explode("links").alias("href"))


def link_frontier(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Crawlable hrefs that match no stored url, with the number of pages citing each.

    ``links`` must hold distinct (page_id, href) pairs, as ``page_links`` gives.
    """
    stored = pages.select(F.col("url").alias("href"))
    # Count first: a link found on very many pages becomes one row before the join.
    counted = links.filter(is_crawlable("href")).groupBy("href").agg(F.count(F.lit(1)).alias("n_pages"))
    return counted.join(stored, "href", "left_anti")


def latest_per_key(df: DataFrame, key: str, ts: str = "fetched_at", tiebreak: str = "page_id") -> DataFrame:
    """The row with the latest ``ts`` per key, ties to the larger ``tiebreak``.

    A window with a group limit of one: each map task keeps only its newest row
    per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc(), F.col(tiebreak).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert_by_link(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of articles into a stored table keyed by link.

    The newest fetch wins (ties to the larger page id).  Re-merging the same
    batch returns the same table, and merging in any number of batches equals
    merging everything at once, because the winner per link is a maximum.
    """
    cols = stored.columns
    return latest_per_key(stored.unionByName(batch.select(*cols)), "link")


def current_pages(pages: DataFrame) -> DataFrame:
    """``(url, page_id)`` of the latest fetch of every url (ties to the larger page id)."""
    return latest_per_key(pages.select("url", "page_id", "fetched_at"), "url").select("url", "page_id")


def link_edges(pages: DataFrame, current: DataFrame) -> DataFrame:
    """``(url, target)`` for current pages that are valid articles and their crawlable
    art-link hrefs that are stored urls.

    Every page is parsed where it is read (older fetches included), and only
    the small parsed result is joined to the current page ids, so no HTML is
    shuffled.
    """
    parsed = (page_fields(pages.filter(is_crawlable("url")).select("page_id", "html"), fields=["title", "links"])
              .filter(valid_title("title")).select("page_id", "links"))
    expandable = current.filter(is_crawlable("url")).join(parsed, "page_id")
    stored = current.select(F.col("url").alias("target"))
    return (expandable.select("url", F.explode("links").alias("target"))
                      .filter(is_crawlable("target"))
                      .join(stored, "target", "left_semi")
                      .distinct())


def link_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Crawl inputs ``(current, edges)``; see ``current_pages`` and ``link_edges``."""
    current = current_pages(pages)
    return current, link_edges(pages, current)


def reachable_pages(current: DataFrame, edges: DataFrame, seeds: DataFrame, state_dir: str,
                    max_depth: int = 3, budget: int = 150000) -> DataFrame:
    """Breadth-first crawl over stored pages, in rounds, persisted after each round.

    ``seeds(url)`` start at depth 0 when stored.  Round d joins the pages reached
    at depth d to their edges; targets not reached before get depth d + 1.  The
    crawl stops when a round finds nothing, at ``max_depth``, or when ``budget``
    urls are reached (of a round that crosses the budget, the first urls by url
    order are returned).  Every round is written whole below ``state_dir`` with a
    marker naming it once complete.  Another call with the same folder and seeds
    goes on after the last complete round, whatever its budget; other seeds have
    rounds of their own.  This also cuts the plan's lineage at every round.  Round sizes
    are fetched to the driver to steer the loop; no url list ever is.
    """
    spark = current.sparkSession
    schema = "url string, page_id bigint, depth int"
    log = CommitLog(spark, state_dir)
    rounds: list[str] = []

    start = seeds.select("url").distinct()
    mark = start.agg(F.count("*").alias("n"), F.coalesce(
        F.sum(F.xxhash64("url").cast("decimal(20)")), F.lit(0)).alias("total")).first()

    def run_round(d: int, found: DataFrame) -> str:
        name = f"seeds_{mark['n']}_{mark['total']}_round_{d}"
        done = log.committed(name)
        if done is not None:
            return done
        path = log.new_folder(name)
        found.write.parquet(path)
        return log.commit(name, path)

    def read_reached() -> DataFrame:
        return spark.read.schema(schema).parquet(*rounds)

    level0 = (start.join(current, "url")
                   .select("url", "page_id", F.lit(0).alias("depth")))
    rounds.append(run_round(0, level0))
    depth = 0
    total = new_count = spark.read.parquet(rounds[-1]).count()
    while depth < max_depth and new_count > 0 and total < budget:
        nxt = depth + 1
        frontier = spark.read.parquet(rounds[-1]).select("url")
        found = (frontier.join(edges, "url")
                         .select(F.col("target").alias("url")).distinct()
                         .join(read_reached().select("url"), "url", "left_anti")
                         .join(current, "url")
                         .select("url", "page_id", F.lit(nxt).alias("depth")))
        rounds.append(run_round(nxt, found))
        new_count = spark.read.parquet(rounds[-1]).count()
        total += new_count
        depth = nxt
    if total <= budget:
        return read_reached()
    last = spark.read.schema(schema).parquet(rounds.pop())
    within = last.orderBy("url").limit(max(0, budget - (total - new_count)))
    return read_reached().unionByName(within) if rounds else within


def quality_by_host(pages: DataFrame) -> DataFrame:
    """Per host, how many pages there are and how many lack a heading, a date or a comment count.

    The host of a url without ``://`` is null.  Dates and comments are counted
    over valid articles only.
    """
    host = F.when(F.contains("url", F.lit("://")), F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)))
    fields = page_fields(pages, carry=["url", "fetched_at"], fields=["title", "date", "comments_num"])
    valid = F.coalesce(is_crawlable("url"), F.lit(False)) & valid_title("title")
    return fields.groupBy(host.alias("host")).agg(
        F.count("*").alias("n_pages"),
        F.count_if(F.col("title").isNull()).alias("n_no_heading"),
        F.count_if(valid).alias("n_articles"),
        F.count_if(valid & (F.col("date").isNull() | (F.col("date") == "NULL"))).alias("n_no_date"),
        F.count_if(valid & F.col("comments_num").isNull()).alias("n_bad_comments"),
        F.max("fetched_at").alias("last_fetched"))


def article_versions(articles: DataFrame) -> DataFrame:
    """Runs of equal fetches per link, each with the time span in which it was current.

    ``articles`` holds one row per fetch with ``fetched_at`` and is read twice:
    runs are found on digests of the content, and texts join the first page of
    each run, so no sort carries texts.
    """
    content = ["title", "text", "img_count", "categories", "date", "comments_num"]
    fetches = articles.select("link", "page_id", "fetched_at",
                              F.sha2(F.to_json(F.struct(*content)), 256).alias("digest"))
    by_time = Window.partitionBy("link").orderBy("fetched_at", "page_id")
    changed = F.coalesce(F.lag("digest").over(by_time) != F.col("digest"), F.lit(True))
    runs = (fetches.withColumn("changed", changed.cast("int"))
                   .withColumn("version", F.sum("changed").over(by_time).cast("int"))
                   .groupBy("link", "version")
                   .agg(F.min(F.struct("fetched_at", "page_id")).alias("first"), F.count("*").alias("n_fetches")))
    spans = runs.select("link", "version", F.col("first.page_id").alias("page_id"),
                        F.col("first.fetched_at").alias("valid_from"),
                        F.lead("first.fetched_at").over(Window.partitionBy("link").orderBy("version")).alias("valid_to"),
                        "n_fetches")
    return spans.join(articles.select("page_id", *content), "page_id").select(*spans.columns, *content)


def versions_at(links: DataFrame, versions: DataFrame) -> DataFrame:
    """The version of the page behind each link that was current at the link's ``fetched_at``.

    ``versions`` is as :func:`article_versions` gives it; at most one version of
    a page is current at a time.  Links without one keep their row.  The join is
    by address, so Spark splits an address that very many links share.
    """
    spans = versions.select(F.col("link").alias("href"), "version", "valid_from", "valid_to", "title")
    current = (links["href"] == spans["href"]) & (spans["valid_from"] <= links["fetched_at"]) & (
        spans["valid_to"].isNull() | (links["fetched_at"] < spans["valid_to"]))
    return links.join(spans, current, "left").select(links["*"], "version", "valid_from", "title")
