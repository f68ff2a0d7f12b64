"""Jobs over stored web pages ``web_pages(page_id, url, fetched_at, html)``:
article extraction, links, the crawl frontier, reachability and upserts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import articles as art
from tidewater.operators import graph as gr
from tidewater.operators import pages as pg
from tidewater.session import checkpointed, limit_arrow_batches, use_utc, work_path
from tidewater.sources import load_table, write_articles_json
from tidewater.sources.files import read_articles_json
from tidewater.sources.commits import CommitLog

UPSERT_CUTOFF = "2023-04-01 00:00:00"

ARTICLE_JSON_SCHEMA = ("page_id bigint, title string, text string, img_count int, categories array<string>, "
                       "date string, comments_num int, link string")


def _pages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    limit_arrow_batches(spark)
    return load_table(spark, base, "web_pages")


def pages_to_articles(spark: SparkSession, base: str) -> DataFrame:
    """One article per valid page, written as JSON Lines with non-ASCII text kept."""
    articles = pg.extract_articles(_pages(spark, base))
    out = work_path(spark, "articles_json")
    write_articles_json(articles, out)
    return read_articles_json(spark, out, schema=ARTICLE_JSON_SCHEMA)


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """Distinct art-link hrefs per stored page."""
    return pg.page_links(_pages(spark, base))


def link_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Crawlable hrefs that are not stored yet, with the number of pages citing each."""
    pages = _pages(spark, base)
    return pg.link_frontier(pg.page_links(pages), pages)


def crawl_year_report(spark: SparkSession, base: str) -> DataFrame:
    """Pages to articles, dedup by title (first page id), then articles per UTC year.

    Writes the extracted article table and the yearly counts; the counts are
    read back from what was written.
    """
    out = work_path(spark, "crawl_year_report")
    extracted = pg.extract_articles(_pages(spark, base))
    extracted.write.parquet(os.path.join(out, "articles"))
    stored = spark.read.parquet(os.path.join(out, "articles"))
    dedup = art.dedup_first(stored, "title", "page_id")
    yearly = art.count_by_year(art.normalize_articles(dedup))
    yearly.write.parquet(os.path.join(out, "yearly"))
    return spark.read.parquet(os.path.join(out, "yearly"))


def reachable_pages(spark: SparkSession, base: str, seeds: list[str] | None = None, max_depth: int = 3,
                    budget: int = 150000, state_dir: str | None = None) -> DataFrame:
    """Breadth-first crawl over stored pages from the seeds (default: the 20 smallest urls).

    Each round is persisted in ``state_dir`` (a fresh folder by default), so a
    stopped crawl resumes from its last complete round.
    """
    pages = _pages(spark, base)
    if seeds is None:
        seed_df = pages.select("url").distinct().orderBy("url").limit(20)
    else:
        seed_df = spark.createDataFrame([(s,) for s in seeds], "url string")
    state = state_dir or work_path(spark, "crawl")
    log = CommitLog(spark, state)
    # The current pages and the link graph (parsed from HTML once) are kept
    # for all rounds.
    current = spark.read.parquet(log.write_once("current_pages", pg.current_pages(pages)))
    edges = spark.read.parquet(log.write_once("link_graph", pg.link_edges(pages, current)))
    return pg.reachable_pages(current, edges, seed_df, state, max_depth, budget)


def upsert_articles_by_link(spark: SparkSession, base: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Articles of pages fetched before the cutoff form the stored table; later pages
    arrive as a batch and are merged by link (newest fetch wins).

    The stored and merged tables are written as new versions below the shared
    checkpoint folder; the merged version is returned.
    """
    out = work_path(spark, "article_versions")
    extracted = pg.extract_articles(_pages(spark, base), keep=["fetched_at"])
    extracted.write.parquet(os.path.join(out, "extracted"))
    rows = spark.read.parquet(os.path.join(out, "extracted"))
    before = F.col("fetched_at") < F.lit(cutoff).cast("timestamp")
    stored = pg.latest_per_key(rows.filter(before), "link")
    stored.write.parquet(os.path.join(out, "v1"))
    merged = pg.upsert_by_link(spark.read.parquet(os.path.join(out, "v1")), rows.filter(~before))
    merged.write.parquet(os.path.join(out, "v2"))
    return spark.read.parquet(os.path.join(out, "v2")).select(
        "link", "page_id", "fetched_at", "title", "text", "img_count", "categories", "date", "comments_num")


def crawl_quality_by_host(spark: SparkSession, base: str) -> DataFrame:
    """Per host, how many stored pages yield a usable article."""
    return pg.quality_by_host(_pages(spark, base))


def article_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each article with the time span in which it was current, written as a table."""
    out = work_path(spark, "article_history")
    pg.extract_articles(_pages(spark, base), keep=["fetched_at"]).write.parquet(os.path.join(out, "fetches"))
    versions = pg.article_versions(spark.read.parquet(os.path.join(out, "fetches")))
    versions.write.parquet(os.path.join(out, "versions"))
    return spark.read.parquet(os.path.join(out, "versions"))


def _stored_links(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Current pages, and the links ``(src, dst)`` between their urls but for links to themselves."""
    current, edges = pg.link_graph(_pages(spark, base))
    return current, checkpointed(edges.filter("url != target").selectExpr("url AS src", "target AS dst"))


def reachable_pages_from_hub(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Pages that each crawl round reaches from the ``k`` stored pages that most others link to."""
    links = _stored_links(spark, base)[1]
    hubs = (links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n"))
                 .orderBy(F.desc("n"), "id").limit(k).select("id"))
    per_depth = gr.steps_from(links, hubs).groupBy(F.col("steps").alias("depth")).agg(F.count("*").alias("n_pages"))
    # One row per depth.
    return per_depth.withColumn("n_total", F.sum("n_pages").over(Window.orderBy("depth")))


def rank_pages_by_links(spark: SparkSession, base: str, damping: float = 0.85) -> DataFrame:
    """Importance of every stored page by the links from others, one on average."""
    current, links = _stored_links(spark, base)
    ranked = gr.link_importance(current.select(F.col("url").alias("id")), links, damping)
    linking = links.groupBy(F.col("dst").alias("url")).agg(F.count("*").alias("n_linking"))
    return (current.join(ranked.withColumnRenamed("id", "url"), "url").join(linking, "url", "left")
                   .select("url", "page_id", F.coalesce("n_linking", F.lit(0).cast("long")).alias("n_linking"), "importance"))


def linked_article_versions(spark: SparkSession, base: str) -> DataFrame:
    """What each link referred to when it was collected: the version of its article current at that time."""
    out = work_path(spark, "linked_versions")
    fields = pg.page_fields(_pages(spark, base), carry=["page_id", "url", "fetched_at"])
    fields.write.parquet(os.path.join(out, "pages"))
    parsed = spark.read.schema(fields.schema).parquet(os.path.join(out, "pages"))
    links = parsed.select("page_id", F.explode("links").alias("href"), "fetched_at")
    return pg.versions_at(links, pg.article_versions(pg.valid_articles(parsed, ["fetched_at"])))
