"""Pages to articles, links, frontier, crawl and upserts on small made-up pages."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import pages as pg

SCHEMA = "page_id long, url string, fetched_at timestamp, html string"
T0 = dt.datetime(2023, 1, 1)


def page(title, links=(), body="<p>x</p>"):
    anchors = "".join(f"<a class='art-link' href='{h}'>l</a>" for h in links)
    head = f"<h1>{title}</h1>" if title is not None else ""
    return f"<html><body>{head}{body}{anchors}</body></html>"


@pytest.fixture()
def pages(spark):
    u = "https://n.test/"
    rows = [
        (1, u + "a", T0, page("A", [u + "b", u + "c", "/rel", "javascript:void(0)", u + "missing"])),
        (2, u + "b", T0, page("B", [u + "d", u + "a"])),
        (3, u + "c", T0, page(None, [u + "e"])),                  # no h1: not expanded
        (4, u + "d", T0, page("D", [u + "f"])),
        (5, u + "e", T0, page("E")),
        (6, u + "f", T0, page("F", [u + "g"])),
        (7, u + "g", T0, page("Example Domain", [u + "h"])),      # placeholder: not expanded
        (8, u + "h", T0, page("H")),
        (9, u + "b", T0 + dt.timedelta(days=1), page("B2", [u + "e"])),  # re-fetched b
        (10, "ftp://n.test/z", T0, page("Z")),                    # not crawlable
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_extract_articles_validity(pages):
    got = {r["page_id"]: r["title"] for r in pg.extract_articles(pages).collect()}
    assert got == {1: "A", 2: "B", 4: "D", 5: "E", 6: "F", 8: "H", 9: "B2"}


def test_page_links_and_frontier(pages):
    links = pg.page_links(pages)
    assert links.filter("page_id = 1").count() == 5
    frontier = {r["href"]: r["n_pages"] for r in pg.link_frontier(links, pages).collect()}
    assert frontier == {"https://n.test/missing": 1}


def brute_bfs(pages_rows, seeds, max_depth, budget):
    from tidewater.operators.html_fields import extract_fields
    latest = {}
    for pid, url, ts, html in pages_rows:
        if url not in latest or (ts, pid) > (latest[url][1], latest[url][0]):
            latest[url] = (pid, ts, html)
    depth = {s: 0 for s in sorted(seeds) if s in latest}
    frontier = sorted(depth)
    d = 0
    while frontier and d < max_depth and len(depth) < budget:
        found = set()
        for url in frontier:
            f = extract_fields(latest[url][2])
            if not url.startswith("http") or f["title"] is None or f["title"] == "Example Domain":
                continue
            for h in f["links"]:
                if h.startswith("http") and h in latest and h not in depth:
                    found.add(h)
        new = sorted(found)[: budget - len(depth)]
        d += 1
        for h in new:
            depth[h] = d
        frontier = new
    return {u: (latest[u][0], dd) for u, dd in depth.items()}


@pytest.mark.parametrize("max_depth,budget", [(3, 150000), (10, 150000), (10, 4), (1, 150000)])
def test_crawl_matches_brute_force(spark, pages, scratch, max_depth, budget):
    current, edges = pg.link_graph(pages)
    seeds = spark.createDataFrame([("https://n.test/a",)], "url string")
    got = pg.reachable_pages(current, edges, seeds, scratch + "/state", max_depth, budget)
    got = {r["url"]: (r["page_id"], r["depth"]) for r in got.collect()}
    assert got == brute_bfs([tuple(r) for r in pages.collect()], ["https://n.test/a"], max_depth, budget)


def test_crawl_resumes_from_state(spark, pages, scratch):
    current, edges = pg.link_graph(pages)
    seeds = spark.createDataFrame([("https://n.test/a",)], "url string")
    first = pg.reachable_pages(current, edges, seeds, scratch + "/state", 1, 150000).count()
    resumed = pg.reachable_pages(current, edges, seeds, scratch + "/state", 10, 150000)
    expected = brute_bfs([tuple(r) for r in pages.collect()], ["https://n.test/a"], 10, 150000)
    assert first == 3
    assert {r["url"]: (r["page_id"], r["depth"]) for r in resumed.collect()} == expected


def test_stopped_crawl_continues_with_a_larger_budget(spark, pages, scratch):
    current, edges = pg.link_graph(pages)
    rows = [tuple(r) for r in pages.collect()]

    def crawl(seed, budget):
        seeds = spark.createDataFrame([(seed,)], "url string")
        found = pg.reachable_pages(current, edges, seeds, scratch + "/state", 10, budget).collect()
        assert {r["url"]: (r["page_id"], r["depth"]) for r in found} == brute_bfs(rows, [seed], 10, budget)

    crawl("https://n.test/a", 2)
    crawl("https://n.test/a", 150000)
    crawl("https://n.test/d", 150000)


def test_upsert_is_idempotent_and_order_free(pages):
    arts = pg.extract_articles(pages, keep=["fetched_at"])
    early = arts.filter(F.col("fetched_at") < T0 + dt.timedelta(hours=1))
    late = arts.filter(F.col("fetched_at") >= T0 + dt.timedelta(hours=1))
    stored = pg.latest_per_key(early, "link")
    once = pg.upsert_by_link(stored, late)
    twice = pg.upsert_by_link(once, late)
    all_at_once = pg.latest_per_key(arts, "link")
    key = lambda df: sorted(tuple(r) for r in df.select("link", "page_id").collect())
    assert key(once) == key(twice) == key(all_at_once)
    assert dict(key(once))["https://n.test/b"] == 9


def test_crawl_year_report_against_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from tidewater.functions import parse_article_date
    from tidewater.operators.html_fields import extract_fields
    from tidewater.plans import web

    got = {r["year"]: r["n_articles"] for r in web.crawl_year_report(spark, sf001).collect()}
    pages = pq.read_table(f"{sf001}/web_pages.parquet", columns=["page_id", "url", "html"]).to_pylist()
    first_by_title = {}
    for p in sorted(pages, key=lambda p: p["page_id"]):
        if not p["url"].startswith("http"):
            continue
        f = extract_fields(p["html"])
        if f["title"] is None or f["title"] == "Example Domain":
            continue
        first_by_title.setdefault(f["title"], f["date"])
    dates = spark.createDataFrame([(d,) for d in first_by_title.values()], "d string")
    years = collections.Counter(r["y"] for r in dates.select(F.year(parse_article_date("d")).alias("y")).collect()
                                if r["y"] is not None)
    assert got == dict(years)


def test_links_and_frontier_on_tables_against_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from tidewater.operators.html_fields import extract_fields
    from tidewater.plans import web

    pages = pq.read_table(f"{sf001}/web_pages.parquet", columns=["page_id", "url", "html"]).to_pylist()
    links = {(p["page_id"], h) for p in pages for h in extract_fields(p["html"])["links"]}
    got = {(r["page_id"], r["href"]) for r in web.page_links(spark, sf001).collect()}
    assert got == links
    urls = {p["url"] for p in pages}
    frontier = collections.Counter(h for _, h in links if h.startswith("http") and h not in urls)
    got = {r["href"]: r["n_pages"] for r in web.link_frontier(spark, sf001).collect()}
    assert got == dict(frontier)


def test_articles_and_upsert_on_tables_against_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from tidewater.operators.html_fields import extract_fields
    from tidewater.plans import web

    pages = pq.read_table(f"{sf001}/web_pages.parquet").to_pylist()
    expected = {}
    for p in pages:
        f = extract_fields(p["html"])
        if p["url"].startswith("http") and f["title"] is not None and f["title"] != "Example Domain":
            expected[p["page_id"]] = (f["title"], f["text"], f["img_count"], tuple(f["categories"]), f["date"],
                                      f["comments_num"], p["url"], p["fetched_at"])
    got = {r["page_id"]: (r["title"], r["text"], r["img_count"], tuple(r["categories"]), r["date"],
                          r["comments_num"], r["link"]) for r in web.pages_to_articles(spark, sf001).collect()}
    assert got == {k: v[:7] for k, v in expected.items()}
    latest = {}
    for pid, v in expected.items():
        link, ts = v[6], v[7]
        if link not in latest or (ts, pid) > latest[link]:
            latest[link] = (ts, pid)
    merged = {r["link"]: r["page_id"] for r in web.upsert_articles_by_link(spark, sf001).collect()}
    assert merged == {link: pid for link, (_, pid) in latest.items()}


def test_crawl_on_tables_against_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from tidewater.plans import web

    rows = [(p["page_id"], p["url"], p["fetched_at"], p["html"])
            for p in pq.read_table(f"{sf001}/web_pages.parquet").to_pylist()]
    seeds = sorted({r[1] for r in rows})[:20]
    expected = brute_bfs(rows, seeds, 3, 150000)
    got = {r["url"]: (r["page_id"], r["depth"]) for r in web.reachable_pages(spark, sf001).collect()}
    assert got == expected
