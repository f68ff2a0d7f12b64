"""Searches, importance and article history on small made-up links and pages, and on stored pages."""

import collections
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import graph as gr
from tidewater.operators import pages as pg
from tidewater.plans import web

LINKS = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 3), (6, 7), (7, 6)]


def walk(links, starts):
    """Breadth-first search in plain Python."""
    out, queue = dict.fromkeys(starts, 0), collections.deque(starts)
    while queue:
        a = queue.popleft()
        for b in sorted(b for x, b in links if x == a):
            if b not in out:
                out[b] = out[a] + 1
                queue.append(b)
    return out


def solved(ids, links, damping=0.85):
    """Importance as the solution of its linear equations."""
    place = {v: i for i, v in enumerate(ids)}
    fanout = collections.Counter(a for a, _ in links)
    share = np.zeros((len(ids), len(ids)))
    for a, b in links:
        share[place[b], place[a]] = 1 / fanout[a]
    share[:, [place[v] for v in ids if not fanout[v]]] = 1 / len(ids)
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - damping * share, np.full(len(ids), 1 - damping))))


@pytest.mark.parametrize("starts", [[1], [5, 6], [4], []])
def test_steps_from(spark, starts):
    links = spark.createDataFrame(LINKS, "src long, dst long")
    start = spark.createDataFrame([(s,) for s in starts], "id long")
    assert {r["id"]: r["steps"] for r in gr.steps_from(links, start).collect()} == walk(LINKS, starts)


def test_importance_solves_its_equations(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 9)], "id long")
    got = {r["id"]: r["importance"] for r in
           gr.link_importance(ids, spark.createDataFrame(LINKS, "src long, dst long")).collect()}
    assert got == pytest.approx(solved(list(range(1, 9)), LINKS), rel=1e-3)


def test_importance_without_ids_or_links(spark):
    links = spark.createDataFrame([], "src long, dst long")
    assert gr.link_importance(spark.createDataFrame([], "id long"), links).collect() == []
    alone = gr.link_importance(spark.createDataFrame([(1,), (2,)], "id long"), links).collect()
    assert [r["importance"] for r in alone] == pytest.approx([1.0, 1.0])


def test_stored_pages_by_links(spark, sf001):
    current, edges = pg.link_graph(web._pages(spark, sf001))
    urls = [r["url"] for r in current.collect()]
    links = [(r["url"], r["target"]) for r in edges.collect() if r["url"] != r["target"]]
    linking = collections.Counter(b for _, b in links)
    ranked = web.rank_pages_by_links(spark, sf001).collect()
    assert {r["url"]: r["importance"] for r in ranked} == pytest.approx(solved(urls, links), rel=1e-3)
    assert {r["url"]: r["n_linking"] for r in ranked} == {u: linking[u] for u in urls}
    hubs = sorted(linking, key=lambda u: (-linking[u], u))[:20]
    per_depth = collections.Counter(walk(links, hubs).values())
    got = web.reachable_pages_from_hub(spark, sf001).orderBy("depth").collect()
    assert [(r["depth"], r["n_pages"]) for r in got] == sorted(per_depth.items())
    assert got[-1]["n_total"] == sum(per_depth.values())


def test_article_versions(spark):
    def at(day):
        return dt.datetime(2023, 1, day)

    # Made-up fetches: B returns to its first text, C has nulls that stay equal.
    rows = [(1, "a", at(1), "A", "x", 0), (2, "a", at(2), "A", "x", 0), (3, "a", at(3), "A", "X", 0),
            (5, "b", at(2), "B", "y", 1), (4, "b", at(2), "B", "x", 1), (6, "b", at(5), "B", "x", 1),
            (7, "c", at(1), "C", "", None), (8, "c", at(2), "C", "", None)]
    fetches = spark.createDataFrame(rows, "page_id long, link string, fetched_at timestamp, title string, "
                                          "text string, comments_num int")
    fetches = fetches.withColumns({"img_count": F.lit(0), "categories": F.array(F.lit("k")),
                                   "date": F.lit(None).cast("string")})
    got = pg.article_versions(fetches).orderBy("link", "version").collect()
    assert [tuple(r)[:6] + (r["text"],) for r in got] == [
        ("a", 1, 1, at(1), at(3), 2, "x"), ("a", 2, 3, at(3), None, 1, "X"),
        ("b", 1, 4, at(2), at(2), 1, "x"), ("b", 2, 5, at(2), at(5), 1, "y"), ("b", 3, 6, at(5), None, 1, "x"),
        ("c", 1, 7, at(1), None, 2, "")]


def test_current_versions_are_the_upserted_articles(spark, sf001):
    versions = web.article_versions(spark, sf001).filter("valid_to IS NULL")
    columns = ["link", "title", "text", "img_count", "categories", "date", "comments_num"]
    merged = web.upsert_articles_by_link(spark, sf001).select(*columns)
    assert sorted(map(repr, versions.select(*columns).collect())) == sorted(map(repr, merged.collect()))


def test_quality_by_host(spark):
    html = "<html>{}<p>x</p></html>"
    day = dt.datetime(2023, 1, 1)
    rows = [(1, "http://A.test/x", day, html.format("<h1>T</h1>")), (2, "http://a.test?x", day, html.format("")),
            (3, "ftp://a.test#x", day, html.format("<h1>T</h1>")), (4, "nowhere", day, html.format("<h1>T</h1>")),
            (5, "https://b.test", day, html.format("<h1>Example Domain</h1>"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")
    got = {r["host"]: tuple(r)[1:5] for r in pg.quality_by_host(pages).collect()}
    assert got == {"a.test": (3, 1, 1, 1), None: (1, 0, 0, 0), "b.test": (1, 0, 0, 0)}
