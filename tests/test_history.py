"""Jobs over time: sessions, busiest periods, versions behind links, summaries that grow."""

import datetime as dt

from tidewater.operators import graph as gr
from tidewater.operators import pages as pg
from tidewater.operators import ratings as rt
from tidewater.plans import feeds, web
from tidewater.sources.tables import SCHEMAS


def test_sessions_end_after_more_than_the_gap(spark):
    times = [7, 7, 107, 206, 307, 407, 900]
    df = spark.createDataFrame([(1, i % 2, 5, t) for i, t in enumerate(times)], SCHEMAS["movie_ratings"])
    rows = rt.rating_sessions(df, 100).orderBy("session").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 7, 206, 4, 2), (1, 2, 307, 407, 2, 2), (1, 3, 900, 900, 1, 1)]


def test_busiest_period_may_start_anywhere(spark):
    times = [-3, 5, 9, 11, 14, 15, 15, 30, 31, 32, 33, 39]
    df = spark.createDataFrame([(1, 2, i % 5 + 1, t) for i, t in enumerate(times)], SCHEMAS["movie_ratings"])
    row = rt.busiest_period(df, 10).first()
    held = {s: [i % 5 + 1 for i, t in enumerate(times) if s <= t < s + 10] for s in times}
    start = min(held, key=lambda s: (-len(held[s]), s))
    assert tuple(row) == (2, start, len(held[start]), sum(held[start]) / len(held[start]), len(times))


def test_closeness_of_a_hub(spark):
    pairs = [(0, i) for i in range(1, 40)] + [(1, 2), (2, 3), (1, 3), (50, 51)]
    links = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src long, dst long")
    rows = {r["id"]: tuple(r)[1:] for r in gr.closeness(links).collect()}
    assert rows == {0: (39, 3, 3 / 741), **{i: (3, 3, 1.0) for i in (1, 2, 3)}}


def test_versions_behind_links(spark, sf001):
    got = web.linked_article_versions(spark, sf001).collect()
    versions = {}
    for v in web.article_versions(spark, sf001).collect():
        versions.setdefault(v["link"], []).append(v)
    fetched = {r["page_id"]: r["fetched_at"] for r in spark.read.parquet(f"{sf001}/web_pages.parquet").collect()}
    expected = []
    for link in web.page_links(spark, sf001).collect():
        at = fetched[link["page_id"]]
        now = [v for v in versions.get(link["href"], [])
               if v["valid_from"] <= at and (v["valid_to"] is None or at < v["valid_to"])]
        assert len(now) <= 1
        found = (now[0]["version"], now[0]["valid_from"], now[0]["title"]) if now else (None, None, None)
        expected.append((link["page_id"], link["href"], at, *found))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert any(row[3] for row in expected)


def test_versions_change_at_the_very_moment(spark):
    day = [dt.datetime(2022, 1, d) for d in range(1, 6)]
    versions = spark.createDataFrame(
        [("x", 1, day[1], day[2], "old"), ("x", 2, day[2], day[2], "never"), ("x", 3, day[2], None, "new")],
        "link string, version int, valid_from timestamp, valid_to timestamp, title string")
    links = spark.createDataFrame([(i, "x", at) for i, at in enumerate(day)],
                                  "page_id long, href string, fetched_at timestamp")
    rows = pg.versions_at(links, versions).orderBy("page_id").collect()
    assert [r["title"] for r in rows] == [None, "old", "new", "new", "new"]


def test_new_readings_use_stored_counts(spark, scratch):
    def lines(first, month, values):
        rows = [(first + i, f"S1,2020{month:02}{i % 28 + 1:02},TMAX,{v},,,E,") for i, v in enumerate(values)]
        return spark.createDataFrame(rows, SCHEMAS["weather_lines"])

    assert feeds.take_in_readings(spark, lines(0, 6, range(200, 300)), scratch, "june").count() == 0
    july = lines(1000, 7, [900, 250, "broken"])
    for _ in range(2):  # a repeated delivery counts once
        rows = feeds.take_in_readings(spark, july, scratch, "july").collect()
        assert [(r["line_no"], r["q1"], r["q3"]) for r in rows] == [(1000, 225, 275)]
