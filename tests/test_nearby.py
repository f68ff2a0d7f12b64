"""Nearest points against comparing all of them."""

import math
import random

from tidewater.operators import nearby
from tidewater.operators.nearby import EARTH_RADIUS, nearest_points


def apart(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return round(2 * EARTH_RADIUS * math.asin(math.sqrt(min(1, h))), 1)


def test_nearest_points_anywhere(spark):
    # A crowded place, neighbours across the date line and the pole, and a far one.
    places = ([(50.0, 14.0)] * 9 + [(50.0, 14.0 + i / 700) for i in range(1, 8)] + [(0.0, 179.9999), (0.0, -179.9999)]
              + [(89.9999, 0.0), (89.9999, 180.0), (-45.0, 10.0)])
    odd = [(None, 1.0), (math.nan, 1.0), (91.0, 1.0), (1.0, -181.0)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(places + odd)], "id long, lat double, lon double")
    got = {}
    for r in nearest_points(df, 3).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append((r["distance"], r["other"]))
    assert got == {i: sorted((apart(p, q), j) for j, q in enumerate(places) if j != i)[:3] for i, p in enumerate(places)}


def test_few_points(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 90.0)], "id long, lat double, lon double")
    assert [tuple(r)[:3] for r in nearest_points(df, 5).orderBy("id").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert nearest_points(df.limit(0), 5).count() == 0


def test_crowded_points_are_compared_with_few(spark):
    """A table ten times as dense takes a shorter reach, not more comparisons for each point."""
    random.seed(2)
    places = [(50 + random.randrange(1000) / 1e6, 14 + random.randrange(1000) / 1e6) for _ in range(1500)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id long, lat double, lon double")
    space = nearby._in_space(df).cache()
    reach = nearby._first_reach(space, 100.0, 20)
    others = space.select(*nearby._cube(2 * reach))
    assert nearby._within_reach(space, reach).join(others, ["cx", "cy", "cz"]).count() < 200 * len(places)
    got = {}
    for r in nearest_points(df, 5).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append((r["distance"], r["other"]))
    assert {*got} == {*range(len(places))}
    for i in range(0, len(places), 25):
        assert got[i] == sorted((apart(places[i], q), j) for j, q in enumerate(places) if j != i)[:5]
