"""Parsing of made-up weather and purchase lines, with the odd lines quarantined."""

import datetime as dt
from decimal import Decimal

import pytest

from tidewater.operators import feeds


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), "line_no long, value string")


def test_weather_lines(spark):
    df = lines(spark, [
        "ST1,20190810,TMAX,57,,,E,",
        " ST1 , 20190811 ,TMAX, -12 ,,,E,",
        "ST2,20190230,TMAX,10,,,E,",      # not a real date
        "ST2,2019081,TMAX,10,,,E,",       # not 8 digits
        "ST2,20190810,,10",               # empty type
        "ST2,20190810,PRCP,n/a,,,E,",     # not a number
        "ST2,20190810",                   # two fields
        "ST3,20190810,TMAX,+7",
        None,
    ])
    valid, bad = feeds.parse_weather(df)
    got = {r["line_no"]: (r["station"], r["obs_date"], r["entry_type"], r["value"]) for r in valid.collect()}
    assert got == {1: ("ST1", dt.date(2019, 8, 10), "TMAX", 57),
                   2: ("ST1", dt.date(2019, 8, 11), "TMAX", -12),
                   8: ("ST3", dt.date(2019, 8, 10), "TMAX", 7)}
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 4, 5, 6, 7, 9]
    top = {r["station"]: r["max_temp"] for r in feeds.max_reading(valid).collect()}
    assert top.keys() == {"ST1", "ST3"}
    assert top["ST1"] == pytest.approx(5.7) and top["ST3"] == pytest.approx(0.7)


def test_purchase_lines(spark):
    df = lines(spark, [
        "1,10,9.46",
        "1,10,9.46",            # repeated text counts twice
        "2, 11 ,-3.50",         # refund
        "3,12,1.005",           # rounds half up
        "3,12,12.34 Kč",        # currency suffix
        "4,13",                 # short line
        "5,14,1.2,3",           # four fields
        "x,15,1.00",            # bad id
    ])
    valid, bad = feeds.parse_purchases(df)
    got = sorted((r["line_no"], r["customer_id"], r["item_id"], r["price"]) for r in valid.collect())
    assert got == [(1, 1, 10, Decimal("9.46")), (2, 1, 10, Decimal("9.46")), (3, 2, 11, Decimal("-3.50")),
                   (4, 3, 12, Decimal("1.01"))]
    assert sorted(r["line_no"] for r in bad.collect()) == [5, 6, 7, 8]
    totals = [(r["customer_id"], r["total_spent"]) for r in feeds.total_by_key(valid, "customer_id", "price").collect()]
    assert totals == [(1, Decimal("18.92")), (3, Decimal("1.01")), (2, Decimal("-3.50"))]
