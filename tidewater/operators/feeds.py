"""Delimited text feeds: parsing with quarantine, and keyed aggregates over them.

Parsing keeps every line: the parsed table holds the valid lines and a
quarantine table holds the rest with the reason, so that nothing is lost
silently and a bad line never fails the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import trim_ws

_INT_RE = r"^[+-]?[0-9]+$"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _fields(value: Column, sep: str = ",") -> Column:
    """Fields split on ``sep``, each with surrounding white space removed."""
    return F.transform(F.split(value, re.escape(sep)), trim_ws)


def once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed once per row.

    The optimizer inlines a projected expression into every later reference
    (several filter and projection terms here), which would repeat the split
    each time; a one-element generator is evaluated exactly once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def split_checked(typed: DataFrame, valid_cols: list, bad_cols: list) -> tuple[DataFrame, DataFrame]:
    """(rows without a ``reason``, rows with one), each with its own columns."""
    valid = typed.filter(F.col("reason").isNull()).select(*valid_cols)
    bad = typed.filter(F.col("reason").isNotNull()).select(*bad_cols)
    return valid, bad


WEATHER_COLUMNS = ["line_no", "station", "obs_date", "entry_type", "value"]
PURCHASE_COLUMNS = ["line_no", "customer_id", "item_id", "price"]
QUARANTINE_COLUMNS = ["line_no", "value", "reason"]


def parse_weather(lines: DataFrame, key: str = "line_no", value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split ``STATION,YYYYMMDD,TYPE,VALUE,...`` lines into (valid, quarantine)."""
    return split_checked(check_weather(lines, key, value),
                         [key, "station", "obs_date", "entry_type", F.col("value_tenths").alias("value")],
                         [key, value, "reason"])


def check_weather(lines: DataFrame, key: str = "line_no", value: str = "value") -> DataFrame:
    """Weather lines with their typed fields and a ``reason`` (NULL when the line is valid).

    Valid lines have at least 4 comma-separated fields (trimmed), a real
    calendar date in field 1, a non-empty type in field 2 and an integer (tenths)
    in field 3.
    """
    staged = once(lines.select(key, value), "_f", _fields(F.col(value)))
    n = F.size("_f")
    date_text = F.get("_f", 1)
    obs_date = F.when(date_text.rlike(r"^[0-9]{8}$"), F.try_to_date(date_text, "yyyyMMdd"))
    reading = F.when(F.get("_f", 3).rlike(_INT_RE), F.get("_f", 3).try_cast("long"))
    reason = (F.when(F.col(value).isNull(), F.lit("null line"))
               .when(n < 4, F.lit("fewer than 4 fields"))
               .when(obs_date.isNull(), F.lit("bad date"))
               .when(F.get("_f", 2) == "", F.lit("empty type"))
               .when(reading.isNull(), F.lit("bad value")))
    return staged.select(key, value, reason.alias("reason"),
                         F.get("_f", 0).alias("station"), obs_date.alias("obs_date"),
                         F.get("_f", 2).alias("entry_type"), reading.alias("value_tenths"))


def parse_purchases(lines: DataFrame, key: str = "line_no", value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split ``customer_id,item_id,price`` lines into (valid, quarantine)."""
    return split_checked(check_purchases(lines, key, value), [key, "customer_id", "item_id", "price"],
                         [key, value, "reason"])


def check_purchases(lines: DataFrame, key: str = "line_no", value: str = "value") -> DataFrame:
    """Purchase lines with their typed fields and a ``reason`` (NULL when the line is valid).

    Valid lines have exactly 3 fields (trimmed): two integers and a signed
    decimal; the price is rounded half up to 2 places as ``decimal(18,2)``.
    """
    staged = once(lines.select(key, value), "_f", _fields(F.col(value)))
    cust = F.when(F.get("_f", 0).rlike(_INT_RE), F.get("_f", 0).try_cast("long"))
    item = F.when(F.get("_f", 1).rlike(_INT_RE), F.get("_f", 1).try_cast("long"))
    raw_price = F.when(F.get("_f", 2).rlike(_DECIMAL_RE), F.get("_f", 2).try_cast("decimal(38,18)"))
    price = F.round(raw_price, 2).try_cast("decimal(18,2)")
    reason = (F.when(F.col(value).isNull(), F.lit("null line"))
               .when(F.size("_f") != 3, F.lit("not 3 fields"))
               .when(cust.isNull(), F.lit("bad customer id"))
               .when(item.isNull(), F.lit("bad item id"))
               .when(price.isNull(), F.lit("bad price")))
    return staged.select(key, value, reason.alias("reason"), cust.alias("customer_id"),
                         item.alias("item_id"), price.alias("price"))


def max_reading(readings: DataFrame, key: str = "station", kind: str = "TMAX",
                scale: float = 0.1, out: str = "max_temp") -> DataFrame:
    """Highest reading per key among rows whose type contains ``kind``, times ``scale``."""
    return (readings.filter(F.col("entry_type").contains(kind))
                    .groupBy(key)
                    .agg((F.max("value").cast("double") * F.lit(scale)).alias(out)))


def total_by_key(df: DataFrame, key: str, amount: str, out: str = "total_spent") -> DataFrame:
    """Exact decimal sum of ``amount`` per key, highest first (ties by key)."""
    return (df.groupBy(key)
              .agg(F.sum(amount).cast("decimal(18,2)").alias(out))
              .orderBy(F.col(out).desc(), F.col(key).asc()))


def average_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of non-NULL ``value`` per non-NULL key, by key ascending."""
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.avg(F.col(value).cast("double")).alias(out))
              .orderBy(key))


def format_readings(df: DataFrame, key: str, value: str, digits: int = 2) -> DataFrame:
    """Printable lines ``'<key>\t<value with digits decimals>C'``."""
    return df.select(F.format_string(f"%s\t%.{digits}fC", F.col(key), F.col(value)).alias("line"))


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Mean high and low in degrees and total precipitation in millimetres per station and month.

    ``month`` is its first day.  Readings are in tenths; a measure without
    readings in a month is null, and months without any get no row.
    """
    def tenths(kind: str) -> Column:
        return F.when(F.col("entry_type").contains(kind), F.col("value"))

    return (readings.filter(F.coalesce(*map(tenths, ("TMAX", "TMIN", "PRCP"))).isNotNull())
                    .groupBy("station", F.trunc("obs_date", "month").alias("month"))
                    .agg((F.avg(tenths("TMAX")) / 10).alias("mean_high"),
                         (F.avg(tenths("TMIN")) / 10).alias("mean_low"),
                         (F.sum(tenths("PRCP")) / 10).alias("precipitation")))


def reading_counts(readings: DataFrame) -> DataFrame:
    """How often each station reported each value in each month.

    Counts of different months, or of parts of one, add up, and hold all that
    quartiles need: at most one row per value that a station can report.
    """
    return readings.groupBy("station", F.trunc("obs_date", "month").alias("month"), "value").agg(F.count("*").alias("n"))


def _season(date: str) -> Column:
    """0 for December to February, 1 for March to May, and so on."""
    return F.floor(F.month(date) % 12 / 3).cast("int").alias("season")


def seasonal_quartiles(counts: DataFrame) -> DataFrame:
    """First and third quartile per station and season, all years together, from :func:`reading_counts`."""
    values = counts.groupBy("station", _season("month"), "value").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("station", "season")
    placed = values.select("station", "season", "value", F.sum("n").over(group.orderBy("value")).alias("upto"),
                           F.sum("n").over(group).alias("all"))

    def quartile(share: float) -> Column:
        return F.min(F.when(F.col("upto") >= share * F.col("all"), F.col("value")))

    return placed.groupBy("station", "season").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))


def unusual_readings(readings: DataFrame, counts: DataFrame) -> DataFrame:
    """Readings more than one and a half interquartile ranges outside their station's quartiles of the season."""
    margin = 1.5 * (F.col("q3") - F.col("q1"))
    return (readings.withColumn("season", _season("obs_date")).join(seasonal_quartiles(counts), ["station", "season"])
                    .filter((F.col("value") < F.col("q1") - margin) | (F.col("value") > F.col("q3") + margin))
                    .select("line_no", "station", "obs_date", "value", "q1", "q3"))
