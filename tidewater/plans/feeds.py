"""Jobs over raw delimited feeds (weather readings, purchases) and the friends table.

Parsing jobs write the typed table and a quarantine table of the lines that
did not parse (with the reason) below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import WHITESPACE_CLASS
from tidewater.operators import feeds
from tidewater.session import checkpointed, work_path
from tidewater.sources import load_table
from tidewater.sources.commits import CommitLog


def _write_checked(spark: SparkSession, name: str, checked: DataFrame,
                   valid_cols: list) -> tuple[DataFrame, DataFrame]:
    """Write checked lines once, partitioned into ``status=parsed`` and
    ``status=quarantine``; return both parts read back with their own columns."""
    out = work_path(spark, name)
    status = F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantine"))
    labelled = checked.withColumn("status", status)
    labelled.write.partitionBy("status").parquet(out)
    # Without rows no file is written, so the schema has to be given.
    stored = spark.read.schema(labelled.schema).parquet(out)
    parsed = stored.filter(F.col("status") == "parsed").select(*valid_cols)
    quarantine = stored.filter(F.col("status") == "quarantine").select(*feeds.QUARANTINE_COLUMNS)
    return parsed, quarantine


def _weather(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return _parse_weather(spark, load_table(spark, base, "weather_lines"))


def _parse_weather(spark: SparkSession, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = feeds.check_weather(lines)
    valid_cols = ["line_no", "station", "obs_date", "entry_type", F.col("value_tenths").alias("value")]
    return _write_checked(spark, "weather", checked, valid_cols)


def _purchases(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    checked = feeds.check_purchases(load_table(spark, base, "purchase_lines"))
    return _write_checked(spark, "purchases", checked, feeds.PURCHASE_COLUMNS)


def parse_weather_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed station readings from CSV lines; malformed lines go to quarantine."""
    return _weather(spark, base)[0]


_TRIM = f"lambda x: regexp_replace(x, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"

_WEATHER_FIELDS = f"""
f AS (SELECT line_no, value,
             list_transform(string_split(value, ','), {_TRIM}) AS p
      FROM weather_lines),
t AS (SELECT line_no, p[1] AS station, try_strptime(p[2], '%Y%m%d')::DATE AS obs_date, p[3] AS entry_type,
             CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS value,
             len(p) AS nf, p[2] AS d
      FROM f),
valid AS (SELECT line_no, station, obs_date, entry_type, value FROM t
          WHERE nf >= 4 AND regexp_full_match(d, '[0-9]{{8}}') AND obs_date IS NOT NULL
                AND entry_type <> '' AND value IS NOT NULL)
"""

PARSE_WEATHER_LINES_SQL = f"WITH {_WEATHER_FIELDS} SELECT * FROM valid"


def max_temperature_by_station(spark: SparkSession, base: str, report: bool = True) -> DataFrame:
    """Each station's highest TMAX reading in degrees; with ``report``, prints every
    station with its maximum to 2 decimals.

    Unparseable lines are written to a quarantine table.
    """
    result = checkpointed(feeds.max_reading(_weather(spark, base)[0], "station", "TMAX", 0.1))
    if report:
        print_station_maxima(result)
    return result


MAX_TEMPERATURE_BY_STATION_SQL = f"""
WITH {_WEATHER_FIELDS}
SELECT station, max(value)::DOUBLE * 0.1 AS max_temp FROM valid WHERE contains(entry_type, 'TMAX') GROUP BY station
"""


def parse_purchase_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed order lines (price rounded half up to cents); bad lines go to quarantine."""
    return _purchases(spark, base)[0]


_PURCHASE_FIELDS = f"""
f AS (SELECT line_no, list_transform(string_split(value, ','), {_TRIM}) AS p
      FROM purchase_lines),
valid AS (SELECT line_no, p[1]::BIGINT AS customer_id, p[2]::BIGINT AS item_id,
                 round(p[3]::DECIMAL(38,18), 2)::DECIMAL(18,2) AS price
          FROM f
          WHERE len(p) = 3 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
                AND regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
"""

PARSE_PURCHASE_LINES_SQL = f"WITH {_PURCHASE_FIELDS} SELECT * FROM valid"


def total_spent_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Exact spending per customer, highest first; unparseable lines are quarantined."""
    return feeds.total_by_key(_purchases(spark, base)[0], "customer_id", "price", "total_spent")


TOTAL_SPENT_BY_CUSTOMER_SQL = f"""
WITH {_PURCHASE_FIELDS}
SELECT customer_id, sum(price)::DECIMAL(18,2) AS total_spent FROM valid GROUP BY customer_id
ORDER BY total_spent DESC, customer_id
"""


def mean_friends_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Mean number of friends per age, by age."""
    return feeds.average_by_key(load_table(spark, base, "friends"), "age", "friends", "mean_friends")


MEAN_FRIENDS_BY_AGE_SQL = """
SELECT age, avg(friends)::DOUBLE AS mean_friends FROM friends WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""


def print_station_maxima(df: DataFrame) -> None:
    """Print ``station<TAB>temperatureC`` lines with 2 decimals, streamed to the driver
    one partition at a time."""
    for row in feeds.format_readings(df.orderBy("station"), "station", "max_temp").toLocalIterator():
        print(row[0])


def weather_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The weather lines that fail parsing, with the reason."""
    return feeds.parse_weather(load_table(spark, base, "weather_lines"))[1]


WEATHER_QUARANTINE_SQL = f"""
WITH {_WEATHER_FIELDS},
r AS (SELECT w.line_no, w.value,
             CASE WHEN w.value IS NULL THEN 'null line'
                  WHEN t.nf < 4 THEN 'fewer than 4 fields'
                  WHEN NOT regexp_full_match(t.d, '[0-9]{{8}}') OR t.obs_date IS NULL THEN 'bad date'
                  WHEN t.entry_type = '' THEN 'empty type'
                  WHEN t.value IS NULL THEN 'bad value' END AS reason
      FROM weather_lines w LEFT JOIN t ON t.line_no = w.line_no)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def purchase_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The purchase lines that fail parsing, with the reason."""
    return feeds.parse_purchases(load_table(spark, base, "purchase_lines"))[1]


PURCHASE_QUARANTINE_SQL = f"""
WITH f AS (SELECT line_no, value, list_transform(string_split(value, ','), {_TRIM}) AS p FROM purchase_lines)
SELECT line_no, value, reason FROM (
  SELECT line_no, value,
         CASE WHEN value IS NULL THEN 'null line'
              WHEN len(p) <> 3 THEN 'not 3 fields'
              WHEN NOT regexp_full_match(p[1], '[+-]?[0-9]+') OR TRY_CAST(p[1] AS BIGINT) IS NULL
                THEN 'bad customer id'
              WHEN NOT regexp_full_match(p[2], '[+-]?[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL
                THEN 'bad item id'
              WHEN NOT regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'bad price' END AS reason
  FROM f)
WHERE reason IS NOT NULL
"""


def station_monthly_climate(spark: SparkSession, base: str) -> DataFrame:
    """Mean highs, mean lows and precipitation per station and month."""
    return feeds.monthly_climate(feeds.parse_weather(load_table(spark, base, "weather_lines"))[0])


STATION_MONTHLY_CLIMATE_SQL = f"""
WITH {_WEATHER_FIELDS}
SELECT station, date_trunc('month', obs_date)::DATE AS month,
       avg(value) FILTER (WHERE contains(entry_type, 'TMAX')) / 10 AS mean_high,
       avg(value) FILTER (WHERE contains(entry_type, 'TMIN')) / 10 AS mean_low,
       sum(value) FILTER (WHERE contains(entry_type, 'PRCP'))::DOUBLE / 10 AS precipitation
FROM valid WHERE regexp_matches(entry_type, 'TMAX|TMIN|PRCP') GROUP BY ALL
"""


def take_in_readings(spark: SparkSession, lines: DataFrame, summaries: str, delivery: str) -> DataFrame:
    """Take in new weather lines and return their unusual maximum temperatures.

    The lines' own counts per station and month join those below ``summaries``,
    so the lines of earlier deliveries are not read again.  A ``delivery`` that is
    repeated, as after a failure, counts once.  Unparseable lines are quarantined.
    """
    readings = _parse_weather(spark, lines)[0].filter(F.contains("entry_type", F.lit("TMAX")))
    counts = feeds.reading_counts(readings)
    log = CommitLog(spark, summaries)
    log.write_once(f"readings-{delivery}", counts)
    folders = [folder for _, folder in log.committed_names("readings-")]
    return feeds.unusual_readings(readings, spark.read.schema(counts.schema).parquet(*folders))


def unusual_readings(spark: SparkSession, base: str, summaries: str | None = None) -> DataFrame:
    """Maximum temperatures that are unusual for their station and season.

    Counts per station and month are stored below ``summaries``, where
    :func:`take_in_readings` adds later months.
    """
    return take_in_readings(spark, load_table(spark, base, "weather_lines"),
                            summaries or work_path(spark, "reading_counts"), "stored")


UNUSUAL_READINGS_SQL = f"""
WITH {_WEATHER_FIELDS},
r AS (SELECT *, month(obs_date) % 12 // 3 AS season FROM valid WHERE contains(entry_type, 'TMAX')),
p AS (SELECT station, season, value, row_number() OVER (PARTITION BY station, season ORDER BY value) AS place,
             count(*) OVER (PARTITION BY station, season) AS n FROM r),
q AS (SELECT station, season, min(value) FILTER (WHERE place >= 0.25 * n) AS q1,
             min(value) FILTER (WHERE place >= 0.75 * n) AS q3 FROM p GROUP BY ALL)
SELECT r.line_no, r.station, r.obs_date, r.value, q.q1, q.q3 FROM r JOIN q USING (station, season)
WHERE r.value < q.q1 - 1.5 * (q.q3 - q.q1) OR r.value > q.q3 + 1.5 * (q.q3 - q.q1)
"""
