"""Nearest neighbours on the globe, by a grid as fine as the points are dense, that widens where neighbours are few."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpointed

EARTH_RADIUS = 6_371_008.8
AXES = ("x", "y", "z")
#: Distances are told apart by a tenth of a metre.
MIN_REACH = 0.5
PLACES_PER_TASK = 25_000


def distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres of two points in degrees."""
    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _in_space(df: DataFrame) -> DataFrame:
    """Add the point's place in space in metres, where cubes have no seams or poles as degrees do."""
    lat, lon = F.radians("lat"), F.radians("lon")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return df.select("*", *[(EARTH_RADIUS * value).alias(axis) for axis, value in zip(AXES, place)])


def _cube(side: float) -> list[Column]:
    return [F.floor(F.col(axis) / side).alias(f"c{axis}") for axis in AXES]


def _within_reach(places: DataFrame, reach: float) -> DataFrame:
    """Every place once for each of the 8 cubes, twice ``reach`` wide, that hold all within its reach."""
    near = places.select("lat", "lon", *[F.floor((F.col(axis) - reach) / (2 * reach)).alias(f"c{axis}") for axis in AXES])
    for axis in AXES:
        first = F.col(f"c{axis}")
        near = near.withColumn(f"c{axis}", F.explode(F.array(first, first + 1)))
    return near


def _first_reach(listed: DataFrame, reach: float, most: int) -> float:
    """``reach``, or less where the average point would share its cube with more than ``most``.

    So the points compared for each place are about as many in a crowded table as
    in a sparse one.
    """
    while reach > MIN_REACH:
        crowd = F.sum(F.col("count") * F.col("count")) / F.sum("count")
        shared = listed.groupBy(*_cube(2 * reach)).count().agg(crowd).first()[0]
        if shared is None or shared <= most:
            break
        # On a surface, the points in a cube fall with the square of its side.
        reach = max(MIN_REACH, reach * min(0.7, (most / shared) ** 0.5))
    return reach


def nearest_points(points: DataFrame, k: int, first_reach: float = 100.0) -> DataFrame:
    """For every point ``(id, lat, lon)`` its ``k`` nearest others: ``(id, rank, other, distance)``.

    Distances are rounded to one decimal; ties go to the smaller id.  Points
    without a valid place take no part; if there are fewer others, all are given.

    Places are searched, not points: of the points at one place only the first
    ``k + 1`` can be among anyone's nearest, however many there are.  Each round
    looks for the neighbours within reach of the places still open.  A place is
    settled when there are enough; the others go on with a reach four times as
    long.  The first reach is at most ``first_reach`` metres.
    """
    valid = points.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    first = Window.partitionBy("lat", "lon").orderBy("id")
    listed = checkpointed(_in_space(valid.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)))
    places = listed.filter("n = 1").select("lat", "lon", *AXES)
    by_distance = Window.partitionBy("lat", "lon").orderBy("distance", "other")
    cube = [f"c{axis}" for axis in AXES]
    settled, reach, waiting = [], _first_reach(listed, first_reach, 4 * k), places
    while True:
        # A task sorts all pairs of its places, so it gets few of them.
        parts = 1 + waiting.count() // PLACES_PER_TASK
        others = listed.select(F.col("id").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                               *_cube(2 * reach)).repartition(parts, *cube)
        apart = F.round(distance(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")), 1)
        pairs = (_within_reach(waiting, reach).repartition(parts, *cube).join(others, cube)
                 .select("lat", "lon", "other", apart.alias("distance")))
        last = reach >= 2 * EARTH_RADIUS  # the cubes around a place hold the whole globe
        if not last:
            # Rounding may move a point by less than a tenth of a metre.
            pairs = pairs.filter(F.col("distance") < reach - 0.1)
        nearest = pairs.withColumn("n", F.row_number().over(by_distance)).filter(F.col("n") <= k + 1)
        found = checkpointed(nearest.groupBy("lat", "lon").agg(
            F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("near")))
        if last:
            settled.append(found)
            break
        done = found.filter(F.size("near") == k + 1)
        settled.append(done)
        waiting = checkpointed(waiting.join(done, ["lat", "lon"], "left_anti"))
        if waiting.isEmpty():
            break
        reach *= 4
    others = F.slice(F.filter("near", lambda x: x["other"] != F.col("id")), 1, k)
    return (valid.select("id", "lat", "lon").join(reduce(DataFrame.union, settled), ["lat", "lon"])
                 .select("id", F.posexplode(others).alias("place", "other"))
                 .select("id", (F.col("place") + 1).alias("rank"), "other.other", "other.distance"))
