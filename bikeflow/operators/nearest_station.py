"""The nearest station to trip ends that have none.

Positions are points on a sphere, cut into cubes, so neither the poles nor the
date line are special. The stations of a point's cube and its 26 neighbours
include every one that is nearer than a cube is wide. If the nearest of them
is, it is the nearest of all; the other points try again with larger cubes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bikeflow.functions.geo import EARTH_RADIUS_M, haversine_m
from bikeflow.operators.stations import STATION_LATEST_SQL, trip_ends
from bikeflow.operators.staging import STAGED_HISTORY_CTE_SQL
from bikeflow.session import cut_lineage

#: Width of the first cubes, and how much wider each next try makes them.
FIRST_WIDTH_M, GROWTH = 1500.0, 8
#: Stations whose distances differ by less count as equally near.
SAME_DISTANCE_M = 0.001

POSITION = ["latitude", "longitude"]
CUBE = ["_x", "_y", "_z"]


def is_known_position(latitude: Column, longitude: Column) -> Column:
    """Whether a position lies on Earth and isn't the (0, 0) of a missing fix."""
    return latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0))


def _cube(width: float) -> list[Column]:
    """The cube in which a position lies."""
    lat, lng = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(c * EARTH_RADIUS_M / width).alias(name) for c, name in zip(point, CUBE, strict=True)]


def _nearest_within_neighbours(points: DataFrame, stations: DataFrame, width: float) -> DataFrame:
    """The nearest station in the surrounding cubes of each point that has one there."""
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    spread = stations.select("station_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"), *_cube(width))
    for axis in CUBE:
        spread = spread.select("*", around.alias("_step")).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    distance = haversine_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lng"))
    met = points.select(*POSITION, *_cube(width)).join(spread, CUBE).select(*POSITION, "station_id", distance.alias("distance_m"))
    least = F.min("distance_m").over(Window.partitionBy(*POSITION))
    return (
        met.withColumn("least_m", least)
        .where(F.col("distance_m") < F.col("least_m") + SAME_DISTANCE_M)
        .groupBy(*POSITION)
        .agg(F.min("least_m").alias("least_m"), F.min(F.struct("station_id", "distance_m")).alias("nearest"))
    )


def nearest_stations(points: DataFrame, stations: DataFrame) -> DataFrame:
    """The nearest station to each distinct position, however far, and its distance.

    ``points`` has ``latitude`` and ``longitude``, ``stations`` also
    ``station_id``; all positions are known ones. Equally near stations give
    way to the smallest id. Without stations there are no rows.
    """
    stations = cut_lineage(stations.select("station_id", *POSITION))
    open_points = cut_lineage(points.select(*POSITION).distinct())
    found, width = [], FIRST_WIDTH_M
    while True:
        # From here on the neighbouring cubes cover the Earth.
        last = width > EARTH_RADIUS_M
        tried = cut_lineage(open_points.join(_nearest_within_neighbours(open_points, stations, width), POSITION, "left"))
        settled = F.coalesce(F.col("least_m") + SAME_DISTANCE_M < width, F.lit(False)) | F.lit(last)
        found.append(tried.where(settled & F.col("nearest").isNotNull()).select(*POSITION, "nearest.*"))
        open_points = tried.where(~settled).select(*POSITION)
        if last or open_points.isEmpty():
            return reduce(DataFrame.unionByName, found)
        width *= GROWTH


def assign_nearest_station(staged: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per trip end with a known position but no station: the nearest of the ``latest`` stations.

    Repeated rows stay repeated. Station and distance are null if no station has a known position.
    """
    known = is_known_position(F.col("latitude"), F.col("longitude"))
    ends = trip_ends(staged).where(F.col("station_id").isNull() & known).select("ride_id", "role", *POSITION, "observed_at")
    return ends.join(nearest_stations(ends, latest.where(known)), POSITION, "left").select("ride_id", "role", *POSITION, "observed_at", "station_id", "distance_m")


# DuckDB text: every distinct position is compared with every station.
DOCKLESS_NEAREST_STATION_SQL = f"""WITH {STAGED_HISTORY_CTE_SQL},
known AS (
    SELECT station_id, latitude AS lat, longitude AS lng FROM ({STATION_LATEST_SQL})
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
ends AS (
    SELECT ride_id, unnest([{{'role': 'start', 'id': start_station_id, 'latitude': start_lat, 'longitude': start_lng, 'observed_at': started_at}},
                            {{'role': 'end', 'id': end_station_id, 'latitude': end_lat, 'longitude': end_lng, 'observed_at': ended_at}}], recursive := true)
    FROM staged
),
open_ends AS (
    SELECT * FROM ends WHERE id IS NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
distances AS (
    SELECT latitude, longitude, station_id,
           2 * {EARTH_RADIUS_M} * asin(least(1.0, sqrt(pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lng - longitude) / 2), 2)))) AS distance_m
    FROM (SELECT DISTINCT latitude, longitude FROM open_ends), known
),
compared AS (SELECT *, min(distance_m) OVER (PARTITION BY latitude, longitude) AS least_m FROM distances),
nearest AS (SELECT latitude, longitude, min(station_id) AS station_id, arg_min(distance_m, station_id) AS distance_m FROM compared WHERE distance_m < least_m + 0.001 GROUP BY ALL)
SELECT ride_id, role, latitude, longitude, observed_at, station_id, distance_m FROM open_ends LEFT JOIN nearest USING (latitude, longitude)"""
