"""Usage totals for every choice of dimensions, as a dashboard needs them."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bikeflow.operators.clean_trips import CLEAN_TRIPS_CTE_SQL

DIMENSIONS = ("month", "city", "bike_type", "rider_type")


def usage_cube(trips: DataFrame) -> DataFrame:
    """Trips, median duration and stations in use for all combinations of month, city, bike type and rider type.

    A null dimension stands for all its values together; an unknown bike or
    rider type is named 'unknown'. The median is the smallest duration that at
    least half of the trips don't exceed.

    Trips are counted by duration, and stations taken once, before the totals
    multiply them, so that this costs little more than one aggregation.
    """
    named = trips.fillna("unknown", ["bike_type", "rider_type"])
    durations = named.groupBy(*DIMENSIONS, F.col("ride_duration_seconds").alias("seconds")).agg(F.count("*").alias("trips"))
    by_duration = _every_way(durations, "seconds", "trips").groupBy("way", *DIMENSIONS, "seconds").agg(F.sum("trips").alias("trips"))
    group = Window.partitionBy("way", *DIMENSIONS)
    reached = F.sum("trips").over(group.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0))
    half = by_duration.withColumn("in_lower_half", 2 * reached >= F.sum("trips").over(group))
    medians = half.groupBy("way", *DIMENSIONS).agg(F.sum("trips").alias("trips"), F.min(F.when(F.col("in_lower_half"), F.col("seconds"))).alias("median_seconds"), F.lit(0).cast("long").alias("active_stations"))
    stations = named.select(*DIMENSIONS, F.explode(F.array("start_station_id", "end_station_id")).alias("station_id")).where("station_id is not null").distinct()
    active = _every_way(stations, "station_id").distinct().groupBy("way", *DIMENSIONS).agg(F.lit(0).cast("long").alias("trips"), F.lit(None).cast("long").alias("median_seconds"), F.count("*").alias("active_stations"))
    both = medians.unionByName(active).groupBy("way", *DIMENSIONS)
    return both.agg(*(F.max(c).alias(c) for c in ("trips", "median_seconds", "active_stations"))).drop("way")


def _every_way(rows: DataFrame, *carry: str) -> DataFrame:
    """Each row once for every choice of dimensions, with the others null; ``way`` tells the choices apart."""

    def choice(way: int, chosen: tuple[bool, ...]) -> Column:
        kept = (F.when(F.lit(keep), F.col(c)).alias(c) for c, keep in zip(DIMENSIONS, chosen, strict=True))
        return F.struct(F.lit(way).alias("way"), *kept)

    return rows.select(*carry, F.inline(F.array(*(choice(way, chosen) for way, chosen in enumerate(product((True, False), repeat=len(DIMENSIONS)))))))


USAGE_CUBE_SQL = f"""WITH {CLEAN_TRIPS_CTE_SQL},
named AS (SELECT * REPLACE (coalesce(bike_type, 'unknown') AS bike_type, coalesce(rider_type, 'unknown') AS rider_type) FROM clean),
ends AS (
    SELECT *, start_station_id AS station_id, 1 AS trip FROM named
    UNION ALL SELECT *, end_station_id, NULL FROM named)
SELECT month, city, bike_type, rider_type, count(trip) AS trips,
    percentile_disc(0.5) WITHIN GROUP (ORDER BY ride_duration_seconds) AS median_seconds,
    count(DISTINCT station_id) AS active_stations
FROM ends GROUP BY CUBE (month, city, bike_type, rider_type) HAVING count(*) > 0"""
