"""Trip statistics: distances, speeds, durations and demand over time.

All of these are grouped aggregations with map-side partial aggregation
over low-cardinality keys (city, day, hour, type), so a full scan of the
history shuffles only a few rows per task. Day-level running totals and
calendar gap-filling run on the aggregated rows, never on trips.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bikeflow.functions.calendar import is_weekend
from bikeflow.functions.geo import EARTH_RADIUS_M, haversine_m
from bikeflow.operators.calendar import date_spine
from bikeflow.operators.staging import STAGED_HISTORY_CTE_SQL
from bikeflow.schemas import CITIES

# Duration buckets: label and exclusive upper bound in seconds, in order.
DURATION_BUCKETS = (
    ("0-1m", 60),
    ("1-5m", 300),
    ("5-10m", 600),
    ("10-20m", 1200),
    ("20-30m", 1800),
    ("30-60m", 3600),
    ("1-24h", 86400),
)


def trip_distance(staged: DataFrame) -> DataFrame:
    """Great-circle distance of every staged trip with all four coordinates."""
    coords = ["start_lat", "start_lng", "end_lat", "end_lng"]
    located = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in coords])
    return staged.where(located).select(
        "ride_id",
        "start_station_id",
        "end_station_id",
        "ride_duration_seconds",
        haversine_m(*[F.col(c) for c in coords]).alias("distance_m"),
    )


def implausible_speeds(distances: DataFrame, max_kmh: float = 45.0) -> DataFrame:
    """Trips whose straight-line speed exceeds ``max_kmh``."""
    speed = F.col("distance_m") / F.col("ride_duration_seconds") * F.lit(3.6)
    return (
        distances.where(F.col("ride_duration_seconds") > 0)
        .select("ride_id", "distance_m", "ride_duration_seconds", speed.alias("speed_kmh"))
        .where(F.col("speed_kmh") > max_kmh)
    )


def _started(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("started_at").isNotNull())


def hourly_demand_profile(staged: DataFrame) -> DataFrame:
    """Trip starts for each of the 168 (day of week, hour) slots, Sunday = 0."""
    spark = staged.sparkSession
    counts = (
        _started(staged)
        .groupBy((F.dayofweek("started_at") - 1).alias("day_of_week"), F.hour("started_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    slots = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return slots.join(counts, ["day_of_week", "hour"], "left").select(
        "day_of_week", "hour", F.coalesce("trips", F.lit(0)).alias("trips")
    )


def weekday_weekend_usage(staged: DataFrame) -> DataFrame:
    """Trips, mean duration and member share per city, weekdays against weekends."""
    return (
        _started(staged)
        .groupBy("city", is_weekend(F.to_date("started_at")).alias("is_weekend"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("ride_duration_seconds").alias("avg_duration_seconds"),
            F.count_if(F.col("rider_type") == "member").alias("_members"),
        )
        .select("city", "is_weekend", "trips", "avg_duration_seconds", (F.col("_members") / F.col("trips")).alias("member_share"))
    )


def monthly_city_summary(raw: DataFrame) -> DataFrame:
    """Rows, distinct rides, rider mix and bike mix per archive month and city."""
    members = F.count_if(F.col("member_casual") == "member")
    casuals = F.count_if(F.col("member_casual") == "casual")
    return (
        raw.groupBy("month", "city")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ride_id").alias("distinct_rides"),
            members.alias("members"),
            casuals.alias("casuals"),
            F.count_if(F.col("rideable_type") == "electric_bike").alias("electric"),
            F.count_if(F.col("rideable_type") == "classic_bike").alias("classic"),
        )
        .select(
            "month",
            "city",
            "n_rows",
            "distinct_rides",
            "members",
            "casuals",
            (F.col("n_rows") - F.col("members") - F.col("casuals")).alias("other_riders"),
            "electric",
            "classic",
        )
    )


def trips_per_city_day(staged: DataFrame) -> DataFrame:
    """Trips per city and wall-clock start date; rows without a start time are left out."""
    return _started(staged).groupBy("city", F.to_date("started_at").alias("date_day")).agg(F.count(F.lit(1)).alias("trips"))


def _spine_by_city(spark: SparkSession, as_of, months: int) -> DataFrame:
    cities = F.array(*[F.lit(c) for c in CITIES])
    return date_spine(spark, as_of, months).select("date_day", F.explode(cities).alias("city"))


def daily_trip_counts(spark: SparkSession, staged: DataFrame, as_of: dt.date | str | None = "2026-12-31", months: int = 12) -> DataFrame:
    """Trips started per calendar day of the trailing year and city, zero-filled."""
    return (
        _spine_by_city(spark, as_of, months)
        .join(trips_per_city_day(staged), ["date_day", "city"], "left")
        .select("date_day", "city", is_weekend(F.col("date_day")).alias("is_weekend"), F.coalesce("trips", F.lit(0)).alias("trips"))
    )


def calendar_trip_coverage(spark: SparkSession, staged: DataFrame, as_of: dt.date | str | None = "2026-12-31", months: int = 12) -> DataFrame:
    """Days of the trailing year on which a city recorded no trip start."""
    return (
        _spine_by_city(spark, as_of, months)
        .join(trips_per_city_day(staged), ["date_day", "city"], "left_anti")
        .select("date_day", "city", F.date_format("date_day", "EEEE").alias("day_name"))
    )


def cumulative_trips_by_day(staged: DataFrame) -> DataFrame:
    """Daily trips per city and their running total by start date."""
    # The window runs over one row per city and day, after aggregation.
    running = Window.partitionBy("city").orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trips_per_city_day(staged).withColumn("cumulative_trips", F.sum("trips").over(running))


def duration_stats_by_type(staged: DataFrame) -> DataFrame:
    """Exact duration statistics per bike type and rider type (null is its own group)."""
    d = F.col("ride_duration_seconds")
    return staged.groupBy("bike_type", "rider_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(d).alias("timed"),
        F.min(d).alias("min_seconds"),
        F.max(d).alias("max_seconds"),
        F.avg(d).alias("avg_seconds"),
        F.count_if(d < 0).alias("negative"),
    )


def duration_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per bike type.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("ride_duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        staged.where(F.col("ride_duration_seconds").isNotNull())
        .groupBy("bike_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("bike_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def duration_bucket(d: F.Column) -> F.Column:
    """Label of a duration's histogram bucket, with 'negative' and 'missing'."""
    label = F.when(d.isNull(), "missing").when(d < 0, "negative")
    for name, upper in DURATION_BUCKETS:
        label = label.when(d < upper, name)
    return label.otherwise("1d+")


def duration_histogram(staged: DataFrame) -> DataFrame:
    """Trips per rider type and duration bucket, including negative and missing durations."""
    return staged.groupBy("rider_type", duration_bucket(F.col("ride_duration_seconds")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("trips")
    )


_H = "WITH " + STAGED_HISTORY_CTE_SQL

TRIP_DISTANCE_SQL = (
    _H
    + f""",
d AS (
    SELECT *, radians(end_lat) - radians(start_lat) AS dlat, radians(end_lng) - radians(start_lng) AS dlng
    FROM staged
    WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
)
SELECT ride_id, start_station_id, end_station_id, ride_duration_seconds,
       {2 * EARTH_RADIUS_M} * asin(least(1.0, sqrt(pow(sin(dlat / 2), 2)
           + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(dlng / 2), 2)))) AS distance_m
FROM d"""
)

IMPLAUSIBLE_SPEEDS_SQL = (
    "SELECT ride_id, distance_m, ride_duration_seconds, speed_kmh FROM (\n"
    "SELECT *, distance_m / ride_duration_seconds * 3.6 AS speed_kmh FROM (\n"
    + TRIP_DISTANCE_SQL
    + "\n) t WHERE ride_duration_seconds > 0) s WHERE speed_kmh > 45"
)

HOURLY_DEMAND_PROFILE_SQL = (
    _H
    + """,
slots AS (SELECT CAST(d AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour FROM range(7) r1(d), range(24) r2(h)),
c AS (SELECT dayofweek(started_at) AS day_of_week, hour(started_at) AS hour, count(*) AS trips
      FROM staged WHERE started_at IS NOT NULL GROUP BY ALL)
SELECT s.day_of_week, s.hour, coalesce(c.trips, 0) AS trips
FROM slots s LEFT JOIN c ON s.day_of_week = c.day_of_week AND s.hour = c.hour"""
)

WEEKDAY_WEEKEND_USAGE_SQL = (
    _H
    + """
SELECT city, dayofweek(started_at) IN (0, 6) AS is_weekend, count(*) AS trips,
       avg(ride_duration_seconds) AS avg_duration_seconds,
       count(*) FILTER (WHERE rider_type = 'member') / count(*) AS member_share
FROM staged WHERE started_at IS NOT NULL GROUP BY ALL"""
)

MONTHLY_CITY_SUMMARY_SQL = """SELECT month, city, count(*) AS n_rows, count(DISTINCT ride_id) AS distinct_rides,
       count(*) FILTER (WHERE member_casual = 'member') AS members,
       count(*) FILTER (WHERE member_casual = 'casual') AS casuals,
       count(*) - count(*) FILTER (WHERE member_casual = 'member') - count(*) FILTER (WHERE member_casual = 'casual') AS other_riders,
       count(*) FILTER (WHERE rideable_type = 'electric_bike') AS electric,
       count(*) FILTER (WHERE rideable_type = 'classic_bike') AS classic
FROM raw_trips GROUP BY month, city"""

_SPINE_SQL = """spine AS (
    SELECT CAST(d AS DATE) AS date_day, city
    FROM generate_series(DATE '2026-12-31' - INTERVAL 12 MONTH, DATE '2026-12-31', INTERVAL 1 DAY) g(d),
         (VALUES ('NYC'), ('Jersey City')) c(city)
)"""

DAILY_TRIP_COUNTS_SQL = (
    _H
    + ",\n"
    + _SPINE_SQL
    + """,
c AS (SELECT CAST(started_at AS DATE) AS date_day, city, count(*) AS trips FROM staged WHERE started_at IS NOT NULL GROUP BY ALL)
SELECT s.date_day, s.city, dayofweek(s.date_day) IN (0, 6) AS is_weekend, coalesce(c.trips, 0) AS trips
FROM spine s LEFT JOIN c ON s.date_day = c.date_day AND s.city = c.city"""
)

CALENDAR_TRIP_COVERAGE_SQL = (
    _H
    + ",\n"
    + _SPINE_SQL
    + """
SELECT s.date_day, s.city, strftime(s.date_day, '%A') AS day_name
FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM staged t
                  WHERE t.started_at IS NOT NULL AND CAST(t.started_at AS DATE) = s.date_day AND t.city = s.city)"""
)

CUMULATIVE_TRIPS_BY_DAY_SQL = (
    _H
    + """
SELECT city, date_day, trips, CAST(sum(trips) OVER (PARTITION BY city ORDER BY date_day) AS BIGINT) AS cumulative_trips
FROM (SELECT city, CAST(started_at AS DATE) AS date_day, count(*) AS trips
      FROM staged WHERE started_at IS NOT NULL GROUP BY ALL) d"""
)

DURATION_STATS_BY_TYPE_SQL = (
    _H
    + """
SELECT bike_type, rider_type, count(*) AS trips, count(ride_duration_seconds) AS timed,
       min(ride_duration_seconds) AS min_seconds, max(ride_duration_seconds) AS max_seconds,
       avg(ride_duration_seconds) AS avg_seconds,
       count(*) FILTER (WHERE ride_duration_seconds < 0) AS negative
FROM staged GROUP BY bike_type, rider_type"""
)

DURATION_HISTOGRAM_SQL = (
    _H
    + """
SELECT rider_type, CASE
        WHEN ride_duration_seconds IS NULL THEN 'missing'
        WHEN ride_duration_seconds < 0 THEN 'negative'
        WHEN ride_duration_seconds < 60 THEN '0-1m'
        WHEN ride_duration_seconds < 300 THEN '1-5m'
        WHEN ride_duration_seconds < 600 THEN '5-10m'
        WHEN ride_duration_seconds < 1200 THEN '10-20m'
        WHEN ride_duration_seconds < 1800 THEN '20-30m'
        WHEN ride_duration_seconds < 3600 THEN '30-60m'
        WHEN ride_duration_seconds < 86400 THEN '1-24h'
        ELSE '1d+' END AS bucket,
       count(*) AS trips
FROM staged GROUP BY ALL"""
)

DAILY_TRIPS_BY_CITY_SQL = (
    _H
    + """
SELECT city, CAST(started_at AS DATE) AS date_day, count(*) AS trips
FROM staged WHERE started_at IS NOT NULL GROUP BY ALL"""
)
