"""Days on which a station was used far less or far more than on the same weekday around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.operators.clean_trips import CLEAN_TRIPS_CTE_SQL

#: Days before and after a date that tell what is usual there.
COMPARED_DAYS = (-28, -21, -14, -7, 7, 14, 21, 28)
#: Departures scatter by about the root of their usual number; this many times that is unusual.
DEVIATIONS = 3


def unusual_station_days(trips: DataFrame) -> DataFrame:
    """Stations and dates whose departures differ widely from the median of the four weeks before and after.

    Covers all dates from the first archive month to the last, days without
    any departure included. Reads ``start_station_id``, ``started_at`` and
    ``month``; trips without a start station or started outside these months don't count.

    Every daily count is handed to the dates that compare themselves with it.
    Dates that get none had no departures and usually have none, so the empty
    days of a station need no rows of their own.
    """
    departures = trips.where("start_station_id is not null")
    period = departures.agg(F.to_date(F.min("month")).alias("first_day"), F.last_day(F.max("month")).alias("last_day"))
    first_day, last_day = (period.select(c).scalar() for c in ("first_day", "last_day"))
    daily = departures.groupBy(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("day")).agg(F.count("*").alias("n"))
    counted = daily.where(F.col("day").between(first_day, last_day))
    handed = counted.select("station_id", "day", "n", F.explode(F.array(*map(F.lit, (0, *COMPARED_DAYS)))).alias("offset"))
    dates = handed.groupBy("station_id", F.date_add("day", F.col("offset")).alias("date_day")).agg(
        F.coalesce(F.sum(F.when(F.col("offset") == 0, F.col("n"))), F.lit(0)).alias("starts"),
        F.collect_list(F.when(F.col("offset") != 0, F.col("n"))).alias("others"),
    )
    inside = dates.where(F.col("date_day").between(first_day, last_day))
    compared = sum(F.date_add("date_day", F.lit(days)).between(first_day, last_day).cast("int") for days in COMPARED_DAYS)
    padded = inside.withColumn("others", F.sort_array(F.concat("others", F.array_repeat(F.lit(0).cast("long"), compared - F.size("others")))))
    middle = F.expr("(others[(size(others) - 1) div 2] + others[size(others) div 2]) / 2")
    usual = padded.select("station_id", "date_day", "starts", middle.cast("double").alias("usual_starts"))
    return usual.where((F.col("starts") - F.col("usual_starts")) ** 2 > DEVIATIONS**2 * (F.col("usual_starts") + 1))


UNUSUAL_STATION_DAYS_SQL = f"""WITH {CLEAN_TRIPS_CTE_SQL},
departures AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date_day, month FROM clean WHERE start_station_id IS NOT NULL),
dates AS (SELECT CAST(unnest(generate_series(min(month), max(month) + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date_day FROM departures),
grid AS (
    SELECT s.station_id, d.date_day, count(t.station_id) AS starts
    FROM (SELECT DISTINCT station_id FROM departures) s CROSS JOIN dates d
    LEFT JOIN departures t ON t.station_id = s.station_id AND t.date_day = d.date_day
    GROUP BY ALL),
judged AS (
    SELECT g.station_id, g.date_day, g.starts, median(o.starts) AS usual_starts
    FROM grid g JOIN grid o ON o.station_id = g.station_id AND abs(o.date_day - g.date_day) IN (7, 14, 21, 28)
    GROUP BY ALL)
SELECT * FROM judged WHERE (starts - usual_starts) * (starts - usual_starts) > 9 * (usual_starts + 1)"""
