"""Inspecting and repairing the raw trip history.

Repeated loads and conflicting versions of a ride, missing values, rows
delivered by the wrong month's archive, impossible durations, and rows that
break the declared checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.functions.trip_times import wall_time_sql
from bikeflow.operators.staging import STAGED_HISTORY_CTE_SQL
from bikeflow.schemas import BIKE_TYPES, RAW_HISTORY, RIDER_TYPES

HISTORY_COLUMNS = tuple(RAW_HISTORY.fieldNames())


def duplicate_rides(raw: DataFrame) -> DataFrame:
    """Repeated ride ids: rows, distinct versions (all 15 columns), exact-copy flag, months.

    Versions are found by grouping on the whole row first, which collapses
    exact copies map-side before anything is shuffled by ride id. The months
    of a ride id are a set bounded by the number of archive months, so they
    are collected in the same aggregation instead of a second distinct pass.
    """
    versions = raw.where(F.col("ride_id").isNotNull()).groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("ride_id")
        .agg(
            F.sum("n").alias("n_records"),
            F.count(F.lit(1)).alias("n_versions"),
            F.size(F.collect_set("month")).cast("bigint").alias("months"),
        )
        .where(F.col("n_records") >= 2)
        .select("ride_id", "n_records", "n_versions", (F.col("n_versions") == 1).alias("exact_copies"), "months")
    )


def dedupe_history(raw: DataFrame) -> DataFrame:
    """One whole input row per non-null ride id.

    Among differing versions the largest row (in column order) wins, so the
    result is deterministic and running it again changes nothing. The
    choice is a ``max`` aggregate, reduced map-side.
    """
    rest = [c for c in HISTORY_COLUMNS if c != "ride_id"]
    return (
        raw.where(F.col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(F.max(F.struct(*rest)).alias("v"))
        .select("ride_id", *[F.col(f"v.{c}").alias(c) for c in rest])
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column and the table's row count, in one scan."""
    counted = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"), F.col("_rows").alias("row_count"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return counted.select(stacked)


def negative_duration_trips(staged: DataFrame) -> DataFrame:
    """Staged rows that end before they start (staged with month and city kept)."""
    return staged.where(F.col("ride_duration_seconds") < 0).select(
        "ride_id", "started_at", "ended_at", "ride_duration_seconds", "bike_type", "start_station_id", "end_station_id", "month", "city"
    )


def long_rides(staged: DataFrame, min_seconds: int = 86400) -> DataFrame:
    """Staged rows lasting ``min_seconds`` or more, flagging a missing end station."""
    return staged.where(F.col("ride_duration_seconds") >= min_seconds).select(
        "ride_id",
        "started_at",
        "ended_at",
        "ride_duration_seconds",
        "bike_type",
        "start_station_id",
        F.col("end_station_id").isNull().alias("end_missing"),
        "month",
        "city",
    )


def late_trips(staged: DataFrame) -> DataFrame:
    """Rows whose start lies outside the month of the archive that delivered them."""
    start_day = F.to_date("started_at")
    month_day = F.to_date("month")
    outside = (F.col("started_at") < F.col("month")) | (start_day >= F.add_months(month_day, 1))
    return staged.where(F.col("started_at").isNotNull() & outside).select(
        "ride_id", "started_at", "month", "city", F.datediff(start_day, month_day).alias("offset_days")
    )


QUARANTINE_REASONS = ("null_ride_id", "null_started_at", "null_ended_at", "bad_timestamp", "bad_bike_type", "bad_rider_type")


def rejection_reason(raw: DataFrame) -> F.Column:
    """The first declared rule a raw row breaks, or null for a good row."""
    bad_time = F.expr(wall_time_sql("started_at")).isNull() | F.expr(wall_time_sql("ended_at")).isNull()
    rules = [
        (F.col("ride_id").isNull(), "null_ride_id"),
        (F.col("started_at").isNull(), "null_started_at"),
        (F.col("ended_at").isNull(), "null_ended_at"),
        (bad_time, "bad_timestamp"),
        (F.col("rideable_type").isNotNull() & ~F.col("rideable_type").isin(*BIKE_TYPES), "bad_bike_type"),
        (F.col("member_casual").isNotNull() & ~F.col("member_casual").isin(*RIDER_TYPES), "bad_rider_type"),
    ]
    return reduce(lambda acc, rule: acc.when(rule[0], rule[1]), rules[1:], F.when(rules[0][0], rules[0][1]))


def tag_rejections(raw: DataFrame) -> DataFrame:
    """Raw rows with the first declared rule each breaks, in column ``reason`` (null when good)."""
    return raw.withColumn("reason", rejection_reason(raw))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that break a declared check, unchanged, with the first reason."""
    return tag_rejections(raw).where(F.col("reason").isNotNull())


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that break no declared rule."""
    return tag_rejections(raw).where(F.col("reason").isNull()).drop("reason")


_VERSIONS = "SELECT *, count(*) AS n FROM raw_trips WHERE ride_id IS NOT NULL GROUP BY ALL"
DUPLICATE_RIDES_SQL = f"""SELECT ride_id, CAST(sum(n) AS BIGINT) AS n_records, count(*) AS n_versions,
       count(*) = 1 AS exact_copies, count(DISTINCT month) AS months
FROM ({_VERSIONS}) v GROUP BY ride_id HAVING sum(n) >= 2"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM raw_trips"
    for c in HISTORY_COLUMNS
)

NEGATIVE_DURATION_TRIPS_SQL = (
    "WITH " + STAGED_HISTORY_CTE_SQL + """
SELECT ride_id, started_at, ended_at, ride_duration_seconds, bike_type, start_station_id, end_station_id, month, city
FROM staged WHERE ride_duration_seconds < 0"""
)

LONG_RIDES_SQL = (
    "WITH " + STAGED_HISTORY_CTE_SQL + """
SELECT ride_id, started_at, ended_at, ride_duration_seconds, bike_type, start_station_id,
       end_station_id IS NULL AS end_missing, month, city
FROM staged WHERE ride_duration_seconds >= 86400"""
)

LATE_TRIPS_SQL = (
    "WITH " + STAGED_HISTORY_CTE_SQL + """
SELECT ride_id, started_at, month, city,
       CAST(date_diff('day', CAST(month AS DATE), CAST(started_at AS DATE)) AS INTEGER) AS offset_days
FROM staged
WHERE started_at IS NOT NULL AND (started_at < month OR started_at >= month + INTERVAL 1 MONTH)"""
)

QUARANTINE_TRIP_ROWS_SQL = """SELECT * FROM (
    SELECT *, CASE
        WHEN ride_id IS NULL THEN 'null_ride_id'
        WHEN started_at IS NULL THEN 'null_started_at'
        WHEN ended_at IS NULL THEN 'null_ended_at'
        WHEN try_cast(started_at AS TIMESTAMP) IS NULL OR try_cast(ended_at AS TIMESTAMP) IS NULL THEN 'bad_timestamp'
        WHEN rideable_type IS NOT NULL AND rideable_type NOT IN ('classic_bike', 'electric_bike') THEN 'bad_bike_type'
        WHEN member_casual IS NOT NULL AND member_casual NOT IN ('member', 'casual') THEN 'bad_rider_type'
    END AS reason
    FROM raw_trips) t
WHERE reason IS NOT NULL"""
