"""Staging and the station dimension on small hand-made trips."""

from __future__ import annotations

import datetime as dt

import pytest
from bikeflow.operators.staging import stage_history, stage_trips, staging_view_sql
from bikeflow.schemas import RAW_SNAPSHOT

T = dt.datetime

# Made-up trips covering renames, round trips, ties, unnamed and id-less endpoints.
TRIPS = [
    ("r1", "classic_bike", "2026-04-01 08:00:00.9", "2026-04-01 08:00:01.1", "5329.10", "JC001", "Oak St", "Pier", 40.7, -74.0, 40.72, -74.04, "member"),
    ("r2", "electric_bike", "2026-04-02 09:00:00", "2026-04-02 09:15:00", "5329.10", "5329.1", "Oak St North", "Elm St", 40.71, -74.01, 40.73, -73.99, "casual"),
    ("r3", "classic_bike", "2026-04-03 10:00:00", "2026-04-03 10:05:00", "5329.10", None, None, "Kerbside", 40.79, -74.09, 40.74, -73.98, "member"),
    ("r4", "electric_bike", "2026-04-04 11:00:00", "2026-04-04 11:30:00", "JC001", "JC001", "Pier", "Pier", 40.72, -74.04, None, None, "member"),
    ("r5", "classic_bike", "2026-04-05 12:00:00", "2026-04-05 11:59:00", "X9", "K1", None, "Tie A", 40.8, -73.9, 40.75, -73.95, "casual"),
    ("r6", "classic_bike", "2026-04-05 11:59:00", "2026-04-05 12:09:00", "K1", "X9", "Tie B", None, 40.76, -73.96, 40.8, -73.9, None),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame([t + ("APR_2026",) for t in TRIPS], RAW_SNAPSHOT)


def test_staging_keeps_rows_and_counts_second_boundaries(raw):
    staged = {r.ride_id: r for r in stage_trips(raw).collect()}
    assert len(staged) == 6
    assert [staged[f"r{i}"].ride_duration_seconds for i in range(1, 7)] == [1, 900, 300, 1800, -60, 600]
    assert staged["r2"].bike_type == "electric_bike" and staged["r2"].rider_type == "casual"
    assert staged["r1"].started_at == T(2026, 4, 1, 8, 0, 0, 900000)


def test_duration_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("a", "2024-03-10 02:30:00", "2024-03-10 03:10:00"), ("b", "2024-11-03 01:30:00", "2024-11-03 01:10:00")],
            "ride_id string, started_at string, ended_at string",
        )
        raw = df.selectExpr("*", *[f"CAST(NULL AS {t}) AS {c}" for c, t in [
            ("rideable_type", "string"), ("start_station_id", "string"), ("end_station_id", "string"),
            ("start_station_name", "string"), ("end_station_name", "string"), ("start_lat", "double"),
            ("start_lng", "double"), ("end_lat", "double"), ("end_lng", "double"), ("member_casual", "string"),
            ("source_period", "string")]])
        got = {r.ride_id: r.ride_duration_seconds for r in stage_trips(raw).collect()}
        assert got == {"a": 2400, "b": -1200}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bad_timestamp_fails_the_job(spark, raw):
    from pyspark.sql import functions as F

    bad = raw.withColumn("started_at", F.when(F.col("ride_id") == "r1", "junk").otherwise(F.col("started_at")))
    with pytest.raises(Exception, match="not a wall-clock timestamp"):
        stage_trips(bad).collect()


def test_history_label_comes_from_archive_month(spark, raw):
    from pyspark.sql import functions as F

    hist = raw.drop("source_period").withColumn("month", F.lit("2026-01-01").cast("date").cast("timestamp_ntz")).withColumn("city", F.lit("NYC"))
    assert {r.source_period for r in stage_history(hist).collect()} == {"JAN_2026"}


def test_published_view_matches_dataframe(spark, raw, tmp_path):
    from bikeflow.sources.catalog import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write(raw, "raw.fixture_trips", mode="overwrite")
    view = wh.publish_view("staging.fixture_staged", staging_view_sql("raw.fixture_trips"))
    assert sorted(view.collect()) == sorted(stage_trips(raw).collect())


def test_dimension_plan_reads_trips_once_and_stays_in_the_jvm(raw, small_dir, spark):
    from bikeflow.plans import trip_models

    plan = trip_models.station_dimension_over_history(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
