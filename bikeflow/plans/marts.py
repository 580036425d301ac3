"""Publishing the staging view and the two dimensions, and reporting the data checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bikeflow.operators import quality, stations
from bikeflow.operators.calendar import calendar_dimension
from bikeflow.operators.staging import stage_history, stage_trips, staging_view_sql
from bikeflow.plans import loads
from bikeflow.schemas import BIKE_TYPES, RIDER_TYPES
from bikeflow.session import fresh_path
from bikeflow.sources import tables
from bikeflow.sources.catalog import MARTS, RAW, STAGING, Warehouse

STAGED_VIEW = f"{STAGING}.stg_bikes__trips"
STATION_TABLE = f"{MARTS}.dim_stations"
CALENDAR_TABLE = f"{MARTS}.dim_time"
REPORT_TABLE = f"{MARTS}.quality_report"

# Build date used by the jobs below, so that their calendars are repeatable.
DEFAULT_AS_OF = "2026-12-31"


def build_marts(
    warehouse: Warehouse,
    source_table: str,
    as_of: dt.date | str | None = None,
    from_history: bool = False,
) -> DataFrame:
    """Publish the staging view over ``source_table`` and rebuild both dimension tables.

    ``source_table`` is the raw snapshot (with ``source_period``) or, with
    ``from_history``, the raw history, labelled by archive month. Every
    output is replaced on each run. Returns the station dimension, busiest
    first.
    """
    spark = warehouse.spark
    staged = warehouse.publish_view(STAGED_VIEW, staging_view_sql(source_table, from_history))
    dimension = stations.station_dimension(stations.station_appearances(staged, carry=()))
    warehouse.write(dimension, STATION_TABLE, mode="overwrite")
    warehouse.write(calendar_dimension(spark, as_of), CALENDAR_TABLE, mode="overwrite")
    return stations.busiest_first(spark.table(STATION_TABLE))


def report_checks(warehouse: Warehouse) -> DataFrame:
    """Run the eleven declared checks on the published models and store the report."""
    spark = warehouse.spark
    report = quality.quality_report(spark.table(STAGED_VIEW), spark.table(STATION_TABLE), spark.table(CALENDAR_TABLE))
    return warehouse.write(report, REPORT_TABLE, mode="overwrite")


def nightly_refresh(
    warehouse: Warehouse,
    objects: DataFrame,
    members: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = 12,
) -> DataFrame:
    """Full run: reload the rolling history, rebuild the marts on it and report the checks.

    Failing checks are reported, never raised; a rerun replaces every output.
    """
    loads.load_history(warehouse, objects, members, mode="overwrite", months=months)
    build_marts(warehouse, loads.HISTORY_TABLE, as_of, from_history=True)
    return report_checks(warehouse)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_path(spark, "warehouse"))


def marts_from_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Register the raw snapshot in the catalog (no copy), then build the marts on it."""
    warehouse = _warehouse(spark)
    warehouse.register(loads.SNAPSHOT_TABLE, tables.table_path(base, tables.RAW_SNAPSHOT))
    return build_marts(warehouse, loads.SNAPSHOT_TABLE, DEFAULT_AS_OF)


def snapshot_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The eleven checks over the staged snapshot and the dimensions built from it."""
    staged = stage_trips(tables.raw_snapshot(spark, base))
    dimension = stations.station_dimension(stations.station_appearances(staged, carry=()))
    return quality.quality_report(staged, dimension, calendar_dimension(spark, DEFAULT_AS_OF))


def refresh_from_archives(spark: SparkSession, base: str) -> DataFrame:
    """Full run into a fresh warehouse: history, marts and the eleven checks."""
    return nightly_refresh(_warehouse(spark), tables.bucket_objects(spark, base), tables.zip_members(spark, base), DEFAULT_AS_OF)


def repeated_ride_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ride ids held by two or more staged history rows (the unique check)."""
    return quality.check_unique(stage_history(tables.raw_trips(spark, base)), "ride_id")


def trips_without_start(spark: SparkSession, base: str) -> DataFrame:
    """Staged history rows without a start time (the not-null check)."""
    return quality.check_not_null(stage_history(tables.raw_trips(spark, base)), "started_at")


def irregular_rider_types(spark: SparkSession, base: str) -> DataFrame:
    """Rider types outside 'member' and 'casual', with their row counts."""
    return quality.check_accepted_values(stage_history(tables.raw_trips(spark, base)), "rider_type", RIDER_TYPES)


def irregular_bike_types(spark: SparkSession, base: str) -> DataFrame:
    """Bike types outside 'classic_bike' and 'electric_bike', with their row counts."""
    return quality.check_accepted_values(stage_history(tables.raw_trips(spark, base)), "bike_type", BIKE_TYPES)




def published_staging(spark: SparkSession, base: str) -> DataFrame:
    """Publish the staged snapshot as a catalog view over the raw table and return its rows."""
    warehouse = Warehouse(spark, fresh_path(spark, "staging"))
    source = f"{RAW}.trips_to_stage"
    warehouse.register(source, tables.table_path(base, tables.RAW_SNAPSHOT))
    return warehouse.publish_view(STAGED_VIEW, staging_view_sql(source, False))


def published_station_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Replace the station dimension table by one built over the whole history; busiest first."""
    staged = stage_history(tables.raw_trips(spark, base))
    dimension = stations.station_dimension(stations.station_appearances(staged, carry=()))
    return stations.busiest_first(Warehouse(spark, fresh_path(spark, "stations")).write(dimension, STATION_TABLE))
