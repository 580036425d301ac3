"""Jobs on clean trips: the table itself, the usage dashboard and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bikeflow.operators.clean_trips import clean_trips, rejected_trips
from bikeflow.operators.unusual_days import unusual_station_days
from bikeflow.operators.usage_cube import usage_cube
from bikeflow.session import fresh_path
from bikeflow.sources import tables
from bikeflow.sources.catalog import MARTS, RAW, STAGING, Warehouse

CLEAN_TABLE = f"{STAGING}.trips_clean"
REJECTED_TABLE = f"{RAW}.trips_rejected"
CUBE_TABLE = f"{MARTS}.usage_cube"


def build_clean_trips(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Replace the table of clean trips and that of rejected raw rows; returns the clean trips."""
    warehouse.write(rejected_trips(raw), REJECTED_TABLE)
    return warehouse.write(clean_trips(raw), CLEAN_TABLE)


def clean_trip_table(spark: SparkSession, base: str) -> DataFrame:
    """Clean the whole history in a fresh warehouse."""
    return build_clean_trips(Warehouse(spark, fresh_path(spark, "warehouse")), tables.raw_trips(spark, base))


def usage_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Replace the table behind the usage dashboard by one over the whole history."""
    warehouse = Warehouse(spark, fresh_path(spark, "warehouse"))
    return warehouse.write(usage_cube(build_clean_trips(warehouse, tables.raw_trips(spark, base))), CUBE_TABLE)


def days_of_unusual_use(spark: SparkSession, base: str) -> DataFrame:
    """Stations and dates with far fewer or far more departures than usual."""
    return unusual_station_days(clean_trips(tables.raw_trips(spark, base)))
