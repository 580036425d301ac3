"""Fleet jobs over the trip history: facts, stock, bikes in use, nearest stations and nightly moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bikeflow.operators import balances, nearest_station, rebalancing, stations
from bikeflow.operators.staging import stage_history
from bikeflow.operators.station_history import station_name_history
from bikeflow.operators.trip_facts import trip_facts
from bikeflow.session import fresh_path, spread
from bikeflow.sources import tables
from bikeflow.sources.catalog import MARTS, Warehouse

FACT_TABLE = f"{MARTS}.fct_trips"
VERSION_TABLE = f"{MARTS}.dim_station_versions"


def rows_once(raw: DataFrame) -> DataFrame:
    """Each different row once.

    Rows are dealt out by their text before they are compared. Otherwise every
    task that reads trips would first hold all different ones of its file part.
    """
    return spread(raw, *(name for name, kind in raw.dtypes if kind == "string")).distinct()


def _once(spark: SparkSession, base: str) -> DataFrame:
    """The staged history, keeping the city, with rows that were loaded repeatedly taken once."""
    return stage_history(rows_once(tables.raw_trips(spark, base)), keep=("city",))


def build_trip_facts(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Replace the dimension of station versions and the fact table that refers to it; returns the facts."""
    staged = stage_history(raw, keep=("city",))
    versions = warehouse.write(station_name_history(stations.station_appearances(staged)), VERSION_TABLE)
    return warehouse.write(trip_facts(staged, versions), FACT_TABLE)


def trip_fact_table(spark: SparkSession, base: str) -> DataFrame:
    """Build the trip facts over the whole history in a fresh warehouse."""
    return build_trip_facts(Warehouse(spark, fresh_path(spark, "warehouse")), tables.raw_trips(spark, base))


def stock_needed_at_midnight(spark: SparkSession, base: str) -> DataFrame:
    """Bikes and free docks each station needed to get through each day."""
    return balances.station_stock_need(stations.station_appearances(_once(spark, base)))


def fleet_in_use(spark: SparkSession, base: str) -> DataFrame:
    """Most trips under way at once and hours ridden, by city and day."""
    return balances.bikes_in_use(_once(spark, base))


def _latest(spark: SparkSession, base: str) -> DataFrame:
    return stations.station_latest(stations.station_appearances(stage_history(tables.raw_trips(spark, base))))


def trip_ends_at_nearest_station(spark: SparkSession, base: str) -> DataFrame:
    """The nearest station to every trip end that has a position but no station."""
    return nearest_station.assign_nearest_station(stage_history(tables.raw_trips(spark, base)), _latest(spark, base))


def nightly_bike_moves(spark: SparkSession, base: str) -> DataFrame:
    """The bikes to move each night so that stations start the next day as they did this one."""
    return rebalancing.rebalancing_plan(stock_needed_at_midnight(spark, base), _latest(spark, base))
