"""Streaming jobs over the input tables, run until the available input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bikeflow.plans.member_loads import MemberLoad
from bikeflow.schemas import RAW_HISTORY
from bikeflow.session import fresh_path
from bikeflow.sources import tables
from bikeflow.sources.catalog import MARTS, RAW, Warehouse
from bikeflow.streaming import trip_streams

BUCKET_SCHEMA = "key string, last_modified timestamp, size_bytes bigint, etag string, storage_class string"


def _table_stream(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """One input table as a stream, stored as a single file or as a folder, partitioned or not.

    Fails if there is no such table. A stream can read a folder or a pattern
    but not one file, so a single file is named by a pattern that only it matches.
    """
    path = tables.table_path(base, name)
    files = tables.read_table(spark, base, name).inputFiles()
    single = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
    return trip_streams.table_stream(spark, f"{path[:-1]}[{path[-1]}]" if single else path, schema)


def _raw_stream(spark: SparkSession, base: str) -> DataFrame:
    return _table_stream(spark, base, tables.RAW_TRIPS, RAW_HISTORY)


def staged_trip_stream(spark: SparkSession, base: str) -> DataFrame:
    """The history staged by a streaming job into a file sink, read back when drained."""
    root = fresh_path(spark, "stream-stage")
    trip_streams.drain(trip_streams.stage_stream(_raw_stream(spark, base), f"{root}/staged", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/staged")


def _aggregate(spark: SparkSession, base: str, name: str, start) -> DataFrame:
    root = fresh_path(spark, "stream")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    trip_streams.drain(start(_raw_stream(spark, base), warehouse, name, f"{root}/checkpoint"))
    return warehouse.stored(name)


def streamed_station_usage(spark: SparkSession, base: str) -> DataFrame:
    """Station usage kept by a streaming aggregation, read back when drained."""
    return _aggregate(spark, base, f"{MARTS}.station_usage_stream", trip_streams.usage_stream)


def streamed_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Trips per city and day kept by a streaming aggregation, read back when drained."""
    return _aggregate(spark, base, f"{MARTS}.daily_trips_stream", trip_streams.daily_count_stream).select("city", "date_day", "trips")


def streamed_station_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The station dimension kept by a streaming aggregation, read back when drained."""
    return _aggregate(spark, base, f"{MARTS}.dim_stations_stream", trip_streams.dimension_stream)


def streamed_archive_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest archives from 2026-01 on as the bucket listing streams in; returns the history."""
    root = fresh_path(spark, "stream-ingest")
    load = MemberLoad(Warehouse(spark, f"{root}/warehouse"), f"{RAW}.trips_history_stream")
    objects = _table_stream(spark, base, tables.BUCKET_OBJECTS, BUCKET_SCHEMA)
    trip_streams.drain(trip_streams.archive_ingest_stream(objects, tables.zip_members(spark, base), load, f"{root}/checkpoint"))
    return load.rows()
