"""Input tables stored as Parquet under one base folder, one table per ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUCKET_OBJECTS = "bucket_objects"
ZIP_MEMBERS = "zip_members"
RAW_TRIPS = "raw_trips"
RAW_SNAPSHOT = "raw_snapshot"


def table_path(base: str, name: str) -> str:
    """Location of input table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one input table; filters and column choices reach the Parquet reader."""
    return spark.read.parquet(table_path(base, name))


def bucket_objects(spark: SparkSession, base: str) -> DataFrame:
    """The bucket listing."""
    return read_table(spark, base, BUCKET_OBJECTS)


def zip_members(spark: SparkSession, base: str) -> DataFrame:
    """The archive members with their uncompressed bytes."""
    return read_table(spark, base, ZIP_MEMBERS)


def raw_trips(spark: SparkSession, base: str) -> DataFrame:
    """The raw trip history."""
    return read_table(spark, base, RAW_TRIPS)


def raw_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The raw snapshot of the newest archive's first CSV."""
    return read_table(spark, base, RAW_SNAPSHOT)
