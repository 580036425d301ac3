"""Archive listing jobs over the bucket listing and member directory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bikeflow.operators import archives
from bikeflow.sources import tables


def manifest_of_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Dated objects of the listing with the month and city their keys encode."""
    return archives.archive_manifest(tables.bucket_objects(spark, base))


def three_newest_objects(spark: SparkSession, base: str) -> DataFrame:
    """The three most recently modified objects with their months and the window they imply."""
    return archives.recent_archives(tables.bucket_objects(spark, base), k=3)


def archives_in_window(spark: SparkSession, base: str) -> DataFrame:
    """Dated archives in the rolling twelve-month window ending at the newest month in any key."""
    return archives.rolling_archives(tables.bucket_objects(spark, base), months=12)


def csv_members_in_window(spark: SparkSession, base: str) -> DataFrame:
    """CSV members of the in-window archives, in archive order, as the history load reads them."""
    return archives.archive_members(spark, tables.bucket_objects(spark, base), tables.zip_members(spark, base))


def first_csv_member_per_archive(spark: SparkSession, base: str) -> DataFrame:
    """The first CSV member of every '.zip' object, as the snapshot load reads it."""
    return archives.first_csv_members(tables.bucket_objects(spark, base), tables.zip_members(spark, base))


def bucket_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every object with its month, city, window membership, member count and CSV bytes."""
    return archives.archive_inventory(tables.bucket_objects(spark, base), tables.zip_members(spark, base))


def member_headers(spark: SparkSession, base: str) -> DataFrame:
    """Byte-order mark, UTF-8 validity and header layout of every CSV member, to catch drift before loading."""
    return archives.member_schema_drift(tables.zip_members(spark, base))
