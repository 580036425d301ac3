"""Loading archive members into the raw snapshot and raw history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bikeflow.functions.archive_keys import is_csv_member
from bikeflow.operators import archives
from bikeflow.plans.member_loads import resume_history_load
from bikeflow.schemas import RAW_HISTORY, TRIP_COLUMNS
from bikeflow.sources import tables
from bikeflow.sources.catalog import RAW, Warehouse
from bikeflow.sources.csv_members import ISO_8859_1, UTF_8, decode_members, member_trip_rows
from bikeflow.sources.zip_archives import list_archives, list_members, spread_members
from bikeflow.session import fresh_path

SNAPSHOT_TABLE = f"{RAW}.trips_snapshot"
HISTORY_TABLE = f"{RAW}.trips_history"
DEFAULT_PERIOD = "DEC_2026"


def snapshot_member(objects: DataFrame, members: DataFrame) -> DataFrame:
    """The member the snapshot load reads: first CSV member of the newest '.zip' object.

    Ties on modification time go to the smaller key. Fails when that object
    has no CSV member.
    """
    newest = archives.newest_first(objects.where(F.col("key").endswith(".zip")).select("key", "last_modified")).limit(1)
    chosen = newest.collect()
    if not chosen:
        raise ValueError("the bucket holds no '.zip' object")
    key = chosen[0]["key"]
    first = archives.first_csv_members(objects.where(F.col("key") == key), members.select("object_key", "member_index", "member_name")).collect()
    if not first:
        raise ValueError(f"archive {key} holds no CSV member")
    index = first[0]["member_index"]
    return members.where((F.col("object_key") == key) & (F.col("member_index") == index)).select(
        "object_key",
        "member_index",
        "content",
        F.lit(None).cast("timestamp_ntz").alias("month"),
        F.lit(None).cast("string").alias("city"),
    )


def snapshot_records(objects: DataFrame, members: DataFrame, first: int | None = None) -> DataFrame:
    """Decoded records of the snapshot member (UTF-8), with their position in the file; only the ``first`` ones if given."""
    return decode_members(snapshot_member(objects, members), UTF_8, first=first)


def snapshot_rows(objects: DataFrame, members: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Trip records of the snapshot member stamped with the period label."""
    return snapshot_records(objects, members).select(*TRIP_COLUMNS, F.lit(period).alias("source_period"))


def snapshot_sample(objects: DataFrame, members: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records of the snapshot member in file order, numbered from 1."""
    return (
        snapshot_records(objects, members, first=n)
        .select(F.col("record_number").cast("int").alias("row_number"), *TRIP_COLUMNS)
    )


def load_snapshot(warehouse: Warehouse, objects: DataFrame, members: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Replace the raw snapshot table with the newest archive's first CSV member."""
    return warehouse.write(snapshot_rows(objects, members, period), SNAPSHOT_TABLE, mode="overwrite")


def history_rows(spark: SparkSession, objects: DataFrame, members: DataFrame, months: int = 12) -> DataFrame:
    """Trip rows of every CSV member of every in-window archive, tagged with month and city."""
    return member_trip_rows(archives.members_in_window(spark, objects, members, months), ISO_8859_1)


def load_history(
    warehouse: Warehouse,
    objects: DataFrame,
    members: DataFrame,
    mode: str = "errorifexists",
    months: int = 12,
    table: str = HISTORY_TABLE,
) -> DataFrame:
    """Load the rolling window into the history table in one write job.

    The table is partitioned by month and city. The default mode fails when
    the table exists; ``overwrite`` and ``append`` replace or extend it.
    """
    rows = history_rows(warehouse.spark, objects, members, months)
    return warehouse.write(rows, table, mode=mode, partition_by=("month", "city")).select(*RAW_HISTORY.fieldNames())


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_path(spark, "warehouse"))


def snapshot_table_from_archives(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw snapshot into a fresh warehouse and return the stored table."""
    return load_snapshot(_warehouse(spark), tables.bucket_objects(spark, base), tables.zip_members(spark, base))


def snapshot_head(spark: SparkSession, base: str) -> DataFrame:
    """The first five records of the member the snapshot load reads, in file order."""
    return snapshot_sample(tables.bucket_objects(spark, base), tables.zip_members(spark, base), 5)


def history_table_from_archives(spark: SparkSession, base: str) -> DataFrame:
    """Load the rolling history into a fresh warehouse and return the stored table."""
    return load_history(_warehouse(spark), tables.bucket_objects(spark, base), tables.zip_members(spark, base), mode="overwrite")


def decoded_window_members(spark: SparkSession, base: str) -> DataFrame:
    """Every in-window CSV member decoded, each record with its member and position."""
    objects, members = tables.bucket_objects(spark, base), tables.zip_members(spark, base)
    return decode_members(archives.members_in_window(spark, objects, members), ISO_8859_1)


def history_load_with_restart(spark: SparkSession, base: str) -> DataFrame:
    """Load the rolling history, stop after the first committed month, then restart to the end.

    The returned table equals what one uninterrupted load gives.
    """
    warehouse = _warehouse(spark)
    objects, members = tables.bucket_objects(spark, base), tables.zip_members(spark, base)
    resume_history_load(warehouse, HISTORY_TABLE, objects, members, stop_after=1)
    return resume_history_load(warehouse, HISTORY_TABLE, objects, members)


def archive_members_from_storage(spark: SparkSession, listing: DataFrame, archive_rows: list) -> DataFrame:
    """The CSV members of the given archives, with the paths of their ZIP files."""
    keys = [r["key"] for r in archive_rows]
    chosen = listing.where(F.col("key").isin(keys))
    members = list_members(chosen).where(is_csv_member(F.col("member_name")))
    return spread_members(members)


def load_history_from_storage(warehouse: Warehouse, root: str, mode: str = "errorifexists", months: int = 12, table: str = HISTORY_TABLE) -> DataFrame:
    """Load the rolling window straight from the ZIP archives under ``root``.

    Archives outside the window are never opened: the window is chosen from
    the listing, and only its archives' directories and CSV members are read.
    """
    spark = warehouse.spark
    listing = list_archives(spark, root)
    rows = archives.window_rows(listing, months)
    members = archive_members_from_storage(spark, listing, rows)
    trips = member_trip_rows(archives.members_of_archives(spark, members, rows), ISO_8859_1)
    return warehouse.write(trips, table, mode=mode, partition_by=("month", "city")).select(*RAW_HISTORY.fieldNames())
