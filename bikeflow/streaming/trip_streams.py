"""Streaming versions of staging, station usage, daily counts, the station dimension and ingest.

Each job reads a folder of Parquet files as a stream (new files are new
input), keeps its progress and aggregation state in a checkpoint folder and
can be stopped and restarted at any point without losing or repeating rows:

* staged rows go to a file sink, whose commit log makes every micro-batch
  appear exactly once;
* running aggregates keep their state in Spark's state store with no
  watermark, so late rows are never dropped; each micro-batch replaces the
  stored result table by the complete, current aggregate (one row per
  station or per city and day, a small table);
* archive ingest hands each micro-batch of new bucket objects to the
  member ledger, which skips members already committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bikeflow.functions.archive_keys import archive_city, archive_month
from bikeflow.operators import station_history, stations
from bikeflow.operators.staging import stage_history
from bikeflow.operators.trip_stats import trips_per_city_day
from bikeflow.plans.member_loads import MemberLoad
from bikeflow.sources.catalog import Warehouse


def table_stream(spark: SparkSession, folder: str, schema: T.StructType | str, name_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``name_glob`` read as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_stream(raw: DataFrame, sink_path: str, checkpoint: str) -> StreamingQuery:
    """Stage raw history rows as they arrive and append them to a Parquet sink."""
    return (
        stage_history(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink_path)
    )


def _replace_each_batch(result: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, finish=None) -> StreamingQuery:
    """Replace ``table`` after each batch; readers see the result of one batch or the next."""

    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.write(finish(batch) if finish else batch, table)

    return (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def usage_stream(raw: DataFrame, warehouse: Warehouse, table: str, checkpoint: str) -> StreamingQuery:
    """Keep per-station usage counts and activity span current in a stored table."""
    usage = stations.station_usage(stations.station_appearances(stage_history(raw), carry=()))
    return _replace_each_batch(usage, warehouse, table, checkpoint)


def daily_count_stream(raw: DataFrame, warehouse: Warehouse, table: str, checkpoint: str) -> StreamingQuery:
    """Keep trips per city and start date current; late rows update their own day."""
    return _replace_each_batch(trips_per_city_day(stage_history(raw, keep=("city",))), warehouse, table, checkpoint)


def dimension_stream(raw: DataFrame, warehouse: Warehouse, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the station dimension current: state holds every station, named or not."""
    state = station_history.dimension_state(stations.station_appearances(stage_history(raw), carry=()))
    return _replace_each_batch(state, warehouse, table, checkpoint, station_history.dimension_from_state)


def archive_ingest_stream(
    objects: DataFrame,
    members: DataFrame,
    load: MemberLoad,
    checkpoint: str,
    start_month: dt.date | str = "2026-01-01",
) -> StreamingQuery:
    """Load the CSV members of every newly listed archive dated on or after ``start_month``.

    ``objects`` is a stream of bucket listing rows. Each micro-batch's new
    archives (a few rows of metadata) are collected and their members are
    loaded through the member ledger, so a replayed batch adds nothing twice.
    """
    start = F.lit(str(start_month)).cast("date")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select(
            "key", "last_modified", archive_month(F.col("key")).alias("month"), archive_city(F.col("key")).alias("city")
        ).where(F.col("month") >= start)
        rows = dated.orderBy("last_modified", "key").collect()
        if rows:
            load.load(members, rows)

    return objects.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest).trigger(availableNow=True).start()
