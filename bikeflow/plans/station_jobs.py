"""Station history jobs: naming versions, identity groups and the merged dimension."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bikeflow.operators import station_history, stations
from bikeflow.operators.staging import stage_history
from bikeflow.session import fresh_path
from bikeflow.sources import tables
from bikeflow.sources.catalog import MARTS, Warehouse

STATE_TABLE = f"{MARTS}.station_state"
MERGED_MONTHS = "merged_months"


def _appearances(spark: SparkSession, base: str) -> DataFrame:
    return stations.station_appearances(stage_history(tables.raw_trips(spark, base)))


def station_name_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every station's naming history as dated versions."""
    return station_history.station_name_history(_appearances(spark, base))


def stations_linked_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Groups of station ids linked through shared names."""
    return station_history.station_identity_groups(_appearances(spark, base))


def merge_month_into_dimension(warehouse: Warehouse, raw: DataFrame, month: datetime) -> None:
    """Merge one archive month of raw trips into the stored dimension state, unless it holds that month.

    The merged state is written as a new version and the catalog table is
    pointed at it, so readers always see a complete state. Its rows name the
    months merged so far, so state and record change together and a month
    that is tried again doesn't count twice.
    """
    merged_months = _merged_months(warehouse)
    if month in merged_months:
        return
    # Text keeps the wall-clock month; a datetime literal would pass through the session zone.
    batch = raw.where(F.col("month") == F.lit(str(month)).cast("timestamp_ntz"))
    merged = station_history.dimension_state(stations.station_appearances(stage_history(batch), carry=()))
    if warehouse.owns(STATE_TABLE):
        merged = station_history.merge_dimension_state(_stored_state(warehouse), merged)
    months = F.array(*(F.lit(str(m)).cast("timestamp_ntz") for m in [*merged_months, month]))
    merged = merged.withColumn(MERGED_MONTHS, months)
    location = f"{warehouse.location(STATE_TABLE)}/{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(location)
    warehouse.register(STATE_TABLE, location, merged.schema)


def _merged_months(warehouse: Warehouse) -> list[datetime]:
    """The months in the stored state; every row of it has the same list."""
    row = warehouse.spark.table(STATE_TABLE).select(MERGED_MONTHS).first() if warehouse.owns(STATE_TABLE) else None
    return row[0] if row else []


def _stored_state(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.table(STATE_TABLE).drop(MERGED_MONTHS)


def upsert_by_month(warehouse: Warehouse, raw: DataFrame, months: list[datetime] | None = None) -> DataFrame:
    """Build or extend the station dimension by merging one archive month at a time.

    ``months`` gives the merge order; by default every month of ``raw`` in
    ascending order (a short list, one entry per archive month). Months that
    an earlier call on the same warehouse merged are left out.
    """
    if months is None:
        months = sorted(r["month"] for r in raw.select("month").distinct().collect())
    for month in months:
        merge_month_into_dimension(warehouse, raw, month)
    if not warehouse.owns(STATE_TABLE):
        # No batch to merge: the dimension of no trips.
        nothing = stations.station_appearances(stage_history(raw.limit(0)), carry=())
        return station_history.dimension_from_state(station_history.dimension_state(nothing))
    return station_history.dimension_from_state(_stored_state(warehouse))


def dimension_merged_by_month(spark: SparkSession, base: str) -> DataFrame:
    """The station dimension built by merging one archive month at a time."""
    warehouse = Warehouse(spark, fresh_path(spark, "warehouse"))
    return upsert_by_month(warehouse, tables.raw_trips(spark, base))


def dimension_at_each_month_end(spark: SparkSession, base: str) -> DataFrame:
    """The station dimension as of the end of every archive month of the history."""
    appearances = stations.station_appearances(stage_history(tables.raw_trips(spark, base), keep=("month",)), carry=("month",))
    return station_history.dimension_by_month(appearances)
