"""Staging: raw trip rows to typed, renamed trip records.

Staging drops, merges and deduplicates nothing: one staged row per raw row.
Trip times become TIMESTAMP_NTZ (bad text fails the job, null stays null)
and ``ride_duration_seconds`` counts second boundaries between the two
times, so 08:00:00.9 to 08:00:01.1 is one second and an end before the
start is negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bikeflow.functions.trip_times import duration_seconds_sql, period_label_sql, strict_timestamp_sql
from bikeflow.schemas import STAGED_COLUMNS


def _typed_sql(period_sql: str, keep: tuple[str, ...]) -> list[str]:
    return [
        "ride_id",
        "start_station_id",
        "end_station_id",
        f"{strict_timestamp_sql('started_at')} AS started_at",
        f"{strict_timestamp_sql('ended_at')} AS ended_at",
        "rideable_type AS bike_type",
        "member_casual AS rider_type",
        "start_station_name",
        "end_station_name",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        f"{period_sql} AS source_period",
        *keep,
    ]


def _final_sql(keep: tuple[str, ...]) -> list[str]:
    out = []
    for c in STAGED_COLUMNS:
        if c == "ride_duration_seconds":
            out.append(f"{duration_seconds_sql('started_at', 'ended_at')} AS ride_duration_seconds")
        else:
            out.append(c)
    return out + list(keep)


def stage_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage a raw snapshot (it carries its own ``source_period``)."""
    return raw.selectExpr(*_typed_sql("source_period", keep)).selectExpr(*_final_sql(keep))


def stage_history(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage raw history; the period label comes from each row's archive month.

    ``keep`` names raw columns (such as ``month`` and ``city``) to carry
    through after the 15 staged columns.
    """
    return raw.selectExpr(*_typed_sql(period_label_sql("month"), keep)).selectExpr(*_final_sql(keep))


def staging_view_sql(source_table: str, from_history: bool = False) -> str:
    """SELECT text of the staging model over a catalog table, for a published view."""
    period = period_label_sql("month") if from_history else "source_period"
    inner = ",\n       ".join(_typed_sql(period, ()))
    outer = ",\n       ".join(_final_sql(()))
    return f"SELECT {outer}\nFROM (SELECT {inner}\n      FROM {source_table}) AS typed"


# DuckDB text of the staged history (raw_trips staged row for row, keeping
# month and city), the common first step of the checking SQL of the
# history queries.
STAGED_HISTORY_CTE_SQL = """staged AS (
    SELECT ride_id, start_station_id, end_station_id,
           CAST(started_at AS TIMESTAMP) AS started_at,
           CAST(ended_at AS TIMESTAMP) AS ended_at,
           datediff('second', date_trunc('second', CAST(started_at AS TIMESTAMP)),
                    date_trunc('second', CAST(ended_at AS TIMESTAMP))) AS ride_duration_seconds,
           rideable_type AS bike_type, member_casual AS rider_type,
           start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng,
           upper(strftime(month, '%b_%Y')) AS source_period,
           month, city
    FROM raw_trips
)"""

# DuckDB text of the staged snapshot.
STAGED_SNAPSHOT_CTE_SQL = """staged AS (
    SELECT ride_id, start_station_id, end_station_id,
           CAST(started_at AS TIMESTAMP) AS started_at,
           CAST(ended_at AS TIMESTAMP) AS ended_at,
           datediff('second', date_trunc('second', CAST(started_at AS TIMESTAMP)),
                    date_trunc('second', CAST(ended_at AS TIMESTAMP))) AS ride_duration_seconds,
           rideable_type AS bike_type, member_casual AS rider_type,
           start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng,
           source_period
    FROM raw_snapshot
)"""

_STAGED_SELECT = """SELECT ride_id, start_station_id, end_station_id, started_at, ended_at,
       ride_duration_seconds, bike_type, rider_type, start_station_name, end_station_name,
       start_lat, start_lng, end_lat, end_lng, source_period
FROM staged"""

STAGED_TRIPS_SQL = "WITH " + STAGED_SNAPSHOT_CTE_SQL + "\n" + _STAGED_SELECT
STAGED_HISTORY_SQL = "WITH " + STAGED_HISTORY_CTE_SQL + "\n" + _STAGED_SELECT
