"""The trip fact table, which refers to the calendar and to dated station names.

A trip's station version is the last one that began at or before the trip's
time. Trips and version changes are ordered together, station by station and
day by day, so a hub station is spread over its days; each day begins with the
version it inherits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bikeflow.operators.staging import STAGED_HISTORY_CTE_SQL
from bikeflow.operators.station_history import STATION_NAME_HISTORY_SQL
from bikeflow.session import spread

FACT_COLUMNS = (
    "ride_id",
    "city",
    "started_at",
    "ended_at",
    "start_date",
    "end_date",
    "start_station_id",
    "start_station_version",
    "end_station_id",
    "end_station_version",
    "bike_type",
    "rider_type",
    "ride_duration_seconds",
)
#: Trips without a station or time have nothing to look up and are spread over so many groups.
UNKNOWN_GROUPS = 4096


def with_version_in_force(trips: DataFrame, versions: DataFrame, station: str, time: str, name: str) -> DataFrame:
    """Add column ``name``: the highest version of ``station`` whose ``valid_from`` is at or before ``time``.

    It is null if the station or the time is null or no version had begun.
    ``versions`` has ``station_id``, ``version`` and ``valid_from``, with
    versions numbered in time order. No trip is dropped or merged.
    """
    place = ["_station", "_day"]
    changes = versions.select(F.col("station_id").alias("_station"), F.to_date("valid_from").alias("_day"), F.col("valid_from").alias("_at"), F.col("version").alias("_version"))
    keyed = trips.select("*", F.col(station).alias("_station"), F.to_date(time).alias("_day"), F.col(time).alias("_at"))
    days = keyed.where("_station is not null and _day is not null").select(*place).distinct()
    earlier = Window.partitionBy("_station").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (
        days.unionByName(changes.select(*place, "_version"), allowMissingColumns=True)
        .groupBy(*place)
        .agg(F.max("_version").alias("_version"))
        .select(*place, F.col("_day").cast("timestamp_ntz").alias("_at"), F.max("_version").over(earlier).alias("_version"))
        .where("_version is not null")
    )
    unknown = F.when(F.col("_station").isNull() | F.col("_at").isNull(), F.pmod(F.xxhash64(*trips.columns), F.lit(UNKNOWN_GROUPS)))
    events = keyed.select("*", F.lit(True).alias("_trip"), unknown.alias("_unknown")).unionByName(changes.unionByName(inherited), allowMissingColumns=True)
    # Without a frame, the window takes in all rows of the same moment.
    so_far = Window.partitionBy(*place, "_unknown").orderBy("_at")
    return spread(events, *place, "_unknown").withColumn(name, F.max("_version").over(so_far)).where("_trip").select(*trips.columns, name)


def trip_facts(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per staged trip (with ``city``), keyed to the calendar and to the station versions in force."""
    dated = staged.select("*", F.to_date("started_at").alias("start_date"), F.to_date("ended_at").alias("end_date"))
    needed = dated.select(*(c for c in FACT_COLUMNS if not c.endswith("_version")))
    started = with_version_in_force(needed, versions, "start_station_id", "started_at", "start_station_version")
    return with_version_in_force(started, versions, "end_station_id", "ended_at", "end_station_version").select(*FACT_COLUMNS)


TRIP_FACTS_SQL = f"""WITH {STAGED_HISTORY_CTE_SQL},
versions AS (SELECT station_id, valid_from, max(version) AS version FROM ({STATION_NAME_HISTORY_SQL}) GROUP BY ALL)
SELECT ride_id, city, started_at, ended_at, CAST(started_at AS DATE) AS start_date, CAST(ended_at AS DATE) AS end_date,
       start_station_id, s.version AS start_station_version, end_station_id, e.version AS end_station_version,
       bike_type, rider_type, ride_duration_seconds
FROM staged
ASOF LEFT JOIN versions s ON start_station_id = s.station_id AND started_at >= s.valid_from
ASOF LEFT JOIN versions e ON end_station_id = e.station_id AND ended_at >= e.valid_from"""
