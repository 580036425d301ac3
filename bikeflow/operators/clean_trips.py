"""Trips that pass the declared checks: repaired where the meaning is plain, one row per ride.

Rows loaded twice, republished months and spelling differences between
archives leave several rows for one ride. The one from the newest archive
month stays whole; fields of different rows are never mixed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bikeflow.operators.history_checks import rejection_reason
from bikeflow.operators.latest import latest_per_key
from bikeflow.operators.staging import stage_history
from bikeflow.schemas import STAGED_COLUMNS

CLEAN_COLUMNS = (*(c for c in STAGED_COLUMNS if c != "source_period"), "month", "city")


def _category(column: str) -> Column:
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def _name(column: str) -> Column:
    return F.regexp_replace(F.trim(column), "  +", " ")


def _station_id(column: str) -> Column:
    """Numeric ids with at least two decimals, as some archives drop trailing zeros."""
    given = F.col(column)
    return F.when(given.rlike(r"^[0-9]+\z"), F.concat(given, F.lit(".00"))).when(given.rlike(r"^[0-9]+[.][0-9]\z"), F.concat(given, F.lit("0"))).otherwise(given)


REPAIRS = {
    "rideable_type": _category,
    "member_casual": _category,
    "start_station_name": _name,
    "end_station_name": _name,
    "start_station_id": _station_id,
    "end_station_id": _station_id,
}


def repaired(raw: DataFrame) -> DataFrame:
    """Raw rows with types in lower case, single spaces in names and one spelling of station ids."""
    return raw.withColumns({column: repair(column) for column, repair in REPAIRS.items()})


def clean_trips(raw: DataFrame) -> DataFrame:
    """One staged trip per ride id, out of the rows that pass the checks once repaired.

    Of several rows the largest by archive month stays, then by end time, then
    by all columns in order; nulls are smallest.
    """
    good = repaired(raw).where(rejection_reason(raw).isNull())
    staged = stage_history(good, keep=("month", "city")).select(*CLEAN_COLUMNS)
    return latest_per_key(staged, ["ride_id"], ["month", "ended_at"]).select(*CLEAN_COLUMNS)


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that fail a check even when repaired, as they came, with the reason."""
    whole = raw.withColumn("given", F.struct(*raw.columns))
    return repaired(whole).withColumn("reason", rejection_reason(whole)).where("reason is not null").select("given.*", "reason")


def _category_sql(column: str) -> str:
    return f"translate(trim({column}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS {column}"


def _name_sql(column: str) -> str:
    return f"array_to_string(list_filter(string_split({column}, ' '), lambda word: word <> ''), ' ') AS {column}"


def _station_id_sql(column: str) -> str:
    decimals = f"length(split_part({column}, '.', 2))"
    padded = f"{column} || CASE {decimals} WHEN 0 THEN '.00' WHEN 1 THEN '0' ELSE '' END"
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+([.][0-9]+)?') THEN {padded} ELSE {column} END AS {column}"


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ("month", "ended_at", *CLEAN_COLUMNS))
# The clean trips as a common table expression, with the steps before it.
CLEAN_TRIPS_CTE_SQL = f"""repaired AS (
    SELECT * REPLACE ({_category_sql("rideable_type")}, {_category_sql("member_casual")},
        {_name_sql("start_station_name")}, {_name_sql("end_station_name")},
        {_station_id_sql("start_station_id")}, {_station_id_sql("end_station_id")},
        try_cast(started_at AS TIMESTAMP) AS started_at, try_cast(ended_at AS TIMESTAMP) AS ended_at)
    FROM raw_trips),
typed AS (
    SELECT *, rideable_type AS bike_type, member_casual AS rider_type,
        datediff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) AS ride_duration_seconds
    FROM repaired
    WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
        AND coalesce(rideable_type, 'classic_bike') IN ('classic_bike', 'electric_bike')
        AND coalesce(member_casual, 'member') IN ('member', 'casual')),
clean AS (
    SELECT {", ".join(CLEAN_COLUMNS)} FROM typed
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY {_ORDER}) = 1)"""
CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE_SQL}\nSELECT * FROM clean"
