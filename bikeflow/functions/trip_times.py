"""Trip time expressions.

Trip times are local wall-clock text without a zone. They are cast to
TIMESTAMP_NTZ and durations are counted from date and time-of-day fields,
so a trip across a daylight-saving change keeps its wall-clock length in
any session time zone. The expressions are SQL text so that the staged view
published in the catalog and the DataFrame code share one definition.
"""

from __future__ import annotations


def wall_time_sql(column: str) -> str:
    """Trip text as TIMESTAMP_NTZ, null unless it is ``YYYY-MM-DD HH:MM:SS`` with an optional fraction.

    A plain cast would also take a bare year or month, and drop a zone.
    """
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"
    return f"CASE WHEN {column} RLIKE r'{shape}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"


def strict_timestamp_sql(column: str) -> str:
    """Cast trip text to TIMESTAMP_NTZ; null stays null, other bad text fails the job."""
    parsed = wall_time_sql(column)
    return (
        f"CASE WHEN {column} IS NOT NULL AND ({parsed}) IS NULL "
        f"THEN raise_error(concat('not a wall-clock timestamp: ', {column})) "
        f"ELSE {parsed} END"
    )


def wall_seconds_sql(column: str) -> str:
    """Whole seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, fraction dropped."""
    return (
        f"(CAST(datediff(to_date({column}), DATE'1970-01-01') AS BIGINT) * 86400"
        f" + hour({column}) * 3600 + minute({column}) * 60 + second({column}))"
    )


def duration_seconds_sql(start: str, end: str) -> str:
    """Signed count of second boundaries between two TIMESTAMP_NTZ values."""
    return f"({wall_seconds_sql(end)} - {wall_seconds_sql(start)})"


def period_label_sql(month: str) -> str:
    """Period label of an archive month, e.g. JAN_2026 for 2026-01-01."""
    return f"upper(date_format({month}, 'MMM_yyyy'))"


def micros_of_day_sql(column: str) -> str:
    """Microseconds since midnight of a TIMESTAMP_NTZ."""
    return f"CAST((hour({column}) * 3600 + minute({column}) * 60 + extract(SECOND FROM {column})) * 1000000 AS BIGINT)"
