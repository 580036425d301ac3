"""Data checks: unique, not-null and accepted values, and the report over all declared checks.

A check selects failing rows (or failing values) and passes when there are
none. Checks report only: they never filter or deduplicate the data they
check. Null values pass the unique and accepted-values checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.operators.staging import STAGED_HISTORY_CTE_SQL, STAGED_SNAPSHOT_CTE_SQL
from bikeflow.schemas import BIKE_TYPES, RIDER_TYPES

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value held by two or more rows, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose value in ``column`` is null."""
    return df.where(F.col(column).isNull())


def _outside(column: str, values) -> F.Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(*values)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per distinct non-null value outside ``values`` (exact text), with its row count."""
    return (
        df.where(_outside(column, values))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _rows(model: str, failures: list[tuple[str, str, F.Column]], df: DataFrame) -> DataFrame:
    """Evaluate several failure counts in one aggregation and stack them into report rows."""
    counted = df.agg(*[c.alias(f"f{i}") for i, (_, _, c) in enumerate(failures)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(column).alias("column_name"),
                    F.lit(check).alias("check_name"),
                    F.col(f"f{i}").cast("bigint").alias("failures"),
                )
                for i, (column, check, _) in enumerate(failures)
            ]
        )
    )
    return counted.select(stacked)


def _key_rows(model: str, column: str, df: DataFrame) -> DataFrame:
    """Unique and not-null checks of a key from one grouped count.

    The null group of the count gives the not-null failures, so the model
    is computed and scanned once for both checks.
    """
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(column)
    return _rows(
        model,
        [
            (column, UNIQUE, F.count_if(key.isNotNull() & (F.col("_n") > 1))),
            (column, NOT_NULL, F.coalesce(F.sum(F.when(key.isNull(), F.col("_n"))), F.lit(0))),
        ],
        per_value,
    )


def _null_count(column: str) -> F.Column:
    return F.count_if(F.col(column).isNull())


def _bad_values(column: str, values) -> F.Column:
    return F.count_distinct(F.when(_outside(column, values), F.col(column)))


def trip_checks(trips: DataFrame) -> list[DataFrame]:
    """The declared checks of staged trips; one on a column that ``trips`` lacks is left out."""
    checks = [
        ("started_at", NOT_NULL, _null_count),
        ("ended_at", NOT_NULL, _null_count),
        ("source_period", NOT_NULL, _null_count),
        ("rider_type", ACCEPTED_VALUES, lambda column: _bad_values(column, RIDER_TYPES)),
        ("bike_type", ACCEPTED_VALUES, lambda column: _bad_values(column, BIKE_TYPES)),
    ]
    counts = [(column, check, failures(column)) for column, check, failures in checks if column in trips.columns]
    return [_key_rows("staged_trips", "ride_id", trips.select("ride_id")), _rows("staged_trips", counts, trips)]


def station_checks(station_dimension: DataFrame) -> DataFrame:
    """The declared checks of the station dimension."""
    return _key_rows("station_dimension", "station_id", station_dimension)


def quality_report(staged_trips: DataFrame, station_dimension: DataFrame, calendar: DataFrame) -> DataFrame:
    """The eleven declared checks of the staged trips and both dimensions, one row each."""
    parts = [*trip_checks(staged_trips), station_checks(station_dimension), _key_rows("calendar_dimension", "date_day", calendar)]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


CHECK_UNIQUE_RIDE_ID_SQL = (
    "WITH " + STAGED_HISTORY_CTE_SQL + """
SELECT ride_id AS unique_field, count(*) AS n_records
FROM staged WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1"""
)

CHECK_NOT_NULL_STARTED_AT_SQL = (
    "WITH " + STAGED_HISTORY_CTE_SQL + """
SELECT ride_id, start_station_id, end_station_id, started_at, ended_at, ride_duration_seconds,
       bike_type, rider_type, start_station_name, end_station_name, start_lat, start_lng,
       end_lat, end_lng, source_period
FROM staged WHERE started_at IS NULL"""
)

CHECK_ACCEPTED_RIDER_TYPES_SQL = (
    "WITH " + STAGED_HISTORY_CTE_SQL + """
SELECT rider_type AS value_field, count(*) AS n_records
FROM staged WHERE rider_type IS NOT NULL AND rider_type NOT IN ('member', 'casual')
GROUP BY rider_type"""
)


def _report_sql(staged_cte: str) -> str:
    return (
        "WITH " + staged_cte + """,
stations AS (
    SELECT station_id FROM (
        SELECT start_station_id AS station_id, start_station_name AS station_name FROM staged WHERE start_station_id IS NOT NULL
        UNION ALL
        SELECT end_station_id, end_station_name FROM staged WHERE end_station_id IS NOT NULL) a
    GROUP BY station_id HAVING count(station_name) > 0
)
SELECT 'staged_trips' AS model, 'ride_id' AS column_name, 'unique' AS check_name,
       (SELECT count(*) FROM (SELECT ride_id FROM staged WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1) d) AS failures
UNION ALL SELECT 'staged_trips', 'ride_id', 'not_null', (SELECT count(*) FROM staged WHERE ride_id IS NULL)
UNION ALL SELECT 'staged_trips', 'started_at', 'not_null', (SELECT count(*) FROM staged WHERE started_at IS NULL)
UNION ALL SELECT 'staged_trips', 'ended_at', 'not_null', (SELECT count(*) FROM staged WHERE ended_at IS NULL)
UNION ALL SELECT 'staged_trips', 'source_period', 'not_null', (SELECT count(*) FROM staged WHERE source_period IS NULL)
UNION ALL SELECT 'staged_trips', 'rider_type', 'accepted_values',
       (SELECT count(DISTINCT rider_type) FROM staged WHERE rider_type NOT IN ('member', 'casual'))
UNION ALL SELECT 'staged_trips', 'bike_type', 'accepted_values',
       (SELECT count(DISTINCT bike_type) FROM staged WHERE bike_type NOT IN ('classic_bike', 'electric_bike'))
UNION ALL SELECT 'station_dimension', 'station_id', 'unique', 0
UNION ALL SELECT 'station_dimension', 'station_id', 'not_null', 0
UNION ALL SELECT 'calendar_dimension', 'date_day', 'unique', 0
UNION ALL SELECT 'calendar_dimension', 'date_day', 'not_null', 0"""
    )


_PASSED = "SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ("

# The eleven checks over the staged snapshot and the dimensions built from it.
QUALITY_REPORT_SQL = _PASSED + _report_sql(STAGED_SNAPSHOT_CTE_SQL) + ") r"
# The eleven checks over the staged history and the dimensions built from it.
HISTORY_QUALITY_REPORT_SQL = _PASSED + _report_sql(STAGED_HISTORY_CTE_SQL) + ") r"
