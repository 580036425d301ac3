"""The trailing daily calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bikeflow.functions.calendar import calendar_columns


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """The build date as a DATE; None means the session's current date.

    A Column (for example a scalar subquery over the trips) is used as given.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def date_spine(spark: SparkSession, as_of: dt.date | str | Column | None = None, months: int = 12) -> DataFrame:
    """One row per day from ``months`` months before ``as_of`` through ``as_of``, both included."""
    end = as_of_column(as_of)
    return spark.range(1).select(F.explode(F.sequence(F.add_months(end, -months), end)).alias("date_day"))


def calendar_dimension(spark: SparkSession, as_of: dt.date | str | Column | None = None, months: int = 12) -> DataFrame:
    """Trailing daily calendar with 27 columns, ordered by day.

    The spine holds 366 or 367 rows, so the sort and the single partition
    the generator produces are bounded.
    """
    end = as_of_column(as_of)
    return date_spine(spark, as_of, months).select(*calendar_columns(F.col("date_day"), end)).orderBy("date_day")


def calendar_for_trips(staged: DataFrame, months: int = 12) -> DataFrame:
    """The trailing calendar ending on the last day with a trip start.

    The build date is a scalar subquery over the staged trips.
    """
    last_day = staged.agg(F.max(F.to_date("started_at"))).scalar()
    return calendar_dimension(staged.sparkSession, last_day, months)
