"""Calendar attributes of a date.

Day of week counts Sunday as 0; weeks start on Monday; week_of_year is the
ISO week, which sits beside the calendar year (2027-01-01 is week 53 of
year 2027). The relative flags compare with an explicit ``as_of`` date
instead of the clock so a rebuild is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column, as_of: Column) -> list[Column]:
    """The 27 calendar dimension columns of date ``d``, in published order."""
    dow = F.dayofweek(d)  # Sunday = 1 … Saturday = 7
    days_back = F.datediff(as_of, d)
    return [
        d.alias("date_day"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        (dow - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.format_string("Q%d %d", F.quarter(d), F.year(d)).alias("year_quarter"),
        F.trunc(d, "week").alias("week_start_date"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.trunc(d, "year").alias("year_start_date"),
        dow.isin(1, 7).alias("is_weekend"),
        (~dow.isin(1, 7)).alias("is_weekday"),
        (d == as_of).alias("is_today"),
        (d == F.date_sub(as_of, 1)).alias("is_yesterday"),
        days_back.between(1, 7).alias("is_last_7_days"),
        days_back.between(1, 30).alias("is_last_30_days"),
        (d >= F.trunc(as_of, "month")).alias("is_current_month"),
        (d >= F.trunc(as_of, "year")).alias("is_current_year"),
    ]


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(d).isin(1, 7)
