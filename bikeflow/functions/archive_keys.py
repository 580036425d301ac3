"""What an archive's object key says about its contents.

Monthly archives carry their month as the first six digits of the leftmost
run of at least six digits in the key (``202604-…``), and Jersey City
archives start with the case-sensitive prefix ``JC``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City names and the key prefix that marks the second city.
JERSEY_CITY_PREFIX = "JC"
JERSEY_CITY = "Jersey City"
NEW_YORK = "NYC"


def month_token(key: Column) -> Column:
    """First six digits of the leftmost run of six or more digits; empty if none."""
    return F.regexp_extract(key, r"(\d{6})", 1)


def archive_month(key: Column) -> Column:
    """Archive month as a DATE (day 1), null when the key has no valid month.

    Year 0000 and months outside 01-12 are not months.
    """
    token = month_token(key)
    year = F.substring(token, 1, 4).try_cast("int")
    month = F.substring(token, 5, 2).try_cast("int")
    valid = (F.length(token) == 6) & (year >= 1) & month.between(1, 12)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def strict_archive_month(key: Column) -> Column:
    """Archive month that fails the job when the key holds no valid month."""
    return F.when(
        archive_month(key).isNull(),
        F.raise_error(F.concat(F.lit("no month found in object key: "), key)),
    ).otherwise(archive_month(key))


def archive_city(key: Column) -> Column:
    """City of an archive: 'Jersey City' for keys starting with the case-sensitive 'JC', else 'NYC'."""
    return F.when(key.startswith(JERSEY_CITY_PREFIX), F.lit(JERSEY_CITY)).otherwise(F.lit(NEW_YORK))


def window_cutoff(newest_month: Column, months: int = 12) -> Column:
    """First month of a rolling window of ``months`` months ending at ``newest_month``."""
    return F.add_months(newest_month, 1 - months)


def is_csv_member(member_name: Column) -> Column:
    """Members the loads read: names ending in '.csv' (case-sensitive), no resource-fork copies."""
    return member_name.endswith(".csv") & ~member_name.startswith("__MACOSX")
