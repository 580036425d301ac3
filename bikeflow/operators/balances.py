"""Running balances: bikes needed at stations, and trips under way.

Both ask how far a running sum of changes rises or falls. Such a sum needs its
changes in order, but parts of it merge: from the total, the lowest and the
highest point of each hour follow those of the day. So only the changes of one
hour are ordered in one task, and days are put together from at most 24 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bikeflow.functions.trip_times import micros_of_day_sql
from bikeflow.operators.staging import STAGED_HISTORY_CTE_SQL
from bikeflow.operators.stations import APPEARANCES_CTE_SQL
from bikeflow.session import spread

DAY_MICROS = 86_400_000_000


def hourly_balances(changes: DataFrame, keys: tuple[str, ...], *others: Column) -> DataFrame:
    """Summarise a running sum by hour.

    ``changes`` has ``keys``, ``at`` (TIMESTAMP_NTZ) and ``change``; changes at
    one moment count together. Returns, for each hour with changes, its
    ``total``, the ``lowest`` point and the ``peak``, all counted from the start
    of the hour. ``peak`` holds the highest point, negated, and when it is first
    reached, so the smallest peak is the earliest highest one. ``others`` are
    further aggregates over the moments of the hour.
    """
    hour = [*keys, "date_day", "hour"]
    timed = changes.select(*keys, F.to_date("at").alias("date_day"), F.hour("at").alias("hour"), "at", "change")
    moments = spread(timed, *hour).groupBy(*hour, "at").agg(F.sum("change").alias("change"))
    balance = F.sum("change").over(Window.partitionBy(*hour).orderBy("at"))
    return (
        moments.withColumn("balance", balance)
        .groupBy(*hour)
        .agg(F.sum("change").alias("total"), F.min("balance").alias("lowest"), F.min(F.struct((-F.col("balance")).alias("down"), "at")).alias("peak"), *others)
    )


def station_stock_need(appearances: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needed at midnight to get through the day.

    Every day starts anew. ``bikes_needed`` is how far departures ran ahead of
    arrivals at worst, ``docks_needed`` the opposite; a departure and an arrival
    at the same moment cancel out. Appearances without a time are left out.
    """
    change = F.when(F.col("role") == "end", 1).otherwise(-1).alias("change")
    changes = appearances.where("observed_at is not null").select("station_id", F.col("observed_at").alias("at"), change)
    earlier = Window.partitionBy("station_id", "date_day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly_balances(changes, ("station_id",)).withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    return hours.groupBy("station_id", "date_day").agg(
        F.greatest(F.lit(0), -F.min(F.col("before") + F.col("lowest"))).alias("bikes_needed"),
        F.greatest(F.lit(0), F.max(F.col("before") - F.col("peak.down"))).alias("docks_needed"),
        F.sum("total").alias("net_inflow"),
    )


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment, and the hours ridden, for each city and day.

    A trip is under way from its start up to, but not including, its end. It
    counts on every day it reaches; trips that lack a time or don't end after
    their start are left out. ``peak_at`` is the first moment of the day with
    ``peak_trips``, which is midnight if nothing later exceeds what was carried over.
    """
    started = F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"))
    ended = F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))
    # A moment without change at each midnight that a trip passes, so that the day has a row.
    next_day, last_day = F.date_add(F.to_date("started_at"), 1), F.to_date("ended_at")
    nights = F.when(next_day <= last_day, F.sequence(next_day, last_day)).otherwise(F.array().cast("array<date>"))
    passed = F.transform(nights, lambda day: F.struct(day.cast("timestamp_ntz").alias("at"), F.lit(0).alias("change")))
    changes = trips.where("ended_at > started_at").select("city", F.inline(F.concat(F.array(started, ended), passed)))
    left_of_day = F.expr(f"{DAY_MICROS} - {micros_of_day_sql('at')}")
    hours = hourly_balances(changes.groupBy("city", "at").agg(F.sum("change").alias("change")), ("city",), F.sum(F.col("change") * left_of_day).alias("ridden"))
    # One row for each hour of the history and city.
    earlier = Window.partitionBy("city").orderBy("date_day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        hours.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
        .groupBy("city", "date_day")
        .agg(
            F.min(F.struct((F.col("peak.down") - F.col("before")).alias("down"), F.col("peak.at").alias("at"))).alias("peak"),
            (F.min_by("before", "hour") * DAY_MICROS + F.sum("ridden")).alias("ridden"),
        )
    )
    return days.where("peak.down < 0").select("city", "date_day", (-F.col("peak.down")).alias("peak_trips"), F.col("peak.at").alias("peak_at"), (F.col("ridden") / 3.6e9).alias("ride_hours"))


# DuckDB text: the staged history with repeated rows taken once.
STAGED_ONCE_CTE_SQL = STAGED_HISTORY_CTE_SQL.replace("FROM raw_trips", "FROM (SELECT DISTINCT * FROM raw_trips)")

STATION_STOCK_NEED_SQL = f"""WITH {STAGED_ONCE_CTE_SQL},
{APPEARANCES_CTE_SQL},
moments AS (
    SELECT station_id, CAST(observed_at AS DATE) AS date_day, observed_at, sum(CASE role WHEN 'end' THEN 1 ELSE -1 END) AS change
    FROM appearances WHERE observed_at IS NOT NULL GROUP BY ALL
),
balances AS (SELECT *, sum(change) OVER (PARTITION BY station_id, date_day ORDER BY observed_at) AS balance FROM moments)
SELECT station_id, date_day, CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed,
       CAST(greatest(0, max(balance)) AS BIGINT) AS docks_needed, CAST(sum(change) AS BIGINT) AS net_inflow
FROM balances GROUP BY ALL"""

# Every trip is compared with each start or midnight that lies within it.
BIKES_IN_USE_SQL = f"""WITH {STAGED_ONCE_CTE_SQL},
trips AS (SELECT row_number() OVER () AS trip, city, started_at, ended_at FROM staged WHERE ended_at > started_at),
days AS (SELECT trip, city, started_at, ended_at, unnest(generate_series(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) AS midnight FROM trips),
reached AS (SELECT * FROM days WHERE midnight < ended_at),
moments AS (SELECT DISTINCT city, greatest(started_at, midnight) AS moment FROM reached UNION SELECT city, midnight FROM reached),
under_way AS (SELECT m.city, m.moment, count(*) AS trips FROM moments m JOIN trips t ON t.city = m.city AND t.started_at <= m.moment AND t.ended_at > m.moment GROUP BY ALL),
peaks AS (SELECT city, CAST(moment AS DATE) AS date_day, max(trips) AS peak_trips, arg_max(moment, (trips, -epoch_us(moment))) AS peak_at FROM under_way GROUP BY ALL),
hours AS (
    SELECT city, CAST(midnight AS DATE) AS date_day, sum(epoch_us(least(ended_at, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(started_at, midnight))) / 3.6e9 AS ride_hours
    FROM reached GROUP BY ALL
)
SELECT city, date_day, peak_trips, peak_at, ride_hours FROM peaks JOIN hours USING (city, date_day)"""
