"""Station usage over time, routes and station-id quality.

Station endpoints are unpivoted from each raw row in one scan. Counts are
aggregated (map-side first) before any window runs, so every window works on
one row per station and day or month, not on trips; a hub station cannot
turn into a single oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bikeflow.operators.staging import STAGED_HISTORY_CTE_SQL


def raw_endpoints(raw: DataFrame, carry: tuple[str, ...] = ("month", "city")) -> DataFrame:
    """(carry…, role, station_id) for both ends of every raw row, null ids kept."""
    ends = F.array(
        F.struct(F.lit("start").alias("role"), F.col("start_station_id").alias("station_id")),
        F.struct(F.lit("end").alias("role"), F.col("end_station_id").alias("station_id")),
    )
    return raw.select(*carry, F.inline(ends))


def station_lifecycle(raw: DataFrame) -> DataFrame:
    """First and last archive month, active months and appearances per station id."""
    per_month = (
        raw_endpoints(raw, ("month",))
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_month.groupBy("station_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("n").alias("appearances"),
    )


def monthly_active_stations(raw: DataFrame) -> DataFrame:
    """Distinct stations in use (either end) and distinct start stations per month and city.

    Every raw row yields its two endpoints, null ids included, so each month
    and city present keeps at least its null-id group and reports 0 when no
    id was used; one scan and two aggregations.
    """
    per_station = raw_endpoints(raw).groupBy("month", "city", "station_id").agg(F.max(F.col("role") == "start").alias("as_start"))
    used = F.col("station_id").isNotNull()
    return per_station.groupBy("month", "city").agg(
        F.count_if(used).alias("active_stations"),
        F.count_if(used & F.col("as_start")).alias("start_stations"),
    )


def monthly_appearances(raw: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Appearances (start plus end, repeats included) per station and the ``by`` columns."""
    return (
        raw_endpoints(raw, by)
        .where(F.col("station_id").isNotNull())
        .groupBy(*by, "station_id")
        .agg(F.count(F.lit(1)).alias("appearances"))
    )


def busiest_stations_by_month(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest stations of every archive month, both cities together."""
    ranked = Window.partitionBy("month").orderBy(F.desc("appearances"), F.asc("station_id"))
    return (
        monthly_appearances(raw, ("month",))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("month", "rank", "station_id", "appearances")
    )


def station_rank_changes(raw: DataFrame) -> DataFrame:
    """Each station's popularity rank in its city per month, beside last month's rank.

    Both windows run on the monthly aggregate: ranks within (month, city),
    then the previous row of the same station and city, which counts only
    when it is the previous calendar month.
    """
    ranked = monthly_appearances(raw, ("month", "city")).withColumn(
        "rank", F.rank().over(Window.partitionBy("month", "city").orderBy(F.desc("appearances")))
    )
    history = Window.partitionBy("city", "station_id").orderBy("month")
    previous_month = F.lag("month").over(history)
    prev_rank = F.when(previous_month == F.add_months(F.col("month"), -1).cast("timestamp_ntz"), F.lag("rank").over(history))
    return ranked.select("month", "city", "station_id", "appearances", "rank", prev_rank.alias("prev_rank"))


def rolling_28_day_starts(staged: DataFrame, days: int = 28) -> DataFrame:
    """Starts per station and day, and over that day and the 27 days before it."""
    daily = (
        staged.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date_day"))
        .agg(F.count(F.lit(1)).alias("starts"))
        .withColumn("_day", F.datediff("date_day", F.lit("1970-01-01").cast("date")))
    )
    trailing = Window.partitionBy("station_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select("station_id", "date_day", "starts", F.sum("starts").over(trailing).alias("starts_28d"))


def rider_mix_by_station(raw: DataFrame) -> DataFrame:
    """Member and casual departures per start station and the member share."""
    return (
        raw.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count_if(F.col("member_casual") == "member").alias("member_starts"),
            F.count_if(F.col("member_casual") == "casual").alias("casual_starts"),
        )
        .withColumn(
            "member_share",
            F.when(
                F.col("member_starts") + F.col("casual_starts") > 0,
                F.col("member_starts") / (F.col("member_starts") + F.col("casual_starts")),
            ),
        )
    )


def station_snapshot_diff(appearances: DataFrame, old_month: str, new_month: str) -> DataFrame:
    """Stations added, removed, renamed or unchanged between two archive months.

    ``appearances`` must carry the archive ``month``. Both months' latest
    names are found in one aggregation, one struct per month.
    """
    old = F.lit(old_month).cast("date").cast("timestamp_ntz")
    new = F.lit(new_month).cast("date").cast("timestamp_ntz")
    latest = F.struct("observed_at", "station_name", "latitude", "longitude")
    named = appearances.where(F.col("station_name").isNotNull() & F.col("month").isin(old, new))
    both = named.groupBy("station_id").agg(
        F.max(F.when(F.col("month") == old, latest)).alias("a"),
        F.max(F.when(F.col("month") == new, latest)).alias("b"),
    )
    old_name, new_name = F.col("a.station_name"), F.col("b.station_name")
    change = (
        F.when(F.col("a").isNull(), "added")
        .when(F.col("b").isNull(), "removed")
        .when(old_name != new_name, "renamed")
        .otherwise("same")
    )
    return both.select("station_id", change.alias("change"), old_name.alias("old_name"), new_name.alias("new_name"))


def station_daily_flow(appearances: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per station and day."""
    return (
        appearances.where(F.col("observed_at").isNotNull())
        .groupBy("station_id", F.to_date("observed_at").alias("date_day"))
        .agg(F.count_if(F.col("role") == "start").alias("starts"), F.count_if(F.col("role") == "end").alias("ends"))
        .withColumn("net_inflow", F.col("ends") - F.col("starts"))
    )


def station_flows(staged: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips and mean duration per (start, end) station pair."""
    return (
        staged.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("ride_duration_seconds").alias("avg_duration_seconds"))
    )


def top_routes(flows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most travelled routes between two different stations."""
    order = [F.desc("trips"), F.asc("start_station_id"), F.asc("end_station_id")]
    top = flows.where(F.col("start_station_id") != F.col("end_station_id")).orderBy(*order).limit(k)
    # The window spans the k rows left by the top-k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "start_station_id", "end_station_id", "trips", "avg_duration_seconds"
    )


def round_trip_share(staged: DataFrame) -> DataFrame:
    """Trips that end where they started, per start station, and their share of its starts."""
    return (
        staged.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count_if(F.col("end_station_id") == F.col("start_station_id")).alias("round_trips"),
        )
        .withColumn("share", F.col("round_trips") / F.col("starts"))
    )


def _normalized_number(text: F.Column) -> F.Column:
    """Plain decimal text reduced to a canonical spelling: no leading or trailing zeros."""
    whole = F.regexp_replace(F.regexp_extract(text, r"^([0-9]+)", 1), r"^0+(?=[0-9])", "")
    fraction = F.regexp_replace(F.regexp_extract(text, r"^[0-9]+\.([0-9]+)$", 1), r"0+$", "")
    return F.when(fraction == "", whole).otherwise(F.concat(whole, F.lit("."), fraction))


def station_id_variants(raw: DataFrame) -> DataFrame:
    """Station ids that are the same number printed differently (5329.1 and 5329.10)."""
    ids = (
        raw_endpoints(raw, ())
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("appearances"))
        .where(F.col("station_id").rlike(r"^[0-9]+(\.[0-9]+)?\z"))
        .withColumn("_value", _normalized_number(F.col("station_id")))
    )
    # One row per distinct id, so this window holds only ids of one value.
    same_value = Window.partitionBy("_value")
    # Numbers too long for a decimal keep their canonical spelling.
    number_text = F.coalesce(F.col("station_id").try_cast("decimal(38,2)").cast("string"), "_value")
    return (
        ids.withColumn("variants", F.count(F.lit(1)).over(same_value))
        .where(F.col("variants") >= 2)
        .select("station_id", number_text.alias("number_text"), "variants", "appearances")
    )


def approx_distinct_stations_by_month(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows and an HLL estimate of distinct station ids (either end) per month and city.

    One HLL sketch per end is built in the same aggregation and the two are
    unioned; at lg_config_k = 14 the relative standard error is about 0.8 %.
    """
    starts = F.hll_sketch_agg("start_station_id", lg_config_k)
    ends = F.hll_sketch_agg("end_station_id", lg_config_k)
    return raw.groupBy("month", "city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union(starts, ends)).alias("stations_estimate"),
    )


def heavy_start_stations(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Start stations holding at least ``share`` of all starts, with their counts.

    Counts per start station are aggregated map-side, so each task ships at
    most one row per station; the counts are therefore exact, not estimates.
    The total is a scalar subquery.
    """
    starts = raw.where(F.col("start_station_id").isNotNull())
    per_station = starts.groupBy(F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("starts_estimate"))
    total = starts.agg(F.count(F.lit(1))).scalar()
    return per_station.where(F.col("starts_estimate") >= total * share)



_ENDPOINTS_SQL = """endpoints AS (
    SELECT month, city, 'start' AS role, start_station_id AS station_id FROM raw_trips
    UNION ALL
    SELECT month, city, 'end', end_station_id FROM raw_trips
)"""

STATION_LIFECYCLE_SQL = (
    "WITH "
    + _ENDPOINTS_SQL
    + """
SELECT station_id, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month) AS active_months, count(*) AS appearances
FROM endpoints WHERE station_id IS NOT NULL GROUP BY station_id"""
)

MONTHLY_ACTIVE_STATIONS_SQL = (
    "WITH "
    + _ENDPOINTS_SQL
    + """
SELECT month, city, count(DISTINCT station_id) AS active_stations,
       count(DISTINCT station_id) FILTER (WHERE role = 'start') AS start_stations
FROM endpoints GROUP BY month, city"""
)

BUSIEST_STATIONS_BY_MONTH_SQL = (
    "WITH "
    + _ENDPOINTS_SQL
    + """,
c AS (SELECT month, station_id, count(*) AS appearances FROM endpoints WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT month, rank, station_id, appearances FROM (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY appearances DESC, station_id) AS INTEGER) AS rank,
           station_id, appearances FROM c) r
WHERE rank <= 5"""
)

STATION_RANK_CHANGES_SQL = (
    "WITH "
    + _ENDPOINTS_SQL
    + """,
c AS (SELECT month, city, station_id, count(*) AS appearances FROM endpoints WHERE station_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month, city ORDER BY appearances DESC) AS INTEGER) AS rank FROM c)
SELECT r.month, r.city, r.station_id, r.appearances, r.rank, p.rank AS prev_rank
FROM r LEFT JOIN r p ON p.city = r.city AND p.station_id = r.station_id AND p.month + INTERVAL 1 MONTH = r.month"""
)

ROLLING_28_DAY_STARTS_SQL = (
    "WITH "
    + STAGED_HISTORY_CTE_SQL
    + """,
d AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date_day, count(*) AS starts
      FROM staged WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL)
SELECT station_id, date_day, starts,
       CAST(sum(starts) OVER (PARTITION BY station_id ORDER BY date_day
                              RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS starts_28d
FROM d"""
)

RIDER_MIX_BY_STATION_SQL = """SELECT station_id, starts, member_starts, casual_starts,
       CASE WHEN member_starts + casual_starts > 0 THEN member_starts / (member_starts + casual_starts) END AS member_share
FROM (SELECT start_station_id AS station_id, count(*) AS starts,
             count(*) FILTER (WHERE member_casual = 'member') AS member_starts,
             count(*) FILTER (WHERE member_casual = 'casual') AS casual_starts
      FROM raw_trips WHERE start_station_id IS NOT NULL GROUP BY start_station_id) s"""

_APPEARANCES_WITH_MONTH_SQL = """appearances AS (
    SELECT month, start_station_id AS station_id, start_station_name AS station_name,
           start_lat AS latitude, start_lng AS longitude, started_at AS observed_at
    FROM staged WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT month, end_station_id, end_station_name, end_lat, end_lng, ended_at
    FROM staged WHERE end_station_id IS NOT NULL
)"""


def _latest_in_month_sql(month: str) -> str:
    return f"""(SELECT station_id, station_name FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC NULLS LAST,
            station_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
        FROM appearances WHERE station_name IS NOT NULL AND month = TIMESTAMP '{month}') x WHERE rn = 1)"""


STATION_SNAPSHOT_DIFF_SQL = (
    "WITH "
    + STAGED_HISTORY_CTE_SQL
    + ",\n"
    + _APPEARANCES_WITH_MONTH_SQL
    + f"""
SELECT coalesce(a.station_id, b.station_id) AS station_id,
       CASE WHEN a.station_id IS NULL THEN 'added' WHEN b.station_id IS NULL THEN 'removed'
            WHEN a.station_name <> b.station_name THEN 'renamed' ELSE 'same' END AS change,
       a.station_name AS old_name, b.station_name AS new_name
FROM {_latest_in_month_sql('2026-11-01')} a FULL OUTER JOIN {_latest_in_month_sql('2026-12-01')} b
  ON a.station_id = b.station_id"""
)

STATION_DAILY_FLOW_SQL = (
    "WITH "
    + STAGED_HISTORY_CTE_SQL
    + """,
a AS (
    SELECT start_station_id AS station_id, 'start' AS role, started_at AS observed_at FROM staged WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, 'end', ended_at FROM staged WHERE end_station_id IS NOT NULL
)
SELECT station_id, CAST(observed_at AS DATE) AS date_day,
       count(*) FILTER (WHERE role = 'start') AS starts, count(*) FILTER (WHERE role = 'end') AS ends,
       count(*) FILTER (WHERE role = 'end') - count(*) FILTER (WHERE role = 'start') AS net_inflow
FROM a WHERE observed_at IS NOT NULL GROUP BY ALL"""
)

STATION_FLOWS_SQL = (
    "WITH "
    + STAGED_HISTORY_CTE_SQL
    + """
SELECT start_station_id, end_station_id, count(*) AS trips, avg(ride_duration_seconds) AS avg_duration_seconds
FROM staged WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL"""
)

TOP_ROUTES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank, * FROM ("
    + STATION_FLOWS_SQL
    + ") f WHERE start_station_id <> end_station_id ORDER BY trips DESC, start_station_id, end_station_id LIMIT 10"
)

ROUND_TRIP_SHARE_SQL = (
    "WITH "
    + STAGED_HISTORY_CTE_SQL
    + """
SELECT start_station_id AS station_id, count(*) AS starts,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM staged WHERE start_station_id IS NOT NULL GROUP BY start_station_id"""
)

STATION_ID_VARIANTS_SQL = (
    "WITH "
    + _ENDPOINTS_SQL
    + r""",
ids AS (SELECT station_id, count(*) AS appearances FROM endpoints
        WHERE station_id IS NOT NULL AND regexp_full_match(station_id, '[0-9]+(\.[0-9]+)?') GROUP BY station_id),
v AS (SELECT *, CAST(station_id AS DECIMAL(38, 18)) AS value FROM ids),
g AS (SELECT *, count(*) OVER (PARTITION BY value) AS variants FROM v)
SELECT station_id, printf('%.2f', value) AS number_text, variants, appearances FROM g WHERE variants >= 2"""
)

HEAVY_START_STATIONS_SQL = """WITH s AS (SELECT start_station_id AS station_id, count(*) AS starts_estimate
           FROM raw_trips WHERE start_station_id IS NOT NULL GROUP BY ALL)
SELECT station_id, starts_estimate FROM s
WHERE starts_estimate >= 0.01 * (SELECT count(*) FROM raw_trips WHERE start_station_id IS NOT NULL)"""
