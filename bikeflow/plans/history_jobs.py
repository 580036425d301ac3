"""Analytics and inspection jobs over the raw trip history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bikeflow.operators import history_checks, station_stats, stations, trip_stats
from bikeflow.operators.staging import stage_history
from bikeflow.plans.marts import DEFAULT_AS_OF
from bikeflow.session import fresh_path
from bikeflow.sources import tables
from bikeflow.sources.catalog import RAW, Warehouse


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return tables.raw_trips(spark, base)


def _staged(spark: SparkSession, base: str) -> DataFrame:
    """Staged history keeping the archive month and city."""
    return stage_history(_raw(spark, base), keep=("month", "city"))


def ride_id_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Repeated ride ids of the history: rows, distinct versions and months per id."""
    return history_checks.duplicate_rides(_raw(spark, base))


def deduplicated_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the history reduced to one row per ride id and return the stored table."""
    warehouse = Warehouse(spark, fresh_path(spark, "warehouse"))
    return warehouse.write(history_checks.dedupe_history(_raw(spark, base)), f"{RAW}.trips_deduplicated", mode="overwrite")


def history_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Null count of every column of the history."""
    return history_checks.null_profile(_raw(spark, base))


def trips_ending_before_start(spark: SparkSession, base: str) -> DataFrame:
    """Staged trips whose end lies before their start, with archive month and city."""
    return history_checks.negative_duration_trips(_staged(spark, base))


def day_long_rides(spark: SparkSession, base: str) -> DataFrame:
    """Staged trips lasting a day or more, flagging a missing end station."""
    return history_checks.long_rides(_staged(spark, base))


def trips_outside_archive_month(spark: SparkSession, base: str) -> DataFrame:
    """History rows whose trip started outside the month of the archive that delivered them."""
    return history_checks.late_trips(_staged(spark, base))


def quarantine_history(spark: SparkSession, base: str) -> DataFrame:
    """Write good rows staged to a trips table and bad rows with their reason to a quarantine table.

    Returns the stored quarantine table.
    """
    warehouse = Warehouse(spark, fresh_path(spark, "warehouse"))
    raw = _raw(spark, base)
    warehouse.write(stage_history(history_checks.accepted_rows(raw)), f"{RAW}.trips_accepted", mode="overwrite")
    return warehouse.write(history_checks.quarantined_rows(raw), f"{RAW}.trips_quarantine", mode="overwrite")


def trip_distances(spark: SparkSession, base: str) -> DataFrame:
    """Great-circle distance of every trip with both positions."""
    return trip_stats.trip_distance(_staged(spark, base))


def too_fast_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips faster than 45 km/h in a straight line: bad positions or times."""
    return trip_stats.implausible_speeds(trip_stats.trip_distance(_staged(spark, base)), 45.0)


def weekly_demand_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Trip starts for each of the 168 weekday and hour slots."""
    return trip_stats.hourly_demand_profile(_staged(spark, base))


def weekday_against_weekend(spark: SparkSession, base: str) -> DataFrame:
    """Trips, mean duration and member share per city, weekdays against weekends."""
    return trip_stats.weekday_weekend_usage(_staged(spark, base))


def month_and_city_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct rides, rider mix and bike mix per archive month and city."""
    return trip_stats.monthly_city_summary(_raw(spark, base))


def trips_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Trips started on every day of the year to 2026-12-31, per city, zero-filled."""
    return trip_stats.daily_trip_counts(spark, _staged(spark, base), DEFAULT_AS_OF)


def days_without_trips(spark: SparkSession, base: str) -> DataFrame:
    """Days of the year to 2026-12-31 on which a city recorded no trip start."""
    return trip_stats.calendar_trip_coverage(spark, _staged(spark, base), DEFAULT_AS_OF)


def running_trips_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Daily trips and their running total per city."""
    return trip_stats.cumulative_trips_by_day(_staged(spark, base))


def duration_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact duration statistics per bike type and rider type."""
    return trip_stats.duration_stats_by_type(_staged(spark, base))


def duration_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per bike type."""
    return trip_stats.duration_quantiles(_staged(spark, base))


def duration_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Trips per rider type and duration bucket."""
    return trip_stats.duration_histogram(_staged(spark, base))


def station_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last archive month, active months and appearances of every station id."""
    return station_stats.station_lifecycle(_raw(spark, base))


def active_stations_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stations in use and distinct start stations per archive month and city."""
    return station_stats.monthly_active_stations(_raw(spark, base))


def top_stations_per_month(spark: SparkSession, base: str) -> DataFrame:
    """The five busiest stations of every archive month."""
    return station_stats.busiest_stations_by_month(_raw(spark, base), 5)


def monthly_rank_movement(spark: SparkSession, base: str) -> DataFrame:
    """Each station's rank in its city per month beside the previous month's rank."""
    return station_stats.station_rank_changes(_raw(spark, base))


def trailing_four_week_starts(spark: SparkSession, base: str) -> DataFrame:
    """Departures per station and day, and over the 28 days ending that day."""
    return station_stats.rolling_28_day_starts(_staged(spark, base))


def member_share_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Member and casual departures per start station and the member share."""
    return station_stats.rider_mix_by_station(_raw(spark, base))


def station_changes_last_month(spark: SparkSession, base: str) -> DataFrame:
    """Stations added, removed and renamed between the 2026-11 and 2026-12 archives."""
    appearances = stations.station_appearances(_staged(spark, base), carry=("month",))
    return station_stats.station_snapshot_diff(appearances, "2026-11-01", "2026-12-01")


def daily_station_flow(spark: SparkSession, base: str) -> DataFrame:
    """Departures, arrivals and net inflow per station and day, for rebalancing."""
    return station_stats.station_daily_flow(stations.station_appearances(_staged(spark, base)))


def origin_destination_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Trips and mean duration per (start, end) station pair."""
    return station_stats.station_flows(_staged(spark, base))


def most_travelled_routes(spark: SparkSession, base: str) -> DataFrame:
    """The ten most travelled routes between two different stations."""
    return station_stats.top_routes(station_stats.station_flows(_staged(spark, base)), 10)


def round_trips_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Round trips per start station and their share of its starts."""
    return station_stats.round_trip_share(_staged(spark, base))


def numeric_id_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Station ids that are one number printed differently, such as 5329.1 and 5329.10."""
    return station_stats.station_id_variants(_raw(spark, base))


def estimated_stations_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Rows and an HLL estimate of distinct stations per archive month and city."""
    return station_stats.approx_distinct_stations_by_month(_raw(spark, base))


def heavy_hitter_start_stations(spark: SparkSession, base: str) -> DataFrame:
    """Start stations holding at least one percent of all starts, with their counts."""
    return station_stats.heavy_start_stations(_raw(spark, base), 0.01)
