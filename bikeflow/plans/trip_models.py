"""Staging and station models over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bikeflow.operators import stations
from bikeflow.operators.calendar import calendar_for_trips
from bikeflow.operators.staging import stage_history, stage_trips
from bikeflow.sources import tables


def staged_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The raw snapshot staged into typed trip records."""
    return stage_trips(tables.raw_snapshot(spark, base))


def staged_history(spark: SparkSession, base: str) -> DataFrame:
    """The raw history staged into typed trip records, labelled by archive month."""
    return stage_history(tables.raw_trips(spark, base))


def history_appearances(spark: SparkSession, base: str) -> DataFrame:
    """Every station endpoint of the staged history."""
    return stations.station_appearances(staged_history(spark, base))


def latest_station_names(spark: SparkSession, base: str) -> DataFrame:
    """Latest name and position of every named station of the history."""
    return stations.station_latest(history_appearances(spark, base))


def station_usage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Usage counts and activity span of every station of the history."""
    return stations.station_usage(history_appearances(spark, base))


def station_dimension_over_history(spark: SparkSession, base: str) -> DataFrame:
    """Station dimension over the whole trip history, busiest first."""
    return stations.busiest_first(stations.station_dimension(history_appearances(spark, base)))


def busiest_history_stations(spark: SparkSession, base: str) -> DataFrame:
    """Top ten stations of the history's station dimension, built as latest LEFT JOIN usage."""
    appearances = history_appearances(spark, base)
    dimension = stations.join_latest_and_usage(
        stations.station_latest(appearances), stations.station_usage(appearances)
    )
    return stations.busiest_stations(dimension, 10)


def calendar_of_history(spark: SparkSession, base: str) -> DataFrame:
    """The trailing daily calendar ending on the history's last day with a trip start."""
    return calendar_for_trips(staged_history(spark, base))
