"""Compaction and audited releases, also when a run stops half-way."""

from __future__ import annotations

import datetime as dt
import re
from unittest.mock import ANY

import pytest

from bikeflow.plans import compaction
from bikeflow.plans.releases import STATIONS, TRIPS, Releases
from bikeflow.session import fresh_path
from bikeflow.sources.catalog import Warehouse

from tests.helpers import rows

TABLE = "raw.trips_small_files"


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, fresh_path(spark, "warehouse"))


def in_small_files(warehouse):
    """A made-up table of three partitions: one in many files, one in a single file, one with an awkward name."""
    data = [(n, ["", None, " x "][n % 3], dt.datetime(2026, 4, 1), "NYC") for n in range(900)] * 2 + [(n, "y", dt.datetime(2026, 5, 1, 7, 30), "St. John's: 5% \\ north") for n in range(8)]
    frame = warehouse.spark.createDataFrame(data, "ride int, name string, month timestamp_ntz, city string")
    warehouse.write(frame.repartition(8), TABLE, partition_by=("month", "city"))
    once = warehouse.spark.createDataFrame([(1, "z", dt.datetime(2026, 6, 1), "NYC")], frame.schema)
    warehouse.write(once, TABLE, mode="append", partition_by=("month", "city"))
    return rows(warehouse.spark.table(TABLE))


def files(warehouse):
    return {part["file"] for part in compaction.partition_files(warehouse, TABLE)}


def test_compaction_keeps_rows_and_uncrowded_partitions(warehouse):
    before = in_small_files(warehouse)
    (single,) = (part["file"] for part in compaction.partition_files(warehouse, TABLE) if part["n_rows"] == 1)
    report = compaction.compact(warehouse, TABLE, file_bytes=2000).collect()
    assert rows(warehouse.spark.table(TABLE)) == before and single in files(warehouse)
    assert {r["n_rows"]: r["files_before"] for r in report} == {1800: 8, 8: ANY, 1: 1}
    assert all(r["files_after"] <= 1 + r["bytes_after"] / 2000 for r in report) and max(r["files_after"] for r in report) > 1
    held = files(warehouse)
    compaction.compact(warehouse, TABLE, file_bytes=2000)
    assert files(warehouse) == held


def test_every_compacted_file_has_a_task_of_its_own(warehouse):
    frame = warehouse.spark.range(240).selectExpr("id AS ride", "timestamp_ntz'2026-04-01 00:00:00' AS month", "concat('city ', id % 12) AS city")
    warehouse.write(frame.repartition(4), TABLE, partition_by=("month", "city"))
    compaction.compact(warehouse, TABLE)
    # A file's name begins with the number of the task that wrote it.
    assert len({re.search(r"/(part-\d+)-", file)[1] for file in files(warehouse)}) == 12


def test_table_stays_whole_when_compaction_stops(warehouse, monkeypatch):
    before = in_small_files(warehouse)
    switched = []

    def stop_at_second(text):
        switched.append(text)
        if len(switched) == 2:
            raise RuntimeError("stopped")
        return type(warehouse.spark).sql(warehouse.spark, text)

    monkeypatch.setattr(warehouse.spark, "sql", stop_at_second, raising=False)
    with pytest.raises(RuntimeError, match="stopped"):
        compaction.compact(warehouse, TABLE)
    monkeypatch.undo()
    warehouse.spark.catalog.refreshTable(TABLE)
    assert rows(warehouse.spark.table(TABLE)) == before
    assert {r["files_after"] for r in compaction.compact(warehouse, TABLE).collect()} == {1}
    assert rows(warehouse.spark.table(TABLE)) == before


def trips(spark, *rides: str, bike: str = "classic_bike"):
    start = dt.datetime(2026, 4, 1, 8)
    data = [(ride, "a", f"to {ride}", start, start, bike, "member", "A", "B", 40.0, -74.0, 40.0, -74.0) for ride in rides]
    return spark.createDataFrame(data, "ride_id string, start_station_id string, end_station_id string, started_at timestamp_ntz, ended_at timestamp_ntz, bike_type string, rider_type string, start_station_name string, end_station_name string, start_lat double, start_lng double, end_lat double, end_lng double")


def test_only_sound_releases_are_seen(spark, warehouse, monkeypatch):
    releases = Releases(warehouse)
    seen = lambda: tuple(sorted(r[0] for r in releases.visible(part).select(key).collect()) for part, key in ((TRIPS, "ride_id"), (STATIONS, "station_id")))
    assert tuple(releases.release(trips(spark, "1", "1")).first()) == (1, 2, 2, 1, False) and releases.visible(TRIPS) is None
    assert tuple(releases.release(trips(spark, "1", "2")).first()) == (2, 2, 3, 0, True)
    first = (["1", "2"], ["a", "to 1", "to 2"])
    assert seen() == first
    assert tuple(releases.release(trips(spark, "3", bike="tandem")).first()) == (3, 1, 2, 1, False) and seen() == first
    monkeypatch.setattr(Releases, "_publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        releases.release(trips(spark, "4"))
    monkeypatch.undo()
    assert seen() == first
    assert tuple(releases.release(trips(spark, "5")).first()) == (5, 1, 2, 0, True) and seen() == (["5"], ["a", "to 5"])
    assert spark.table("releases.all_checks").select("release").distinct().count() == 5
