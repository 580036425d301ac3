"""Jobs whose results are not fixed row for row, checked by their laws and by brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bikeflow.operators import history_checks, station_stats, trip_stats
from bikeflow.operators.staging import stage_history
from bikeflow.sources import tables


def _scale_dirs():
    import os

    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.001")]
    for odd in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.isdir(odd):
            dirs.append(odd)
            break
    return dirs


@pytest.mark.parametrize("base", _scale_dirs())
def test_dedupe_keeps_whole_input_rows_and_is_idempotent(spark, base):
    raw = tables.raw_trips(spark, base)
    once = history_checks.dedupe_history(raw)
    assert once.count() == raw.where("ride_id IS NOT NULL").select("ride_id").distinct().count()
    assert once.exceptAll(raw.select(*once.columns)).count() == 0
    assert sorted(history_checks.dedupe_history(once).collect()) == sorted(once.collect())


@pytest.mark.parametrize("base", _scale_dirs())
def test_quantiles_are_within_one_percent_in_rank(spark, base):
    staged = stage_history(tables.raw_trips(spark, base))
    got = {r.bike_type: r for r in trip_stats.duration_quantiles(staged).collect()}
    durations = {}
    for r in staged.where("ride_duration_seconds IS NOT NULL").select("bike_type", "ride_duration_seconds").collect():
        durations.setdefault(r.bike_type, []).append(r.ride_duration_seconds)
    assert set(got) == set(durations)
    for bike, values in durations.items():
        n = len(values)
        assert got[bike].n == n
        for q, v in ((0.5, got[bike].p50), (0.9, got[bike].p90), (0.99, got[bike].p99)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


@pytest.mark.parametrize("base", _scale_dirs())
def test_distinct_station_estimates_within_five_percent(spark, base):
    raw = tables.raw_trips(spark, base)
    got = {(r.month, r.city): r for r in station_stats.approx_distinct_stations_by_month(raw).collect()}
    exact = {}
    for r in raw.select("month", "city", "start_station_id", "end_station_id").collect():
        ids = exact.setdefault((r.month, r.city), [0, set()])
        ids[0] += 1
        ids[1].update(x for x in (r.start_station_id, r.end_station_id) if x is not None)
    assert set(got) == set(exact)
    for key, (n, ids) in exact.items():
        assert got[key].n_rows == n
        assert abs(got[key].stations_estimate - len(ids)) <= math.ceil(0.05 * len(ids))


@pytest.mark.parametrize("base", _scale_dirs())
def test_heavy_hitters_cover_every_one_percent_station(spark, base):
    raw = tables.raw_trips(spark, base)
    got = {r.station_id: r.starts_estimate for r in station_stats.heavy_start_stations(raw).collect()}
    counts = Counter(r.start_station_id for r in raw.select("start_station_id").collect() if r.start_station_id is not None)
    n = sum(counts.values())
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(c - counts[s]) <= 0.001 * n for s, c in got.items())


def _appearances(spark, rows):
    return spark.createDataFrame(rows, "station_id string, station_name string, observed_at timestamp_ntz, role string").select(
        "*", F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude")
    )


def test_merge_by_month_of_no_trips_is_empty(spark, small_dir, tmp_path):
    from bikeflow.plans.station_jobs import upsert_by_month
    from bikeflow.sources.catalog import Warehouse

    empty = tables.raw_trips(spark, small_dir).limit(0)
    assert upsert_by_month(Warehouse(spark, str(tmp_path / "none")), empty).count() == 0
