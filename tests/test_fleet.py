"""Stock, bikes in use, fact table, nearest stations and bike moves on small made-up trips."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bikeflow.functions.geo import EARTH_RADIUS_M
from bikeflow.operators.balances import bikes_in_use, hourly_balances, station_stock_need
from bikeflow.operators.nearest_station import nearest_stations
from bikeflow.operators.rebalancing import cheapest_moves, rebalancing_plan
from bikeflow.operators.trip_facts import with_version_in_force
from bikeflow.plans.fleet_jobs import rows_once


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-04-{text}")


def test_stock_need_cancels_simultaneous_changes(spark):
    events = [("a", "start", "01 08:00"), ("a", "start", "01 08:00"), ("a", "end", "01 08:00"), ("a", "end", "01 09:30"), ("a", "end", "01 10:00"), ("a", "start", "01 23:59")]
    events += [("a", "start", "02 00:00"), ("b", "end", "01 12:00"), ("b", "start", "01 12:00"), ("c", "end", None)]
    appearances = spark.createDataFrame([(s, role, t and at(t)) for s, role, t in events], "station_id string, role string, observed_at timestamp_ntz")
    got = {(r["station_id"], r["date_day"].day): tuple(r)[2:] for r in station_stock_need(appearances).collect()}
    assert got == {("a", 1): (1, 1, 0), ("a", 2): (1, 0, -1), ("b", 1): (0, 0, 0)}


def test_bikes_in_use_over_several_days(spark):
    trips = [("NYC", "01 22:00", "04 06:00"), ("NYC", "02 00:00", "02 01:00"), ("NYC", "02 01:00", "02 02:00"), ("NYC", "01 23:00", "02 00:00"), ("NYC", "02 09:00", "02 09:00"), ("NYC", None, "02 09:00")]
    trips += [("Jersey City", "10 05:00:00.25", "10 05:30:00.75")]
    rows = [(city, start and at(start), end and at(end)) for city, start, end in trips]
    got = {(r["city"], r["date_day"].day): (r["peak_trips"], r["peak_at"], r["ride_hours"]) for r in bikes_in_use(spark.createDataFrame(rows, "city string, started_at timestamp_ntz, ended_at timestamp_ntz")).collect()}
    assert got == {
        ("NYC", 1): (2, at("01 23:00"), 3.0),
        ("NYC", 2): (2, at("02 00:00"), 26.0),
        ("NYC", 3): (1, at("03 00:00"), 24.0),
        ("NYC", 4): (1, at("04 00:00"), 6.0),
        ("Jersey City", 10): (1, at("10 05:00:00.25"), pytest.approx(1800.5 / 3600)),
    }


def test_version_in_force(spark):
    versions = [("a", 1, at("01 08:00")), ("a", 2, at("03 08:00")), ("a", 3, at("03 08:00")), ("b", 1, at("09 00:00"))]
    trips = [(1, "a", "01 07:59"), (2, "a", "01 08:00"), (3, "a", "02 00:00"), (4, "a", "03 07:00"), (5, "a", "03 08:00"), (6, "a", "20 00:00"), (7, "b", "08 23:00"), (8, None, "09 00:00"), (9, "a", None), (10, "c", "09 00:00"), (3, "a", "02 00:00")]
    frame = spark.createDataFrame([(i, s, t and at(t)) for i, s, t in trips], "ride int, station string, time timestamp_ntz")
    got = with_version_in_force(frame, spark.createDataFrame(versions, "station_id string, version int, valid_from timestamp_ntz"), "station", "time", "version")
    assert sorted((r["ride"], r["version"]) for r in got.collect()) == [(1, None), (2, 1), (3, 1), (3, 1), (4, 1), (5, 3), (6, 3), (7, None), (8, None), (9, None), (10, None)]


def partitions_with_rows(frame) -> int:
    return frame.select(F.spark_partition_id()).distinct().count()


def test_versions_are_looked_up_in_separate_partitions(spark):
    trips = spark.range(200).selectExpr("id", "concat('s', id) AS station", "timestamp_ntz'2026-04-02 08:00:00' AS time")
    versions = trips.selectExpr("station AS station_id", "1 AS version", "timestamp_ntz'2026-04-01 08:00:00' AS valid_from")
    found = with_version_in_force(trips, versions, "station", "time", "version")
    assert found.where("version = 1").count() == 200 and partitions_with_rows(found) == 8


def test_hours_are_summed_in_separate_partitions(spark):
    changes = spark.range(200).selectExpr("concat('c', id) AS city", "timestamp_ntz'2026-04-02 08:00:00' + make_dt_interval(0, id) AS at", "1 AS change")
    assert partitions_with_rows(hourly_balances(changes, ("city",))) == 8


def test_stock_need_keeps_its_partitions_apart(spark, capsys):
    appearances = spark.createDataFrame([("a", "start", at("01 08:00"))], "station_id string, role string, observed_at timestamp_ntz")
    station_stock_need(appearances).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_repeated_rows_are_dropped_in_separate_partitions(spark):
    rows = spark.range(200).selectExpr("concat('r', id) AS ride_id", "nullif(id, 7) / 2 AS start_lat", "CAST(NULL AS STRING) AS city")
    once = rows_once(rows.union(rows))
    assert once.count() == 200 and once.exceptAll(rows).count() == 0 and partitions_with_rows(once) == 8


def metres(a, b):
    (lat1, lng1), (lat2, lng2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(half)))


def test_nearest_station_anywhere_on_earth(spark):
    rng = random.Random(3)
    stations = {f"s{i}": (40 + rng.random() / 5, -74 + rng.random() / 5) for i in range(60)}
    stations |= {"pole": (90.0, 12.0), "east": (10.0, 179.999), "west": (10.0, -179.99), "twin b": (50.0, 8.0), "twin a": (50.0, 8.000000001), "twin c": (50.0, 8.0)}
    points = [(40 + rng.random() / 5, -74 + rng.random() / 5) for _ in range(60)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(89.99, -170.0), (90.0, 0.0), (-90.0, 0.0), (10.0, -179.9999), (10.0, 180.0), (10.0, -180.0), (50.0, 8.1), (50.0, 8.0), points[0]]
    got = nearest_stations(spark.createDataFrame(points, "latitude double, longitude double"), spark.createDataFrame([(i, *p) for i, p in stations.items()], "station_id string, latitude double, longitude double")).collect()
    assert len(got) == len(set(points))
    for lat, lng, station, distance in got:
        all_distances = {i: metres((lat, lng), p) for i, p in stations.items()}
        least = min(all_distances.values())
        assert station == min(i for i, d in all_distances.items() if d < least + 0.001)
        assert distance == pytest.approx(all_distances[station], abs=1e-3)
    assert nearest_stations(spark.createDataFrame(points, "latitude double, longitude double"), spark.createDataFrame([], "station_id string, latitude double, longitude double")).count() == 0


def test_cheapest_moves_equal_all_assignments():
    rng = np.random.default_rng(5)
    for _ in range(60):
        give, take = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 5))
        if give.sum() > take.sum() or give.sum() > 5:
            continue
        cost = rng.integers(0, 9, (len(give), len(take))).astype(float)
        moved = cheapest_moves(cost, give, take)
        assert (moved.sum(1) == give).all() and (moved.sum(0) <= take).all() and (moved >= 0).all()
        sources, places = np.repeat(np.arange(len(give)), give), np.repeat(np.arange(len(take)), take)
        least = min(cost[sources, list(chosen)].sum() for chosen in itertools.permutations(places, len(sources)))
        assert (moved * cost).sum() == pytest.approx(least)


def test_moves_stay_within_what_stations_have(spark):
    rng = random.Random(8)
    latest = [(f"s{i}", 40 + rng.random(), -74 + rng.random()) for i in range(40)] + [("nowhere", None, None), ("zero", 0.0, 0.0), ("nan", math.nan, 1.0)]
    stock = [(s, dt.date(2026, 4, day), rng.randrange(-4, 5)) for s, _, _ in latest for day in (1, 2, 3)] + [("s1", dt.date(2026, 5, 1), 3), ("lost", dt.date(2026, 4, 1), 9)]
    plan = rebalancing_plan(spark.createDataFrame(stock, "station_id string, date_day date, net_inflow long"), spark.createDataFrame(latest, "station_id string, latitude double, longitude double")).collect()
    placed = {s for s, lat, _ in latest[:40]}
    for day in {d for _, d, _ in stock}:
        spare = {s: n for s, d, n in stock if d == day and s in placed}
        moves = [r for r in plan if r["date_day"] == day]
        assert sum(r["bikes"] for r in moves) == min(sum(n for n in spare.values() if n > 0), -sum(n for n in spare.values() if n < 0))
        for s, n in spare.items():
            assert sum(r["bikes"] for r in moves if r["from_station_id"] == s) <= max(n, 0)
            assert sum(r["bikes"] for r in moves if r["to_station_id"] == s) <= max(-n, 0)
    assert all(r["bikes"] > 0 for r in plan) and len({tuple(r)[:3] for r in plan}) == len(plan)


def test_dates_are_planned_in_separate_partitions(spark):
    latest = spark.createDataFrame([("a", 40.7, -74.0), ("b", 40.8, -74.0)], "station_id string, latitude double, longitude double")
    stock = spark.range(100).selectExpr("date_add(date'2026-01-01', CAST(id AS INT)) AS date_day", "inline(array(named_struct('station_id', 'a', 'net_inflow', 2L), named_struct('station_id', 'b', 'net_inflow', -1L)))")
    plan = rebalancing_plan(stock, latest)
    assert plan.count() == 100 and partitions_with_rows(plan) == 8
