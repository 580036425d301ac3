"""Clean trips, the usage cube and unusual days on small made-up histories."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product
from statistics import median

from bikeflow.operators.clean_trips import CLEAN_COLUMNS, clean_trips, rejected_trips
from bikeflow.operators.unusual_days import unusual_station_days
from bikeflow.operators.usage_cube import DIMENSIONS, usage_cube
from bikeflow.schemas import RAW_HISTORY

APRIL, MAY = dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 1)


def raw_rows(spark, *changes: dict):
    usual = {"ride_id": "r", "rideable_type": "classic_bike", "started_at": "2026-04-02 08:00:00", "ended_at": "2026-04-02 08:10:00", "member_casual": "member", "month": APRIL, "city": "NYC"}
    return spark.createDataFrame([tuple((usual | change).get(c) for c in RAW_HISTORY.names) for change in changes], RAW_HISTORY)


def test_values_are_repaired(spark):
    ids = {"5329.1": "5329.10", "6140": "6140.00", "5.123": "5.123", "5329.": "5329.", "JC1": "JC1", " 12": " 12", "12\n": "12\n", "": "", "٣": "٣", None: None}
    given = [{"ride_id": f"{n}", "start_station_id": i, "rideable_type": " Classic_BIKE ", "member_casual": "Casual", "end_station_name": "  W  21 St &   6 Ave "} for n, i in enumerate(ids)]
    got = {int(r["ride_id"]): r for r in clean_trips(raw_rows(spark, *given)).collect()}
    assert [got[n]["start_station_id"] for n in range(len(ids))] == list(ids.values())
    assert {(r["bike_type"], r["rider_type"], r["end_station_name"], r["ride_duration_seconds"]) for r in got.values()} == {("classic_bike", "casual", "W 21 St & 6 Ave", 600)}


def test_one_whole_row_of_each_ride_stays(spark):
    rows = [
        {"ride_id": "a", "start_lat": 9.0},
        {"ride_id": "a", "month": MAY, "start_lat": 1.0},
        {"ride_id": "a", "month": MAY, "start_lat": None, "end_lat": 7.0},
        {"ride_id": "b", "ended_at": "2026-04-02 09:00:00", "start_station_id": None},
        {"ride_id": "b", "start_station_id": "z"},
        {"ride_id": "c", "end_lng": float("nan")},
        {"ride_id": "c", "end_lng": 99.0},
        {"ride_id": "A"},
    ]
    got = clean_trips(raw_rows(spark, *rows, *rows))
    assert tuple(got.columns) == CLEAN_COLUMNS
    kept = {r["ride_id"]: (r["month"], r["start_lat"], r["end_lat"], r["start_station_id"], str(r["end_lng"])) for r in got.collect()}
    assert kept == {"a": (MAY, 1.0, None, None, "None"), "b": (APRIL, None, None, None, "None"), "c": (APRIL, None, None, None, "nan"), "A": (APRIL, None, None, None, "None")}
    assert got.count() == 4


def test_rejected_rows_stay_as_they_came(spark):
    rows = raw_rows(spark, {"ride_id": None}, {"started_at": "yesterday"}, {"ended_at": None}, {"rideable_type": " Tandem"}, {"member_casual": "MEMBER "}, {"member_casual": "guest", "start_station_id": "7"})
    got = rejected_trips(rows)
    assert got.columns == [*RAW_HISTORY.names, "reason"]
    assert {r["reason"]: (r["rideable_type"], r["start_station_id"]) for r in got.collect()} == {
        "null_ride_id": ("classic_bike", None),
        "bad_timestamp": ("classic_bike", None),
        "null_ended_at": ("classic_bike", None),
        "bad_bike_type": (" Tandem", None),
        "bad_rider_type": ("classic_bike", "7"),
    }
    assert [r["rider_type"] for r in clean_trips(rows).collect()] == ["member"]


def test_cube_equals_direct_totals(spark):
    rng = random.Random(4)
    trips = [(rng.choice([APRIL, MAY]), rng.choice(["NYC", "JC"]), rng.choice(["classic_bike", None]), rng.choice(["member", "casual", None]), rng.randrange(-5, 60), *(rng.choice(["a", "b", "c", "d", None]) for _ in "se")) for _ in range(90)]
    frame = spark.createDataFrame(trips, "month timestamp_ntz, city string, bike_type string, rider_type string, ride_duration_seconds long, start_station_id string, end_station_id string")
    expected = {}
    for chosen in product((True, False), repeat=4):
        groups = {}
        for *values, seconds, start, end in trips:
            values = values[:2] + [v or "unknown" for v in values[2:]]
            groups.setdefault(tuple(v if c else None for v, c in zip(values, chosen)), []).append((seconds, start, end))
        for key, rows in groups.items():
            seconds = sorted(s for s, *_ in rows)
            expected[key] = (len(rows), seconds[(len(rows) - 1) // 2], len({s for _, *ends in rows for s in ends} - {None}))
    got = usage_cube(frame).collect()
    assert {tuple(r[c] for c in DIMENSIONS): tuple(r)[4:] for r in got} == expected and len(got) == len(expected)
    assert usage_cube(frame.limit(0)).count() == 0


def test_unusual_days_equal_a_full_calendar(spark):
    rng = random.Random(6)
    days = [dt.date(2026, 4, 1) + dt.timedelta(n) for n in range(61)]
    starts = {(s, day): (0 if rng.random() < 0.1 else rng.randrange(usual, usual + 9)) for s, usual in (("busy", 30), ("quiet", 0)) for day in days}
    starts |= {("once", day): 12 * (day == days[20]) for day in days}
    trips = [(s, dt.datetime.combine(day, dt.time(9)), APRIL if day.month == 4 else MAY) for (s, day), n in starts.items() for _ in range(n)]
    trips += [("busy", dt.datetime(2026, 6, 1), MAY)] * 500 + [(None, dt.datetime(2026, 4, 9), APRIL)] * 500
    got = unusual_station_days(spark.createDataFrame(trips, "start_station_id string, started_at timestamp_ntz, month timestamp_ntz"))
    expected = set()
    for (station, day), n in starts.items():
        usual = median(starts[station, d] for d in days if abs((d - day).days) in (7, 14, 21, 28))
        if (n - usual) ** 2 > 9 * (usual + 1):
            expected.add((station, day, n, float(usual)))
    assert {tuple(r) for r in got.collect()} == expected and {s for s, *_ in expected} >= {"busy", "once"} and any(n == 0 for _, _, n, _ in expected)
