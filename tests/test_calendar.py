"""The trailing calendar against fixed dates and Python's own calendar."""

from __future__ import annotations

import datetime as dt

import pytest

from bikeflow.operators.calendar import calendar_dimension
from bikeflow.plans.trip_models import calendar_of_history

D = dt.date

CASES = [
    # as_of, rows, first day, ISO week, day of week, week start, month end
    ("2024-02-29", 367, D(2023, 2, 28), 9, 4, D(2024, 2, 26), D(2024, 2, 29)),
    ("2025-02-28", 367, D(2024, 2, 28), 9, 5, D(2025, 2, 24), D(2025, 2, 28)),
    ("2025-03-01", 366, D(2024, 3, 1), 9, 6, D(2025, 2, 24), D(2025, 3, 31)),
    ("2026-05-03", 366, D(2025, 5, 3), 18, 0, D(2026, 4, 27), D(2026, 5, 31)),
    ("2027-01-01", 366, D(2026, 1, 1), 53, 5, D(2026, 12, 28), D(2027, 1, 31)),
]


@pytest.mark.parametrize("case", CASES, ids=lambda c: c[0])
def test_calendar_shape(spark, case):
    as_of, n, first, week, dow, week_start, month_end = case
    rows = calendar_dimension(spark, as_of).collect()
    assert len(rows) == n and rows[0].date_day == first and len(rows[0]) == 27
    today = [r for r in rows if r.is_today]
    assert len(today) == 1 and str(today[0].date_day) == as_of
    t = today[0]
    assert (t.week_of_year, t.day_of_week, t.week_start_date, t.month_end_date) == (week, dow, week_start, month_end)
    flags = [sum(getattr(r, f) for r in rows) for f in ("is_today", "is_yesterday", "is_last_7_days", "is_last_30_days", "is_current_month", "is_current_year")]
    assert flags == [1, 1, 7, 30, t.day_of_month, t.day_of_year]


def calendar_row(day: D, today: D) -> tuple:
    """The calendar columns of a day, by Python's own calendar."""
    back, quarter = (today - day).days, (day.month + 2) // 3
    month_start, next_month = day.replace(day=1), (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    parts = (day.year, quarter, day.month, day.isocalendar().week, day.day, day.timetuple().tm_yday, day.isoweekday() % 7)
    names = (f"{day:%A}", f"{day:%a}", f"{day:%B}", f"{day:%b}", f"{day:%Y-%m}", f"Q{quarter} {day.year}")
    starts = (day - dt.timedelta(days=day.weekday()), month_start, next_month - dt.timedelta(days=1), D(day.year, 3 * quarter - 2, 1), D(day.year, 1, 1))
    weekend = day.weekday() > 4
    recent = (back == 0, back == 1, 0 < back <= 7, 0 < back <= 30, (day.year, day.month) == (today.year, today.month), day.year == today.year)
    return (day, *parts, *names, *starts, weekend, not weekend, *recent)


@pytest.mark.parametrize("case", CASES, ids=lambda c: c[0])
def test_every_column_of_every_day(spark, case):
    today, first = D.fromisoformat(case[0]), case[2]
    expected = [calendar_row(first + dt.timedelta(days=i), today) for i in range(case[1])]
    assert [tuple(r) for r in calendar_dimension(spark, case[0]).collect()] == expected


def test_calendar_of_the_history_ends_with_its_last_start(spark, small_dir):
    last = max(r["started_at"] for r in spark.read.parquet(f"{small_dir}/raw_trips.parquet").select("started_at").collect() if r["started_at"])
    assert calendar_of_history(spark, small_dir).agg({"date_day": "max"}).first()[0] == D.fromisoformat(last[:10])
