"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from bikeflow.plans import history_jobs, loads, station_jobs, trip_models


def planned(df) -> str:
    """The formatted physical plan (full filter lists, unlike the plan's short form)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_member_scan_reads_only_window_archives(spark, small_dir):
    plan = planned(loads.decoded_window_members(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "member_name" in line]
    assert pushed and ("In(object_key" in pushed[0] or "EqualTo(object_key" in pushed[0])
    assert "Exchange" not in plan.split("(1) Scan parquet")[0].replace("BroadcastExchange", "")


def test_month_filter_reaches_the_scan(spark, small_dir):
    plan = planned(history_jobs.station_changes_last_month(spark, small_dir))
    assert "PushedFilters: [In(month" in plan


def test_naming_history_reads_the_trips_once(spark, small_dir):
    df = station_jobs.station_name_versions(spark, small_dir)
    df.collect()
    plan = planned(df)
    assert "== Final Plan ==" in plan
    final = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1 and "ReusedExchange" in final


@pytest.mark.parametrize(
    "job",
    [
        history_jobs.top_stations_per_month,
        history_jobs.monthly_rank_movement,
        history_jobs.heavy_hitter_start_stations,
        history_jobs.trips_per_day,
        history_jobs.ride_id_repeats,
        trip_models.station_dimension_over_history,
    ],
    ids=lambda j: j.__name__,
)
def test_no_cross_joins_and_no_python(spark, small_dir, job):
    plan = planned(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
