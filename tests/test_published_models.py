"""Published models, strict times, long station chains and streams over folders."""

from __future__ import annotations

import pytest

from bikeflow.functions.trip_times import wall_time_sql
from bikeflow.plans import marts, stream_jobs, trip_models
from bikeflow.sources import tables


def test_only_full_wall_clock_times_count(spark):
    texts = ["2026-04-01 08:00:00", "2026-04-01 08:00:00.123", "2026", "2026-04", "2026-04-01", "2026-04-01 08:00:00+05:00", "2026-04-01 08:00:00\n", "2026-13-01 08:00:00", None]
    read = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr(wall_time_sql("t") + " IS NOT NULL").collect()
    assert [r[0] for r in read] == [True, True] + [False] * 7


def test_models_are_in_the_catalog_after_every_run(spark, small_dir):
    for _ in range(2):
        staged, dimension = marts.published_staging(spark, small_dir), marts.published_station_dimension(spark, small_dir)
        assert spark.table(marts.STAGED_VIEW).count() == staged.count() == tables.raw_snapshot(spark, small_dir).count()
        assert spark.catalog.getTable(marts.STAGED_VIEW).tableType == "VIEW"
        assert spark.table(marts.STATION_TABLE).count() == dimension.count() > 0


@pytest.mark.parametrize("partitions", [(), ("month", "city")])
def test_stream_reads_tables_stored_as_folders(spark, small_dir, tmp_path, partitions):
    tables.raw_trips(spark, small_dir).repartition(3).write.partitionBy(*partitions).parquet(f"{tmp_path}/raw_trips.parquet")
    streamed = stream_jobs.streamed_station_usage(spark, str(tmp_path))
    expected = trip_models.station_usage_counts(spark, small_dir)
    assert streamed.count() == expected.count() and streamed.select(expected.columns).exceptAll(expected).count() == 0
