"""Streaming jobs fed in several arrivals with restarts end exactly where the batch jobs end."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from bikeflow.operators.staging import stage_history
from bikeflow.operators.trip_stats import trips_per_city_day
from bikeflow.plans.member_loads import MemberLoad
from bikeflow.plans.stream_jobs import BUCKET_SCHEMA
from bikeflow.schemas import RAW_HISTORY
from bikeflow.sources import tables
from bikeflow.sources.catalog import Warehouse
from bikeflow.streaming import trip_streams


def _arrive(table, folder, parts, first_part=0):
    """Write ``parts`` slices of an Arrow table into ``folder`` as separate files, in order."""
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{first_part + i:03d}.parquet"))


@pytest.fixture()
def raw_arrow(small_dir):
    return pq.read_table(f"{small_dir}/raw_trips.parquet")


def _run_in_two_arrivals(spark, raw_arrow, tmp_path, start, *target):
    folder, checkpoint = str(tmp_path / "in"), str(tmp_path / "cp")
    half = raw_arrow.num_rows // 2
    _arrive(raw_arrow.slice(0, half), folder, 2)

    def stream():
        return trip_streams.table_stream(spark, folder, RAW_HISTORY, "*.parquet", max_files_per_trigger=1)

    trip_streams.drain(start(stream(), *target, checkpoint))
    _arrive(raw_arrow.slice(half), folder, 2, first_part=2)
    trip_streams.drain(start(stream(), *target, checkpoint))
    trip_streams.drain(start(stream(), *target, checkpoint))


def _table_of_two_arrivals(spark, raw_arrow, tmp_path, start):
    warehouse, name = Warehouse(spark, str(tmp_path / "wh")), f"marts.{start.__name__}_test"
    _run_in_two_arrivals(spark, raw_arrow, tmp_path, start, warehouse, name)
    return spark.table(name)


def test_staged_stream(spark, small_dir, raw_arrow, tmp_path):
    _run_in_two_arrivals(spark, raw_arrow, tmp_path, trip_streams.stage_stream, str(tmp_path / "out"))
    got = spark.read.parquet(str(tmp_path / "out"))
    expected = stage_history(tables.raw_trips(spark, small_dir))
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_daily_count_stream(spark, small_dir, raw_arrow, tmp_path):
    got = _table_of_two_arrivals(spark, raw_arrow, tmp_path, trip_streams.daily_count_stream)
    expected = trips_per_city_day(stage_history(tables.raw_trips(spark, small_dir), keep=("city",)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_archive_ingest_stream_is_exactly_once(spark, small_dir, tmp_path):
    from bikeflow.operators import archives
    from bikeflow.sources.csv_members import member_trip_rows

    listing = pq.read_table(f"{small_dir}/bucket_objects.parquet").sort_by("last_modified")
    folder = str(tmp_path / "listing")
    load = MemberLoad(Warehouse(spark, str(tmp_path / "wh")), "raw.ingested")
    members = tables.zip_members(spark, small_dir)

    def run(checkpoint):
        stream = trip_streams.table_stream(spark, folder, BUCKET_SCHEMA, "*.parquet", max_files_per_trigger=1)
        trip_streams.drain(trip_streams.archive_ingest_stream(stream, members, load, checkpoint))

    half = listing.num_rows // 2
    _arrive(listing.slice(0, half), folder, 2)
    run(str(tmp_path / "cp"))
    _arrive(listing.slice(half), folder, 2, first_part=2)
    run(str(tmp_path / "cp"))
    run(str(tmp_path / "cp-replayed"))  # a lost checkpoint replays everything; the ledger skips it
    objects = tables.bucket_objects(spark, small_dir)
    dated = archives.archive_manifest(objects).where(F.col("month") >= F.lit("2026-01-01").cast("date")).collect()
    expected = member_trip_rows(archives.members_of_archives(spark, members, dated))
    got = load.rows()
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
