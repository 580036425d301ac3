"""Loading straight from ZIP files: same rows as from the member table; archives outside the window stay closed."""

from __future__ import annotations

import datetime as dt
import os
import time
import tracemalloc
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from bikeflow.plans import loads
from bikeflow.sources import csv_members
from bikeflow.sources.catalog import Warehouse
from bikeflow.sources.zip_archives import list_archives, list_members, member_opener, storage_locator
from tests.test_member_loads import HEADER, LISTING, MEMBERS, trip


def _write_bucket(root):
    os.makedirs(root, exist_ok=True)
    by_key = {}
    for (key, index), (name, content) in sorted(MEMBERS.items()):
        by_key.setdefault(key, []).append((name, content))
    for key, _ in LISTING:
        path = os.path.join(root, key)
        if key.startswith("2025"):
            # A damaged archive (made up for the test): a ZIP cut short, outside the window.
            with open(path, "wb") as handle:
                handle.write(b"PK\x03\x04 truncated")
            continue
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, content in by_key[key]:
                archive.writestr(zipfile.ZipInfo(name, date_time=(2026, 4, 1, 0, 0, 0)), content)
    with open(os.path.join(root, "index.html"), "wb") as handle:
        handle.write(b"<html></html>")
    os.utime(os.path.join(root, "index.html"), (time.time() - 1e8, time.time() - 1e8))


def test_listing_keys_are_relative(spark, tmp_path):
    root = str(tmp_path / "bucket")
    _write_bucket(root)
    keys = {r.key for r in list_archives(spark, root).collect()}
    assert keys == {k for k, _ in LISTING} | {"index.html"}


def test_members_in_archive_order(spark, tmp_path):
    root = str(tmp_path / "bucket")
    _write_bucket(root)
    listing = list_archives(spark, root).where(F.col("key") == "202604-trips.zip")
    got = [(r.member_index, r.member_name) for r in list_members(listing).orderBy("member_index").collect()]
    expected = sorted((i, n) for (k, i), (n, _) in MEMBERS.items() if k == "202604-trips.zip")
    assert got == expected
    assert {r.member_modified for r in list_members(listing).collect()} == {dt.datetime(2026, 4, 1)}


def test_history_from_files_equals_history_from_member_table(spark, tmp_path):
    root = str(tmp_path / "bucket")
    _write_bucket(root)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    from_files = loads.load_history_from_storage(warehouse, root, table="raw.from_files")
    objects = spark.createDataFrame(LISTING, "key string, modified string").select("key", F.to_timestamp("modified").alias("last_modified"))
    members = spark.createDataFrame(
        [(k, i, n, dt.datetime(2026, 4, 1), c) for (k, i), (n, c) in MEMBERS.items()],
        "object_key string, member_index int, member_name string, member_modified timestamp_ntz, content binary",
    )
    from_table = loads.load_history(warehouse, objects, members, table="raw.from_table")
    assert sorted(from_files.collect()) == sorted(from_table.collect())
    assert from_files.count() == 8


def test_a_large_member_is_read_piece_by_piece(tmp_path):
    """Made-up trips in a ZIP file: less than half of the member is held at a time."""
    content = (HEADER + "\n" + (trip("r1") + "\n") * 200_000).encode()
    path = str(tmp_path / "202604-trips.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("readme.txt", "x")
        archive.writestr("trips.csv", content)
    batch = pa.RecordBatch.from_pydict({"object_key": ["k.zip"], "member_index": [1], "path": [f"file:{path}"], "month": [None], "city": ["NYC"]})
    decode = csv_members._member_decoder(csv_members.ISO_8859_1, csv_members.TRIP_COLUMNS, csv_members.COORDINATE_COLUMNS, csv_members.NULL_TOKENS, 1 << 16, None, 1 << 16, member_opener())
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in decode([batch])) == 200_000
        assert tracemalloc.get_traced_memory()[1] < len(content) / 2
    finally:
        tracemalloc.stop()


def test_bucket_paths_as_spark_lists_them_are_understood():
    # The region in the path saves asking the bucket for it.
    fs, path = storage_locator()("s3a://bucket/tripdata/202604-trips.zip?region=us-east-1")
    assert fs.type_name == "s3" and path == "bucket/tripdata/202604-trips.zip"
