"""Decoding CSV members and loading them: snapshot, history, resume and incremental loads.

All member contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tracemalloc
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bikeflow.operators import archives
from bikeflow.plans import loads
from bikeflow.plans.member_loads import STORED_ROWS, MemberLoad, incremental_history_load, resume_history_load
from bikeflow.schemas import TRIP_COLUMNS
from bikeflow.sources import csv_members
from bikeflow.sources.catalog import Warehouse
from bikeflow.sources.csv_members import ISO_8859_1, UTF_8, decode_members

HEADER = ",".join(TRIP_COLUMNS)


def trip(ride, start="2026-04-01 08:00:00", name="Oak St", lat="40.7"):
    return f'{ride},classic_bike,{start},2026-04-01 08:10:00,5329.10,6140.00,"{name}",Pier,{lat},-74.0,40.72,-74.04,member'


def csv(*lines, header=HEADER, end="\n"):
    return (header + "\n" + "\n".join(lines) + end).encode("utf-8")


REORDERED = ",".join(reversed(TRIP_COLUMNS)) + ",extra"
MEMBERS = {
    # archive 202604 (NYC)
    ("202604-trips.zip", 0): ("notes.txt", b"text"),
    ("202604-trips.zip", 1): ("part_2.csv", csv(trip("r1"), trip("r2", name="Café"), trip("r3", name='A, ""quoted""\nname'))),
    ("202604-trips.zip", 2): (
        "sub/part_1.csv",
        (REORDERED + "\n" + "member,-74.04,40.72,-74.0,40.7,Pier,Oak St,6140.00,5329.10,2026-04-01 08:10:00,2026-04-01 08:00:00,classic_bike,r4,x\n").encode(),
    ),
    ("202604-trips.zip", 3): ("latin.csv", (HEADER + "\r\n" + trip("r5", name="Caf\xe9").replace("classic_bike", "NA") + "\r\n").encode("latin-1")),
    ("202604-trips.zip", 4): ("header_only.csv", HEADER.encode()),
    ("202604-trips.zip", 5): ("bom.csv", b"\xef\xbb\xbf" + csv(trip("r6"))),
    ("202604-trips.zip", 6): ("__MACOSX/._part_2.csv", b"\x00\x05\x16\x07junk"),
    ("202604-trips.zip", 7): ("UPPER.CSV", csv(trip("r7"))),
    # archive 202603 (Jersey City)
    ("JC-202603-trips.csv.zip", 0): ("jc.csv", csv(trip("j1"), trip("j2", lat=""))),
    # old archive, outside the window, damaged
    ("202503-trips.zip", 0): ("bad.csv", csv("r9,classic_bike,2025-03-01 00:00:00")),
}
LISTING = [
    ("202604-trips.zip", "2026-05-05 00:00:00"),
    ("JC-202603-trips.csv.zip", "2026-04-05 00:00:00"),
    ("202503-trips.zip", "2026-06-01 00:00:00"),
]


@pytest.fixture()
def tables(spark):
    objects = spark.createDataFrame(LISTING, "key string, modified string").select("key", F.to_timestamp("modified").alias("last_modified"))
    members = spark.createDataFrame(
        [(k, i, n, dt.datetime(2026, 4, 1), c) for (k, i), (n, c) in MEMBERS.items()],
        "object_key string, member_index int, member_name string, member_modified timestamp_ntz, content binary",
    )
    return objects, members


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / f"wh-{uuid.uuid4().hex[:6]}"))


def test_history_rules(spark, tables, warehouse):
    objects, members = tables
    got = {r.ride_id: r for r in loads.load_history(warehouse, objects, members, table="raw.rules").collect()}
    assert set(got) == {"r1", "r2", "r3", "r4", "r5", "r6", "j1", "j2"}
    assert got["r2"].start_station_name == "CafÃ©"  # UTF-8 read as ISO-8859-1
    assert got["r5"].start_station_name == "Café" and got["r5"].rideable_type is None
    assert got["r3"].start_station_name == 'A, "quoted"\nname'
    assert got["r4"].start_station_id == "5329.10" and got["r4"].end_station_id == "6140.00"
    assert got["j2"].start_lat is None and got["r1"].start_lat == 40.7
    assert (got["j1"].month, got["j1"].city) == (dt.datetime(2026, 3, 1), "Jersey City")
    assert (got["r1"].month, got["r1"].city) == (dt.datetime(2026, 4, 1), "NYC")


def test_history_table_fails_if_it_exists(spark, tables, warehouse):
    objects, members = tables
    loads.load_history(warehouse, objects, members, table="raw.once")
    with pytest.raises(Exception):
        loads.load_history(warehouse, objects, members, table="raw.once")
    assert loads.load_history(warehouse, objects, members, mode="append", table="raw.once").count() == 16


def test_record_numbers_follow_file_order(spark, tables):
    _, members = tables
    one = members.where((F.col("object_key") == "202604-trips.zip") & (F.col("member_index") == 1)).select(
        "object_key", "member_index", "content", F.lit(None).cast("timestamp_ntz").alias("month"), F.lit("NYC").alias("city")
    )
    got = [(r.record_number, r.ride_id) for r in decode_members(one, ISO_8859_1).collect()]
    assert got == [(1, "r1"), (2, "r2"), (3, "r3")]


def test_snapshot_reads_first_csv_of_newest_zip(spark, tables, warehouse):
    objects, members = tables
    newest = objects.where(F.col("key") != "202503-trips.zip")
    snap = loads.load_snapshot(warehouse, newest, members, "APR_2026").collect()
    assert [r.ride_id for r in snap] == ["r1", "r2", "r3"]
    assert snap[1].start_station_name == "Café" and {r.source_period for r in snap} == {"APR_2026"}
    sample = loads.snapshot_sample(newest, members, 2).collect()
    assert [(r.row_number, r.ride_id) for r in sample] == [(1, "r1"), (2, "r2")]


@pytest.mark.parametrize(
    "content, message",
    [
        (csv("r1,classic_bike,2026-04-01 08:00:00"), "Expected"),
        (csv(trip("r1"), header=HEADER.replace(",member_casual", "")), "lacks columns"),
        (b"caf\xe9," + csv(trip("r1")), "UTF-8"),
    ],
    ids=["short row", "missing column", "invalid utf-8"],
)
def test_decode_errors(spark, content, message):
    one = spark.createDataFrame([("k.zip", 0, content)], "object_key string, member_index int, content binary").select(
        "*", F.lit(None).cast("timestamp_ntz").alias("month"), F.lit("NYC").alias("city")
    )
    with pytest.raises(Exception, match=message):
        decode_members(one, UTF_8).collect()


def test_outside_window_is_never_opened(spark, tables, warehouse):
    objects, members = tables
    # The damaged 202503 archive is newest-modified but before the window; the load succeeds.
    assert loads.load_history(warehouse, objects, members, mode="overwrite").count() == 8


def test_resume_after_interruption_and_partial_write(spark, tables, warehouse):
    objects, members = tables
    expected = sorted(loads.load_history(warehouse, objects, members, mode="overwrite", table="raw.expected").collect())
    resume_history_load(warehouse, "raw.resumed", objects, members, stop_after=1)
    job = MemberLoad(warehouse, "raw.resumed")
    assert job.ledger().select("object_key").distinct().count() == 1
    # A run that died during its write leaves rows of an attempt the ledger never recorded.
    orphan = job.rows().limit(2).withColumn("load_id", F.lit("crashed-attempt")).select(*STORED_ROWS.fieldNames())
    orphan.write.mode("append").partitionBy("month", "city").parquet(job.rows_path)
    resume_history_load(warehouse, "raw.resumed", objects, members)
    final = resume_history_load(warehouse, "raw.resumed", objects, members)
    assert sorted(final.collect()) == expected
    assert sorted(spark.table("raw.resumed").collect()) == expected


def test_incremental_load_appends_new_members_once(spark, tables, warehouse):
    objects, members = tables
    early = objects.where(F.col("key") == "JC-202603-trips.csv.zip")
    first = incremental_history_load(warehouse, "raw.inc", early, members).count()
    assert first == 2
    final = incremental_history_load(warehouse, "raw.inc", objects, members)
    again = incremental_history_load(warehouse, "raw.inc", objects, members)
    assert final.count() == 8 and sorted(again.collect()) == sorted(final.collect())


def test_each_archive_month_is_one_commit(spark, tables, warehouse):
    objects, members = tables
    # A second archive of April, made up for the test.
    more = objects.unionAll(spark.sql("SELECT 'JC-202604-trips.csv.zip', timestamp '2026-05-06 00:00:00'"))
    extra = members.where("object_key = 'JC-202603-trips.csv.zip'").withColumn("object_key", F.lit("JC-202604-trips.csv.zip"))
    resume_history_load(warehouse, "raw.monthly", more, members.unionAll(extra))
    job = MemberLoad(warehouse, "raw.monthly")
    per_commit = job.ledger().groupBy("load_id").agg(F.array_sort(F.collect_set("object_key")).alias("keys")).collect()
    assert sorted(r.keys for r in per_commit) == [["202604-trips.zip", "JC-202604-trips.csv.zip"], ["JC-202603-trips.csv.zip"]]
    assert job.load(members.unionAll(extra), archives.window_rows(more)) == 0


def test_members_listed_by_a_stopped_run_are_loaded_later(spark, tables, warehouse):
    objects, members = tables
    job = MemberLoad(warehouse, "raw.listed")
    listed = members.select(F.lit("stopped-attempt").alias("load_id"), "object_key", "member_index")
    listed.write.parquet(job.ledger_path)
    assert resume_history_load(warehouse, "raw.listed", objects, members).count() == 8


def test_a_lone_carriage_return_is_text(spark):
    content = (HEADER + "\r\n" + trip("r\r1", name="Oak\rSt") + "\r\n" + trip("r2") + "\r\n").encode()
    one = spark.createDataFrame([("k.zip", 0, content)], "object_key string, member_index int, content binary").select(
        "*", F.lit(None).cast("timestamp_ntz").alias("month"), F.lit("NYC").alias("city")
    )
    got = [(r.record_number, r.ride_id, r.start_station_name, r.member_casual) for r in decode_members(one, UTF_8).collect()]
    assert got == [(1, "r\r1", "Oak\rSt", "member"), (2, "r2", "Oak St", "member")]
    assert [r.ride_id for r in decode_members(one, UTF_8, first=1).collect()] == ["r\r1"]


def test_loading_an_empty_window_publishes_an_empty_table(spark, warehouse):
    objects = spark.createDataFrame([("index.html", "2026-01-01 00:00:00")], "key string, modified string").select(
        "key", F.to_timestamp("modified").alias("last_modified")
    )
    members = spark.createDataFrame([], "object_key string, member_index int, member_name string, member_modified timestamp_ntz, content binary")
    assert resume_history_load(warehouse, "raw.nothing", objects, members).count() == 0
    assert spark.table("raw.nothing").count() == 0


def test_pieces_may_end_anywhere(spark, monkeypatch):
    """Made-up trips decoded a few bytes at a time: line breaks and characters of several bytes are cut."""
    content = (HEADER + "\r\n" + "".join(trip(f"r\r{i}", name="Café\ue000 €" + "x" * i) + "\r\n" for i in range(9))).encode()
    one = spark.createDataFrame([("k.zip", 0, content)], "object_key string, member_index int, content binary").select(
        "*", F.lit(None).cast("timestamp_ntz").alias("month"), F.lit("NYC").alias("city")
    )
    monkeypatch.setattr(csv_members, "PIECE_BYTES", 5)
    assert [(r.ride_id, r.start_station_name) for r in decode_members(one, UTF_8).collect()] == [(f"r\r{i}", "Café\ue000 €" + "x" * i) for i in range(9)]


def test_a_large_member_is_not_copied_whole():
    content = (HEADER + "\n" + (trip("r1") + "\n") * 200_000).encode()
    batch = pa.RecordBatch.from_pydict({"object_key": ["k.zip"], "member_index": [0], "content": [content], "month": [None], "city": ["NYC"]})
    decode = csv_members._member_decoder(ISO_8859_1, csv_members.TRIP_COLUMNS, csv_members.COORDINATE_COLUMNS, csv_members.NULL_TOKENS, 1 << 16, None, 1 << 16)
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in decode([batch])) == 200_000
        assert tracemalloc.get_traced_memory()[1] < len(content) / 2
    finally:
        tracemalloc.stop()
