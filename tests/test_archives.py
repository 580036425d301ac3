"""Archive keys, the rolling window, member selection and header inspection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bikeflow.operators import archives
from bikeflow.schemas import TRIP_COLUMNS

D = dt.date

# Made-up listing: dated, undated, wrong-case prefix, re-uploaded old archive.
LISTING = [
    ("202504-trips.zip", "2026-05-07", D(2025, 4, 1), "NYC", False),
    ("JC-202604-trips.csv.zip", "2026-05-06", D(2026, 4, 1), "Jersey City", True),
    ("202604-trips.zip", "2026-05-05", D(2026, 4, 1), "NYC", True),
    ("jc-202603-trips.zip", "2026-04-05", D(2026, 3, 1), "NYC", True),
    ("20260215-trips.zip", "2026-03-05", D(2026, 2, 1), "NYC", True),
    ("JC-202505 trips.zip", "2025-06-05", D(2025, 5, 1), "Jersey City", True),
    ("202413-trips.zip", "2025-01-05", None, "NYC", False),
    ("999999-202401.zip", "2024-02-05", None, "NYC", False),
    ("2023-trips.zip", "2024-01-05", None, "NYC", False),
    ("index.html", "2020-01-01", None, "NYC", False),
    ("000012-trips.zip", "2019-01-01", None, "NYC", False),
]


@pytest.fixture()
def objects(spark):
    rows = [(k, m) for k, m, *_ in LISTING]
    return spark.createDataFrame(rows, "key string, modified string").select("key", F.to_timestamp("modified").alias("last_modified"))


def test_manifest_months_and_cities(objects):
    got = {r.key: (r.month, r.city) for r in archives.archive_manifest(objects).collect()}
    assert got == {k: (m, c) for k, _, m, c, _ in LISTING if m is not None}


def test_rolling_window(objects):
    got = {r.key: r.cutoff for r in archives.rolling_archives(objects).collect()}
    assert set(got) == {k for k, *_, w in LISTING if w}
    assert set(got.values()) == {D(2025, 5, 1)}


def test_recent_archives_and_failure(objects):
    top = archives.recent_archives(objects).collect()
    assert [r.key for r in top] == ["202504-trips.zip", "JC-202604-trips.csv.zip", "202604-trips.zip"]
    assert {(r.newest_month, r.cutoff) for r in top} == {(D(2026, 4, 1), D(2025, 5, 1))}
    with pytest.raises(Exception, match="no month found"):
        archives.recent_archives(objects, k=8).collect()


def test_no_dated_key_gives_empty_window(objects):
    undated = objects.where(F.col("key").isin("index.html", "2023-trips.zip"))
    assert archives.rolling_archives(undated).count() == 0


def test_schema_drift(spark):
    layout = ",".join(f'"{c}"' for c in TRIP_COLUMNS)
    members = spark.createDataFrame(
        [
            ("a.zip", 0, "plain.csv", layout.encode() + b"\n"),
            ("a.zip", 1, "bom.csv", b"\xef\xbb\xbf" + layout.encode() + b"\r\nx"),
            ("a.zip", 2, "latin.csv", b'"ride_id","caf\xe9"\n'),
            ("a.zip", 3, "UPPER.CSV", b"x"),
            ("a.zip", 4, "__MACOSX/._plain.csv", b"\x00"),
            ("a.zip", 5, "swapped.csv", layout.replace('"ride_id","rideable_type"', '"rideable_type","ride_id","extra"').encode()),
        ],
        "object_key string, member_index int, member_name string, content binary",
    )
    got = {r.member_name: r for r in archives.member_schema_drift(members).collect()}
    assert set(got) == {"plain.csv", "bom.csv", "latin.csv", "swapped.csv"}
    assert got["plain.csv"].header_in_order and got["plain.csv"].is_utf8 and not got["plain.csv"].has_bom
    assert got["bom.csv"].has_bom and got["bom.csv"].header_in_order
    assert not got["latin.csv"].is_utf8 and got["latin.csv"].extra_columns == ["café"]
    assert len(got["latin.csv"].missing_columns) == 12
    swapped = got["swapped.csv"]
    assert not swapped.header_in_order and swapped.missing_columns == [] and swapped.extra_columns == ["extra"]
