"""A history that follows its bucket, whatever moment a run stops at.

All archives below are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from bikeflow.plans import history_sync
from bikeflow.plans.history_sync import SyncedHistory, reconcile_history
from bikeflow.plans.loads import history_rows
from bikeflow.schemas import TRIP_COLUMNS
from bikeflow.sources.catalog import Warehouse
from tests.helpers import rows


def bucket(spark, archives: dict[str, tuple[str, list[str]]]):
    """A listing and its members: each archive has an etag and the ride ids of its one CSV."""
    objects = spark.createDataFrame([(key, etag) for key, (etag, _) in archives.items()], "key string, etag string").withColumn("last_modified", F.lit("2026-05-01").cast("timestamp"))
    lines = {key: "\n".join([",".join(TRIP_COLUMNS), *(f"{ride},classic_bike,2026-04-01 08:00:00,,,,,,,,,,member" for ride in rides)]) for key, (_, rides) in archives.items()}
    members = spark.createDataFrame([(key, 0, "a.csv", text.encode()) for key, text in lines.items()], "object_key string, member_index int, member_name string, content binary")
    return objects, members


BEFORE = {"202505-a.zip": ("1", ["old"]), "202603-a.zip": ("1", ["a1", "a2"]), "202604-a.zip": ("1", ["b1", "b1"]), "JC-202603-a.zip": ("1", ["c1"])}
# One archive is published again, one is gone, one is new and moves the window past the oldest.
AFTER = {"202505-a.zip": ("1", ["old"]), "202603-a.zip": ("1", ["a1", "a2"]), "202604-a.zip": ("2", ["b2"]), "202606-a.zip": ("1", ["d1"])}


@pytest.fixture()
def history(spark, tmp_path):
    return SyncedHistory(Warehouse(spark, str(tmp_path)), f"raw.synced_{uuid.uuid4().hex[:8]}")


def rides(frame) -> list[str]:
    return sorted(r["ride_id"] for r in frame.collect())


def files(history) -> dict[str, int]:
    root = history.warehouse.location(f"{history.table}_files")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_follows_the_bucket(spark, history):
    assert rides(history.sync(*bucket(spark, BEFORE))) == ["a1", "a2", "b1", "b1", "c1", "old"]
    before = files(history)
    got = history.sync(*bucket(spark, AFTER))
    assert rides(got) == rides(spark.table(history.table)) == ["a1", "a2", "b2", "d1"]
    assert rows(got) == rows(history_rows(spark, *bucket(spark, AFTER)))
    after = files(history)
    assert before.items() <= after.items()
    number = history.current()[0]
    assert rides(history.sync(*bucket(spark, AFTER))) == ["a1", "a2", "b2", "d1"]
    assert (history.current()[0], files(history)) == (number, after)


@pytest.mark.parametrize("step", ["decode_members", "_load", "_commit", "publish"])
def test_a_stopped_run_changes_nothing_or_everything(spark, history, monkeypatch, step):
    held = rides(history.sync(*bucket(spark, BEFORE)))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if step == "_load":
            load = SyncedHistory._load
            patch.setattr(SyncedHistory, "_load", lambda *args: (load(*args), stop()))
        else:
            patch.setattr(history_sync if step == "decode_members" else SyncedHistory, step, stop)
        with pytest.raises(KeyboardInterrupt):
            history.sync(*bucket(spark, AFTER))
    assert rides(history.rows()) == (["a1", "a2", "b2", "d1"] if step == "publish" else held)
    assert rides(spark.table(history.table)) == held
    history.sync(*bucket(spark, AFTER))
    assert rides(history.rows()) == rides(spark.table(history.table)) == ["a1", "a2", "b2", "d1"]


def test_stopped_between_manifest_and_commit(spark, history, monkeypatch):
    history.sync(*bucket(spark, BEFORE))
    held = rides(history.rows())
    number, entries = history.current()
    spark.createDataFrame([("stray", *entry[1:]) for entry in entries[:1]], history_sync.MANIFEST).write.mode("append").parquet(history._path("manifests"))
    assert history.current() == (number, entries) and rides(history.rows()) == held


def test_empty_bucket(spark, history):
    assert history.sync(*(table.limit(0) for table in bucket(spark, BEFORE))).count() == 0
    assert spark.table(history.table).count() == 0


def test_reconcile_counts_copies(spark):
    objects, members = bucket(spark, {"202603-a.zip": ("1", ["x", "x", "y", "z"]), "JC-202603-a.zip": ("1", ["j"]), "202604-a.zip": ("1", ["k"])})
    whole = history_rows(spark, objects, members)
    x, z, j = (whole.where(F.col("ride_id") == ride) for ride in "xzj")
    found = x.limit(1).unionByName(z).unionByName(z).unionByName(z).unionByName(j).unionByName(j.withColumn("city", F.lit("Elsewhere")))
    got = {(str(r["month"])[:7], r["city"]): tuple(r)[2:] for r in reconcile_history(found, objects, members).collect()}
    assert got == {
        ("2026-03", "NYC"): (4, 4, 2, 2, False),
        ("2026-04", "NYC"): (1, 0, 1, 0, False),
        ("2026-03", "Jersey City"): (1, 1, 0, 0, True),
        ("2026-03", "Elsewhere"): (0, 1, 0, 1, False),
    }
    assert all(r["complete"] for r in reconcile_history(whole, objects, members).collect())
