"""Each injected fault fails exactly one declared check; clean input passes all of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bikeflow.operators import quality
from bikeflow.operators.staging import stage_trips
from bikeflow.schemas import RAW_SNAPSHOT, RIDER_TYPES
from tests.test_trip_models import TRIPS


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame([t + ("APR_2026",) for t in TRIPS], RAW_SNAPSHOT)


def failing(result):
    return {k: v for k, v in result.items() if v}


def _set(raw, ride, column, value):
    return raw.withColumn(column, F.when(F.col("ride_id") == ride, F.lit(value)).otherwise(F.col(column)))


def test_row_level_checks(spark, raw):
    staged = stage_trips(raw.unionByName(raw.where("ride_id = 'r1'")))
    assert [(r.unique_field, r.n_records) for r in quality.check_unique(staged, "ride_id").collect()] == [("r1", 2)]
    assert quality.check_not_null(staged, "rider_type").count() == 1
    odd = stage_trips(_set(raw, "r3", "member_casual", " casual"))
    assert [(r.value_field, r.n_records) for r in quality.check_accepted_values(odd, "rider_type", RIDER_TYPES).collect()] == [(" casual", 1)]
