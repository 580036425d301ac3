"""Replacing stored tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from bikeflow.sources.catalog import Warehouse


@pytest.mark.parametrize("partition_by", [(), ("city",)])
def test_a_failed_write_leaves_the_old_table(spark, tmp_path, partition_by):
    warehouse, name = Warehouse(spark, str(tmp_path)), f"marts.kept_{uuid.uuid4().hex[:8]}"
    old = spark.range(3).select("id", F.lit("NYC").alias("city"))
    warehouse.write(old, name, partition_by=partition_by)
    # The second row fails after the write has begun.
    broken = spark.range(2).select(F.when(F.col("id") == 1, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"), F.lit("NYC").alias("city"))
    with pytest.raises(Exception, match="stop"):
        warehouse.write(broken, name, partition_by=partition_by)
    assert spark.table(name).count() == 3


def test_a_table_can_be_replaced_by_what_is_read_from_it(spark, tmp_path):
    warehouse, name = Warehouse(spark, str(tmp_path)), f"marts.grown_{uuid.uuid4().hex[:8]}"
    first = warehouse.write(spark.range(3), name)
    warehouse.write(spark.table(name).unionAll(spark.table(name)), name)
    assert (first.count(), spark.table(name).count()) == (3, 6)
    warehouse.write(spark.table(name).withColumn("more", F.lit(1)), name)
    assert spark.table(name).columns == ["id", "more"]
