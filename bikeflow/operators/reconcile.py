"""Comparing a stored history with the one it should be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.schemas import RAW_HISTORY


def reconcile(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Count, for each archive month and city, the rows that ``found`` lacks or holds too often.

    Rows are the same if all columns of the history layout are equal, nulls
    included; their order doesn't matter. Each copy counts, so a row that
    stands twice in ``expected`` and once in ``found`` is missing once.
    """
    columns = RAW_HISTORY.fieldNames()
    sides = expected.select(*columns, F.lit(1).alias("e"), F.lit(0).alias("f")).unionByName(found.select(*columns, F.lit(0).alias("e"), F.lit(1).alias("f")))
    copies = sides.groupBy(*columns).agg(F.sum("e").alias("e"), F.sum("f").alias("f"))
    excess = F.col("f") - F.col("e")
    return copies.groupBy("month", "city").agg(
        F.sum("e").alias("expected_rows"),
        F.sum("f").alias("found_rows"),
        F.sum(F.greatest(-excess, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(excess, F.lit(0))).alias("extra_rows"),
        F.every(excess == 0).alias("complete"),
    )
