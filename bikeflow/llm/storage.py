"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.session import fresh_path

#: A table of so many rows of a few numbers is sent to all executors; a larger one is joined by shuffle.
SENDABLE_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and return a frame that reads it.

    Later steps neither repeat the work nor depend on the executors that did
    it, and the optimizer knows the size of what it reads.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sendable(table: DataFrame) -> DataFrame:
    """Mark a stored table of a few short columns for broadcast if its size allows."""
    return F.broadcast(table) if table.count() <= SENDABLE_ROWS else table
