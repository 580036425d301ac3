"""Rewriting the partitions of a table that many small appends have left in tiny files.

A crowded partition is written again beside the old files, and then the
catalog points this partition at the new ones. Both hold the same rows, so a
reader finds the table whole at every moment, also if a run stops half-way.
Old files stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bikeflow.sources.catalog import Warehouse

#: A partition may have one file, and one more for each so many bytes.
FILE_BYTES = 64 << 20


def _keys(warehouse: Warehouse, table: str) -> list[str]:
    return [c.name for c in warehouse.spark.catalog.listColumns(table) if c.isPartition]


def partition_files(warehouse: Warehouse, table: str) -> list[Row]:
    """Rows, data files and their bytes for each partition of ``table``, one row each; no data column is read."""
    keys = _keys(warehouse, table)
    files = warehouse.spark.table(table).groupBy(*keys, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("size"))
    return files.groupBy(*keys).agg(F.sum("rows").alias("n_rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"), F.max("file").alias("file")).collect()


def compact(warehouse: Warehouse, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each partition of a catalog table that has more files than its bytes need.

    Returns the partitions with ``n_rows``, ``files_before``, ``files_after``
    and ``bytes_after``. Partitions within the limit keep their files. Only
    one run at a time may change a table.
    """
    keys = _keys(warehouse, table)
    held = before = partition_files(warehouse, table)
    # Tiny files take more bytes for the same rows, so a first pass may still choose too many files.
    while crowded := [part for part in held if part["files"] > 1 + part["bytes"] // file_bytes]:
        _rewrite(warehouse, table, keys, crowded, file_bytes)
        held = partition_files(warehouse, table)
    files_before = {part[: len(keys)]: part["files"] for part in before}
    report = [(*part[: len(keys)], part["n_rows"], files_before[part[: len(keys)]], part["files"], part["bytes"]) for part in held]
    types = ", ".join(f"{c.name} {c.dataType}" for c in warehouse.spark.catalog.listColumns(table) if c.isPartition)
    return warehouse.spark.createDataFrame(report, f"{types}, n_rows long, files_before long, files_after long, bytes_after long")


def _rewrite(warehouse: Warehouse, table: str, keys: list[str], crowded: list[Row], file_bytes: int) -> None:
    """Write the rows of some partitions into few files and point the catalog at these, one partition after the other."""
    spark = warehouse.spark
    # Files of up to twice the least size: as they are counted in whole numbers, there can't be too many.
    counts = [max(1, part["bytes"] // (2 * file_bytes)) for part in crowded]
    wanted = [(*part[: len(keys)], n, before) for part, n, before in zip(crowded, counts, accumulate(counts, initial=0))]
    rows = spark.table(table)
    schema = rows.select(*keys).schema.add("n_files", "long").add("files_before", "long")
    chosen = F.broadcast(spark.createDataFrame(wanted, schema).withColumnsRenamed({key: f"chosen_{key}" for key in keys}))
    same = [F.col(key).eqNullSafe(F.col(f"chosen_{key}")) for key in keys]
    # Every file has a task of its own.
    file = F.col("files_before") + F.pmod(F.xxhash64(*rows.columns), F.col("n_files"))
    dealt = rows.join(chosen, same).repartitionById(sum(counts), file.cast("int"))
    path = f"{warehouse.location(table)}-{uuid.uuid4().hex[:12]}"
    dealt.select(*rows.columns).write.partitionBy(*keys).parquet(path)
    for part in crowded:
        folders = unquote(part["file"]).split("/")[-1 - len(keys) : -1]
        values = (unquote(folder.split("=", 1)[1]).replace("\\", "\\\\").replace("'", "\\'") for folder in folders)
        spec = ", ".join(f"{key} = '{value}'" for key, value in zip(keys, values, strict=True))
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{path}/{'/'.join(folders)}'")
    spark.catalog.refreshTable(table)
