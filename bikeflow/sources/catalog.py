"""Publishing tables and views in the Spark catalog.

A ``Warehouse`` places every table it writes under one root folder (the
cluster's shared storage), as an external table at an explicit location, in
the catalog schemas ``raw``, ``staging`` and ``marts``. Writes go through
Spark's file commit protocol, so a failed task is retried without leaving
partial files in the table. A table is replaced by writing the new version
into a folder of its own and then pointing the catalog at it: a run that stops
half-way leaves the old version as it was. Old versions stay on disk, for
readers that still use them.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW = "raw"
STAGING = "staging"
MARTS = "marts"


def _plain(path: str) -> str:
    """A local path and its ``file:`` URI compare equal."""
    return re.sub(r"^file:/*", "/", path).rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def ensure_schema(self, schema: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{self.root}/{schema}.db'")

    def location(self, name: str) -> str:
        schema, table = name.split(".", 1)
        return f"{self.root}/{schema}.db/{table}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def table_location(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        return found["data_type"] if found else None

    def owns(self, name: str) -> bool:
        """Whether catalog table ``name`` exists and stores its data under this warehouse's root."""
        location = self.table_location(name)
        return location is not None and _plain(location).startswith(_plain(self.location(name)))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as table ``schema.table`` and return the stored table.

        ``mode`` is ``errorifexists`` (create, fail if the table exists),
        ``overwrite`` (replace in full) or ``append`` (add rows by column name).
        """
        schema = name.split(".", 1)[0]
        self.ensure_schema(schema)
        if mode == "overwrite":
            version = f"{self.location(name)}-{uuid.uuid4().hex[:12]}"
            df.write.partitionBy(*partition_by).parquet(version)
            self._point(name, version, df.schema, partition_by)
            return self.stored(name)
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if mode == "append" and self.owns(name):
            writer.saveAsTable(name)
        else:
            writer.option("path", self.location(name)).saveAsTable(name)
        return self.stored(name)

    def _point(self, name: str, path: str, columns: T.StructType, partition_by: tuple[str, ...]) -> None:
        """Make the files at ``path`` the contents of table ``name``, in one step if its columns stay the same.

        A partitioned table, or one with other columns, is dropped from the
        catalog and created again; only catalog entries change.
        """
        if self.exists(name) and not partition_by and self.spark.catalog.getTable(name).tableType == "EXTERNAL":
            held = self.spark.catalog.listColumns(name)
            if [(c.name, c.dataType, c.isPartition) for c in held] == [(f.name, f.dataType.simpleString(), False) for f in columns]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
        self.create(name, path, columns, partition_by)

    def create(self, name: str, path: str, columns: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Create table ``name`` over the Parquet files at ``path``, in place of an external table or view of that name."""
        self.drop_external_table(name)
        if self.exists(name):
            self.spark.sql(f"DROP VIEW {name}")
        fields = sorted((T.StructField(f.name, f.dataType) for f in columns), key=lambda f: f.name in partition_by)
        partitions = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
        self.spark.sql(f"CREATE TABLE {name} ({T.StructType(fields).toDDL()}) USING parquet {partitions}LOCATION '{path}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def stored(self, name: str) -> DataFrame:
        """The rows of a table written here, read from its location with its declared schema.

        Unlike a lookup by name, the result keeps reading these files even if
        the catalog name is later pointed elsewhere.
        """
        schema = self.spark.table(name).schema
        path = self.table_location(name) or self.location(name)
        return self.spark.read.schema(schema).parquet(path)

    def register(self, name: str, path: str, columns=None) -> DataFrame:
        """Expose existing Parquet data at ``path`` as catalog table ``name`` without copying it.

        With ``columns`` (a StructType) the table is declared with it instead
        of inferring it from the files.
        """
        schema = name.split(".", 1)[0]
        self.ensure_schema(schema)
        self.drop_external_table(name)
        if self.exists(name):
            self.spark.sql(f"DROP VIEW {name}")
        declared = f"({columns.toDDL()}) " if columns is not None else ""
        self.spark.sql(f"CREATE TABLE {name} {declared}USING parquet LOCATION '{path}'")
        return self.spark.table(name)

    def drop_external_table(self, name: str) -> None:
        """Forget an external table of this name (its files stay); refuse to touch a managed one."""
        if not self.exists(name):
            return
        kind = self.spark.catalog.getTable(name).tableType
        if kind == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        elif kind != "VIEW":
            raise ValueError(f"{name} is a {kind} table; not replacing it with a view")

    def publish_view(self, name: str, select_sql: str) -> DataFrame:
        """Create or replace a catalog view; it stores no data and runs when read."""
        schema = name.split(".", 1)[0]
        self.ensure_schema(schema)
        self.drop_external_table(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
        return self.spark.table(name)
