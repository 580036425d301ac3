"""Exactly-once loading of archive members into a history table.

Rows are appended to a Parquet folder partitioned by month and city, each
tagged with the id of the load attempt that wrote them. An attempt covers the
pending members of one archive month. It first lists them in the ledger, then
decodes and writes their rows, and last adds its id to the list of commits, a
file of one row. The published history is the set of rows whose attempt is in
that list, so:

* a run stopped before, during or after a write leaves either a whole
  committed attempt or rows of an uncommitted one that readers never see;
* a restart skips members already committed and writes the rest under new
  attempt ids;
* an incremental run appends only members that no commit covers.

Members stay in DataFrames throughout. Storage and ledger live in shared
storage; the catalog entries (a table over the rows, a table over the commits
and the published view) are recreated from them on every run, so a new
application can resume the load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from bikeflow.operators import archives
from bikeflow.schemas import RAW_HISTORY, RAW_TRIP
from bikeflow.sources.csv_members import ISO_8859_1, member_trip_rows
from bikeflow.sources.catalog import Warehouse

STORED_ROWS = T.StructType(RAW_TRIP.fields + [T.StructField("load_id", T.StringType())] + RAW_HISTORY.fields[-2:])
LEDGER = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
    ]
)
COMMITS = T.StructType([T.StructField("load_id", T.StringType())])
MEMBER_KEY = ["object_key", "member_index"]


@dataclass(frozen=True)
class MemberLoad:
    """A history table loaded member by member, exactly once."""

    warehouse: Warehouse
    table: str

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def rows_path(self) -> str:
        return f"{self.warehouse.location(self.table)}/rows"

    @property
    def ledger_path(self) -> str:
        return f"{self.warehouse.location(self.table)}/ledger"

    @property
    def commits_path(self) -> str:
        return f"{self.warehouse.location(self.table)}/commits"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        return self._read(self.commits_path, COMMITS)

    def ledger(self) -> DataFrame:
        """Members of committed attempts."""
        return self._read(self.ledger_path, LEDGER).join(self.commits(), "load_id", "left_semi")

    def stored_rows(self) -> DataFrame:
        return self._read(self.rows_path, STORED_ROWS)

    def rows(self) -> DataFrame:
        """The published history: rows of committed attempts only, in the raw history layout."""
        return self.stored_rows().join(self.commits(), "load_id", "left_semi").select(*RAW_HISTORY.fieldNames())

    def _ensure_storage(self) -> None:
        """Create empty folders where there are none yet, so the catalog can point at them."""
        spark = self.spark
        spark.createDataFrame([], STORED_ROWS).write.mode("ignore").partitionBy("month", "city").parquet(self.rows_path)
        spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(self.commits_path)

    def publish(self) -> DataFrame:
        """(Re)create the catalog entries over storage and return the published view."""
        schema, name = self.table.split(".", 1)
        self.warehouse.ensure_schema(schema)
        self._ensure_storage()
        spark = self.spark
        files, loads = f"{schema}.{name}_files", f"{schema}.{name}_loads"
        self.warehouse.drop_external_table(files)
        spark.sql(
            f"CREATE TABLE {files} ({STORED_ROWS.toDDL()}) USING parquet PARTITIONED BY (month, city) LOCATION '{self.rows_path}'"
        )
        spark.sql(f"ALTER TABLE {files} RECOVER PARTITIONS")
        self.warehouse.drop_external_table(loads)
        spark.sql(f"CREATE TABLE {loads} ({COMMITS.toDDL()}) USING parquet LOCATION '{self.commits_path}'")
        columns = ", ".join(RAW_HISTORY.fieldNames())
        self.warehouse.drop_external_table(self.table)
        spark.sql(f"CREATE OR REPLACE VIEW {self.table} AS SELECT {columns} FROM {files} WHERE load_id IN (SELECT load_id FROM {loads})")
        return self.rows()

    def load(self, members: DataFrame, archive_rows: list, stop_after: int | None = None) -> int:
        """Load every member of ``archive_rows`` that no commit covers yet, one archive month at a time.

        ``stop_after`` ends the run after that many commits, as an
        interruption would. Returns the number of commits made.
        """
        months = self._pending(members, archive_rows).select(F.to_date("month").alias("month")).distinct().collect()
        chosen = sorted(r["month"] for r in months)[:stop_after]
        for month in chosen:
            self._commit(members, [r for r in archive_rows if r["month"] == month])
        return len(chosen)

    def _pending(self, members: DataFrame, archive_rows: list) -> DataFrame:
        listed = archives.members_of_archives(self.spark, members.select(*MEMBER_KEY, "member_name"), archive_rows)
        return listed.join(self.ledger(), MEMBER_KEY, "left_anti")

    def _commit(self, members: DataFrame, archive_rows: list) -> None:
        spark, load_id = self.spark, uuid.uuid4().hex
        self._pending(members, archive_rows).select(F.lit(load_id).alias("load_id"), *MEMBER_KEY).write.mode("append").parquet(self.ledger_path)
        wanted = self._read(self.ledger_path, LEDGER).where(F.col("load_id") == load_id)
        chosen = archives.members_of_archives(spark, members, archive_rows).join(wanted, MEMBER_KEY, "left_semi")
        rows = member_trip_rows(chosen, ISO_8859_1).withColumn("load_id", F.lit(load_id)).select(*STORED_ROWS.fieldNames())
        rows.write.mode("append").partitionBy("month", "city").parquet(self.rows_path)
        spark.createDataFrame([(load_id,)], COMMITS).coalesce(1).write.mode("append").parquet(self.commits_path)


def resume_history_load(
    warehouse: Warehouse,
    table: str,
    objects: DataFrame,
    members: DataFrame,
    months: int = 12,
    stop_after: int | None = None,
) -> DataFrame:
    """Load (or finish loading) the rolling window so it ends as one uninterrupted load."""
    job = MemberLoad(warehouse, table)
    job.load(members, archives.window_rows(objects, months), stop_after)
    return job.publish()


def incremental_history_load(
    warehouse: Warehouse,
    table: str,
    objects: DataFrame,
    members: DataFrame,
    months: int = 12,
) -> DataFrame:
    """Append the window's members that no earlier load committed; older rows stay."""
    return resume_history_load(warehouse, table, objects, members, months)
