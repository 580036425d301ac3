"""A trip history that follows its bucket: archives are added, replaced and dropped whole.

Each archive's rows are written once, into a folder of their own. A manifest
says which folders make up the history, and which version of which archive
they hold. A run writes the folders of new and republished archives, then a new
manifest, and last a file of one row that makes this manifest the current
one. Readers see the old history up to that moment and the new one from then
on. A run that stops earlier leaves folders that no manifest names; the next one
starts over from the current manifest. The files of unchanged archives are
never touched.

Only one run at a time may change a history. Folders that the current manifest
no longer names stay, for readers that still use them.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from bikeflow.operators import archives
from bikeflow.operators.reconcile import reconcile
from bikeflow.plans.loads import history_rows
from bikeflow.schemas import RAW_HISTORY
from bikeflow.sources.catalog import Warehouse
from bikeflow.sources.csv_members import ISO_8859_1, decode_members

STORED_ROWS = T.StructType([*RAW_HISTORY.fields, T.StructField("load_id", T.StringType())])
MANIFEST = "manifest_id string, key string, etag string, month date, city string, load_id string"
COMMITS = "number long, manifest_id string"


@dataclass(frozen=True)
class SyncedHistory:
    """A history table kept in line with the archives of a bucket."""

    warehouse: Warehouse
    table: str

    @property
    def _files(self) -> str:
        """The catalog table over the rows of all manifests."""
        return f"{self.table}_files"

    def _path(self, part: str) -> str:
        return self.warehouse.location(self._files) if part == "rows" else f"{self.warehouse.location(self.table)}/{part}"

    def _read(self, part: str, schema: str | T.StructType) -> DataFrame:
        spark = self.warehouse.spark
        try:
            return spark.read.schema(schema).parquet(self._path(part))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def current(self) -> tuple[int, list[Row]]:
        """The number of the last commit and the archives it names, one row each; 0 and none before the first."""
        last = self._read("commits", COMMITS).orderBy(F.desc("number")).first()
        if last is None:
            return 0, []
        return last["number"], self._read("manifests", MANIFEST).where(F.col("manifest_id") == last["manifest_id"]).collect()

    def rows(self) -> DataFrame:
        """The history as of the current manifest; only the folders it names are read."""
        return self._rows_of([entry["load_id"] for entry in self.current()[1]])

    def _rows_of(self, load_ids: list[str]) -> DataFrame:
        return self._read("rows", STORED_ROWS).where(F.col("load_id").isin(load_ids)).select(*RAW_HISTORY.fieldNames())

    def sync(self, objects: DataFrame, members: DataFrame, months: int = 12) -> DataFrame:
        """Bring the history in line with the rolling window of the bucket and return it.

        An archive is loaded if the history lacks it or holds it with another
        ``etag``. Archives that have left the window or the bucket are dropped.
        """
        number, held = self.current()
        version = ["key", "etag", "month", "city"]
        wanted = archives.rolling_archives(objects, months).join(objects.select("key", "etag"), "key").select(*version).collect()
        known = {tuple(entry[c] for c in version) for entry in held}
        changed = [archive for archive in wanted if tuple(archive) not in known]
        kept = [entry for entry in held if tuple(entry[c] for c in version) in set(map(tuple, wanted))]
        if number and not changed and len(kept) == len(held):
            # The run before may have stopped before it published.
            return self.publish()
        run = uuid.uuid4().hex[:12]
        self._load(members, changed, run)
        loaded = [(*archive, _load_id(run, archive["key"])) for archive in changed]
        self._commit(number + 1, run, loaded + [tuple(entry[c] for c in (*version, "load_id")) for entry in kept])
        return self.publish()

    def _load(self, members: DataFrame, changed: list[Row], run: str) -> None:
        """Write the rows of each changed archive into a folder of its own."""
        chosen = archives.members_of_archives(self.warehouse.spark, members, changed)
        load_id = F.concat(F.lit(f"{run}-"), F.md5(F.col("object_key").cast("binary")))
        rows = decode_members(chosen, ISO_8859_1).select(*RAW_HISTORY.fieldNames(), load_id.alias("load_id"))
        rows.write.mode("append").partitionBy("load_id").parquet(self._path("rows"))

    def _commit(self, number: int, run: str, entries: list[tuple]) -> None:
        spark = self.warehouse.spark
        spark.createDataFrame([(run, *entry) for entry in entries], MANIFEST).coalesce(1).write.mode("append").parquet(self._path("manifests"))
        spark.createDataFrame([(number, run)], COMMITS).coalesce(1).write.mode("append").parquet(self._path("commits"))

    def publish(self) -> DataFrame:
        """Point the catalog view ``table`` at the current manifest and return the history."""
        ids = ", ".join(f"'{entry['load_id']}'" for entry in self.current()[1]) or "''"
        columns = ", ".join(RAW_HISTORY.fieldNames())
        if self.warehouse.owns(self._files):
            self.warehouse.spark.sql(f"ALTER TABLE {self._files} RECOVER PARTITIONS")
        else:
            self.warehouse.ensure_schema(self.table.split(".", 1)[0])
            self.warehouse.create(self._files, self._path("rows"), STORED_ROWS, ("load_id",))
        self.warehouse.publish_view(self.table, f"SELECT {columns} FROM {self._files} WHERE load_id IN ({ids})")
        return self.rows()


def _load_id(run: str, key: str) -> str:
    return f"{run}-{hashlib.md5(key.encode(), usedforsecurity=False).hexdigest()}"


def reconcile_history(found: DataFrame, objects: DataFrame, members: DataFrame, months: int = 12) -> DataFrame:
    """Compare a stored history with the archives of the rolling window, by archive month and city."""
    return reconcile(history_rows(found.sparkSession, objects, members, months), found)
