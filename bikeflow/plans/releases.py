"""Releases of the trip table and the station dimension that readers see only once all checks pass.

Every release is written aside under its own number. Readers use two views
that show the release last published, so a single appended row switches both
at once; a run that stops before it leaves them as they were.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.operators.quality import station_checks, trip_checks
from bikeflow.operators.stations import station_appearances, station_dimension
from bikeflow.sources.catalog import Warehouse

TRIPS = "trips"
STATIONS = "stations"


@dataclass(frozen=True)
class Releases:
    """Audited releases in a catalog schema. Only one run at a time may add one."""

    warehouse: Warehouse
    schema: str = "releases"

    def _table(self, part: str) -> str:
        return f"{self.schema}.{part}"

    def _add(self, rows: DataFrame, part: str, release: int) -> DataFrame:
        """Append rows to a table of all releases and return them as stored."""
        name = self._table(f"all_{part}")
        if not self.warehouse.owns(name):
            self.warehouse.drop_external_table(name)
        self.warehouse.write(rows.withColumn("release", F.lit(release)), name, mode="append", partition_by=("release",))
        return self.warehouse.spark.table(name).where(F.col("release") == release).drop("release")

    def next_number(self) -> int:
        """One more than any release that has left rows, finished or not."""
        names = [self._table(f"all_{part}") for part in (TRIPS, STATIONS)]
        last = [self.warehouse.spark.table(name).agg(F.max("release")).first()[0] or 0 for name in names if self.warehouse.owns(name)]
        return max(last, default=0) + 1

    def release(self, trips: DataFrame) -> DataFrame:
        """Store ``trips`` and their stations as a new release, check both, and publish them if nothing fails.

        Returns one row: ``release``, ``n_trips``, ``n_stations``,
        ``failed_checks`` and ``published``. The result of every check stays in
        the table ``all_checks``.
        """
        number = self.next_number()
        trips = self._add(trips, TRIPS, number)
        stations = self._add(station_dimension(station_appearances(trips, carry=())), STATIONS, number)
        checks = self._add(reduce(DataFrame.unionByName, [*trip_checks(trips), station_checks(stations)]), "checks", number)
        failed = checks.where("failures > 0").count()
        if not failed:
            self._publish(number)
        summary = [(number, trips.count(), stations.count(), failed, not failed)]
        return self.warehouse.spark.createDataFrame(summary, "release int, n_trips long, n_stations long, failed_checks long, published boolean")

    def _publish(self, number: int) -> None:
        spark, published = self.warehouse.spark, self._table("published")
        first = not self.warehouse.owns(published)
        if first:
            self.warehouse.write(spark.createDataFrame([], "number int"), published)
            for part in (TRIPS, STATIONS):
                table = self._table(f"all_{part}")
                columns = ", ".join(c for c in spark.table(table).columns if c != "release")
                self.warehouse.publish_view(self._table(part), f"SELECT {columns} FROM {table} WHERE release = (SELECT max(number) FROM {published})")
        self.warehouse.write(spark.createDataFrame([(number,)], "number int").coalesce(1), published, mode="append")

    def visible(self, part: str) -> DataFrame | None:
        """What readers find in ``trips`` or ``stations``; None before the first published release."""
        return self.warehouse.spark.table(self._table(part)) if self.warehouse.owns(self._table("published")) else None
