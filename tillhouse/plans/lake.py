"""Storage layout of one shop's curated data: table folders, their catalog names and the quarantine."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import folders
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sinks import catalog
from tillhouse.sinks.quarantine import Quarantine
from tillhouse.sinks.tables import ParquetTable
from tillhouse.spec import TableSpec

TABLE_PREFIX = "dwh"
QUARANTINE_PREFIX = "rejected"

_CATALOG_FOLDER = "_catalog"

TableContents = Mapping[TableSpec, DataFrame]
"""DataFrames keyed by table spec."""


@dataclass(frozen=True)
class Lake:
    """A handle to a lake's names and locations. All state is in storage, so any run can create an instance.

    ``baselines`` are externally stored tables that seed a new lake; see ``ParquetTable``. Spark's
    default catalog is in-memory, so each entry is also persisted alongside the tables.
    """

    spark: SparkSession
    database: str
    table_folder: str
    quarantine_folder: str
    baselines: TableContents = field(default_factory=dict)

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        database: str,
        baselines: TableContents | None = None,
    ) -> "Lake":
        """Return a lake with the default layout: tables in ``root/dwh`` and rejects in ``root/rejected``."""
        zone_folders = (
            folders.join(root, prefix) for prefix in (TABLE_PREFIX, QUARANTINE_PREFIX)
        )
        return cls(spark, database, *zone_folders, baselines or {})

    @property
    def quarantine(self) -> Quarantine:
        """The quarantine that holds rejected rows and files for all tables."""
        return Quarantine(self.spark, self.quarantine_folder)

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return a path-based handle to a table, whether or not it exists yet."""
        path = folders.join(self.table_folder, spec.name)
        baseline = next(
            (
                df
                for baseline_spec, df in self.baselines.items()
                if baseline_spec.name == spec.name
            ),
            None,
        )
        return ParquetTable(
            self.spark, path, spec.table_schema, spec.keys, spec.partition_by, baseline
        )

    def copy_in(self, contents: TableContents) -> None:
        """Copy externally stored tables into this lake's folders concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.table(spec).create, df) for spec, df in contents.items())
        )

    def publish(self, spec: TableSpec) -> None:
        """Register one of the lake's tables in the catalog, creating the database if needed."""
        self.publish_as(spec.name, self.table(spec))

    def publish_as(self, name: str, table: ParquetTable) -> None:
        """Register any table in the catalog under ``name`` and persist the entry."""
        self._register(name, table)
        folders.write_text(self.spark, self._entry(name), table.path)

    def withdraw(self, name: str) -> None:
        """Unregister a table without deleting its data. It stays unregistered until it is published again."""
        folders.write_text(self.spark, self._entry(name), "")
        catalog.unregister(self.spark, self.database, name)

    def refresh(self, spec: TableSpec) -> None:
        """Sync a table's catalog entry with its folder."""
        catalog.refresh(self.table(spec), self.database, spec.name)

    def is_published(self, name: str) -> bool:
        """Return whether the table is registered, using the lake's entry file if the catalog is not persistent."""
        if catalog.is_lasting(self.spark):
            return catalog.is_registered(self.spark, self.database, name)
        return bool(folders.read_text(self.spark, self._entry(name)))

    def published(self, spec: TableSpec) -> DataFrame:
        """Read a table through the catalog, restoring its entry if it was published by an earlier process."""
        if not catalog.is_registered(
            self.spark, self.database, spec.name
        ) and self.is_published(spec.name):
            self._register(spec.name, self.table(spec))
        return catalog.registered(self.spark, self.database, spec.name)

    def _register(self, name: str, table: ParquetTable) -> None:
        catalog.create_database(self.spark, self.database, self.table_folder)
        catalog.register(table, self.database, name)

    def _entry(self, name: str) -> str:
        return folders.join(
            self.table_folder, _CATALOG_FOLDER, self.database.lower(), name
        )
