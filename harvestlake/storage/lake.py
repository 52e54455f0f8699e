"""Table definitions for a data lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlake import schemas
from harvestlake.folders import glob_paths, new_staging_path
from harvestlake.operators.labels import Lookups
from harvestlake.session import run_concurrently, configure
from harvestlake.storage.answer_log import ResponseLog
from harvestlake.storage.export_store import ExportStore
from harvestlake.storage.names import SOURCE_VIEW_NAMES, create_or_update_view
from harvestlake.storage.tables import KeyedTable, SnapshotTable

# Session config key holding the root of the lake that backs the session's temporary source views.
_NAMED_LAKE_KEY = "harvestlake.namedLake"


class Lake:
    """Tables under a root URI on any Hadoop-compatible file system.

    Source tables are attributes: ``categories`` is the active mapping and ``category_seed`` its
    proposed replacement. Jobs declare derived tables with :meth:`snapshot` and :meth:`keyed`.
    Once source views are registered, every write to a source table refreshes its views.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self.exports = ExportStore(
            spark, self.path("exports"), partial(self._follow, "exports")
        )
        self.release_catalog = self.snapshot(
            "release_catalog", schemas.RELEASE_CATALOG, file_format="json"
        )
        self.release_state = self.snapshot(
            "release_state", schemas.RELEASE_STATE, file_format="csv"
        )
        self.category_seed = self.snapshot(
            "category_seed", schemas.CATEGORIES, file_format="csv"
        )
        self.categories = self.snapshot("categories", schemas.CATEGORIES)
        self.lists = {
            name: self.snapshot(name, schema, after_write=partial(self._follow, name))
            for name, schema in schemas.TABLE_SCHEMAS.items()
            if name in Lookups._fields
        }
        self.lists["release_catalog"] = self.release_catalog
        self.logged_responses = ResponseLog(spark, self.root, "export_responses")
        self.logged_lists = ResponseLog(spark, self.root, "lookup_payloads")
        self._databases = self.snapshot(
            "naming_databases", schemas.declare_schema(database="str")
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch space."""
        return cls(spark, new_staging_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return a table's directory."""
        return f"{self.root}/{name}"

    def snapshot(self, name: str, schema: StructType, **options) -> SnapshotTable:
        """Return a table in this lake that is fully overwritten on each write."""
        return SnapshotTable(self.spark, self.path(name), schema, **options)

    def keyed(
        self, name: str, schema: StructType, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Return a table in this lake that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), schema, keys=keys, **options)

    def sources(self) -> dict[str, SnapshotTable | ExportStore]:
        """Return the source tables for models and reports, keyed by input table name."""
        other_tables = {
            "release_state": self.release_state,
            "categories": self.categories,
        }
        return {"exports": self.exports, **self.lists, **other_tables}

    def adopt(self, tables: Mapping[str, DataFrame], *names: str) -> None:
        """Overwrite the named source tables with externally loaded data."""
        writes = (partial(self.sources()[name].replace, tables[name]) for name in names)
        run_concurrently(self.spark, *writes)

    def lookups(self) -> Lookups:
        """Read the current commodity, country, region and unit lookup tables."""
        return Lookups(*(self.lists[name].read() for name in Lookups._fields))

    def name_sources(self, database: str | None = None) -> None:
        """Register export and lookup views: persistent in ``database`` if given, else temporary."""
        if database is None:
            self.spark.conf.set(_NAMED_LAKE_KEY, self.root)
        else:
            location = (
                self.path(f"databases/{database}")
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'"
            )
            if database not in (registered := self._naming_databases()):
                database_col = F.explode(F.lit([*registered, database])).alias(
                    "database"
                )
                self._databases.replace(self.spark.range(1).select(database_col))
        for source in SOURCE_VIEW_NAMES:
            self._follow(source)

    def superseded(self) -> list[str]:
        """Return the superseded directories of all tables, which new readers no longer need."""
        paths = glob_paths(self.spark, f"{self.root}/*")
        tables = (SnapshotTable(self.spark, path, StructType()) for path in paths)
        return [directory for table in tables for directory in table.superseded()]

    def _naming_databases(self) -> list[str]:
        if not self._databases.versions():
            return []
        return [row.database for row in self._databases.read().collect()]

    def _follow(self, source: str) -> None:
        view_name = SOURCE_VIEW_NAMES[source]
        if self.spark.conf.get(_NAMED_LAKE_KEY, None) == self.root:
            self.sources()[source].read().createOrReplaceTempView(view_name)
        table = self.exports.table if source == "exports" else self.lists[source]
        for database in filter(
            self.spark.catalog.databaseExists, self._naming_databases()
        ):
            create_or_update_view(
                f"{database}.{view_name}", table, schemas.TABLE_SCHEMAS[source]
            )
