"""Persistent catalog views over the current files of a lake's tables.

Views do not own the data files, so replacing or dropping a view never modifies them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from harvestlake.folders import glob_paths
from harvestlake.storage.tables import (
    FULL,
    REMOVED,
    SnapshotTable,
    Version,
    get_update_versions,
)

# View names that expose the exports and the four lookup tables to SQL users.
SOURCE_VIEW_NAMES = {
    "exports": "external_commodity_data",
    "commodities": "external_commodity_ref",
    "countries": "external_country_ref",
    "regions": "external_region_ref",
    "units": "external_unit_ref",
}


def create_or_update_view(
    view_name: str, table: SnapshotTable, schema: StructType
) -> None:
    """Atomically point a view at the ``schema`` columns of a Parquet table's current rows."""
    command = "ALTER" if table.spark.catalog.tableExists(view_name) else "CREATE"
    table.spark.sql(
        f"{command} VIEW {view_name} AS {_build_current_rows_sql(table, schema)}"
    )


def _build_current_rows_sql(table: SnapshotTable, schema: StructType) -> str:
    def build_casts(value: str | None = None) -> str:
        return ", ".join(
            f"CAST({value or f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )

    def build_scan(version: Version) -> str:
        tombstone = "false" if version.scope == FULL else REMOVED
        columns = (
            f"{build_casts()}, {tombstone} AS {REMOVED}, {version.number} AS version"
        )
        return f"SELECT {columns} FROM parquet.`{version.folder.replace('`', '``')}`"

    file_glob = "*/" * len(table.partition_by) + "*.parquet"
    versions = table.live_versions()
    nonempty_versions = [
        v for v in versions if glob_paths(table.spark, f"{v.folder}/{file_glob}")
    ]
    if not nonempty_versions:
        return f"SELECT {build_casts('NULL')} WHERE false"
    from_sql = f"({' UNION ALL '.join(map(build_scan, nonempty_versions))}) stored"
    if updates := get_update_versions(nonempty_versions):
        keys = ", ".join(table.keys)
        updates_sql = " UNION ALL ".join(map(build_scan, updates))
        latest_sql = f"SELECT {keys}, max(version) AS version FROM ({updates_sql}) GROUP BY {keys}"
        keys_match = " AND ".join(
            f"stored.{key} <=> newest.{key}" for key in table.keys
        )
        from_sql += f" ANTI JOIN ({latest_sql}) newest ON {keys_match} AND stored.version < newest.version"
    is_current = f"NOT {REMOVED} AND {table.not_folded_away(nonempty_versions)}"
    return f"SELECT {', '.join(schema.names)} FROM {from_sql} WHERE {is_current}"
