"""Migrate a legacy lake written by a single-machine loader without refetching its data."""

from __future__ import annotations

import logging

from harvestlake.folders import materialize, staging_area
from harvestlake.operators.conform import conform_schema
from harvestlake.operators.labels import Lookups
from harvestlake.schemas import RELEASE_STATE, TABLE_SCHEMAS
from harvestlake.storage.files import (
    list_slice_files,
    read_csv,
    read_slice_files,
    plan_slice_file_ranges,
)
from harvestlake.storage.lake import Lake

log = logging.getLogger(__name__)

SLICE_FILE_PATTERN = "commodity_*_*.parquet"


def import_slice_files(lake: Lake, pattern: str) -> None:
    """Overwrite the export store from the slice files matching ``pattern``, opening each once.

    Partition ranges are derived from file names and sizes so decoded rows can be written directly.
    If that is not possible, the rows are staged, as the store must read them twice to find ranges.
    """
    files = list_slice_files(lake.spark, pattern)
    ranges = plan_slice_file_ranges(files)
    records_df = read_slice_files(lake.spark, files, ranges)
    if ranges:
        lake.exports.replace(
            records_df.repartitionById(len(ranges), "rangeId"), rebalance=False
        )
    else:
        with staging_area(lake.spark) as staging:
            lake.exports.replace(materialize(records_df, staging))


def import_legacy_lake(lake: Lake, source_dir: str, state_file: str) -> None:
    """Populate a lake from a directory of slice files and lookups, plus their release state CSV.

    Slices are named ``commodity_<code>_<market year>.parquet`` and lookups ``<table>.parquet``.
    Legacy files are not modified. The state is written last, so an interrupted migration can be
    rerun. A lake with an existing release state is skipped, since it may have been refreshed.
    """
    if lake.release_state.versions():
        log.warning("%s has a release state already, so nothing was adopted", lake.root)
        return
    state_df = read_csv(lake.spark, state_file, RELEASE_STATE, missing_ok=True)
    tables = {}
    for name in Lookups._fields:
        lookup_df = lake.spark.read.parquet(f"{source_dir}/{name}.parquet")
        schema = TABLE_SCHEMAS[name]
        tables[name] = conform_schema(
            lookup_df.drop(*set(lookup_df.columns) - set(schema.names)), schema
        )
    import_slice_files(lake, f"{source_dir}/{SLICE_FILE_PATTERN}")
    lake.adopt(tables, *tables)
    lake.release_state.replace(state_df)
