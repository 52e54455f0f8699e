"""Load slices into the export store and run the end-to-end refresh from source to marts.

Slices are published atomically and the release state is saved afterwards. An interrupted run is
therefore safe to restart: at worst it overwrites slices with the same rows.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import staging_area
from harvestlake.operators.records import filter_valid_rows
from harvestlake.operators.releases import (
    advance_state,
    get_changed_slices,
    get_commodity_slices,
)
from harvestlake.operators.rows import filter_not_null
from harvestlake.plans.lists import poll_report, refresh_lists
from harvestlake.plans.warehouse import rebuild_from_lake
from harvestlake.schemas import SLICE, SLICE_KEYS, WEEK, declare_schema
from harvestlake.session import run_concurrently
from harvestlake.sources.export_service import ExportService
from harvestlake.storage.lake import Lake
from harvestlake.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

NO_RESPONSE = "no_answer"
LOAD_REPORT = declare_schema(
    SLICE_KEYS, responseId="int", calls="int", status="int32", fault="str"
)


def load_report(lake: Lake) -> SnapshotTable:
    """Return the table of per-slice outcomes of the last load; ``fault`` is null on success."""
    return lake.snapshot("load_report", LOAD_REPORT)


def load_slices(
    lake: Lake, service: ExportService, requested_slices: DataFrame
) -> DataFrame:
    """Fetch distinct slices, overwrite those with a valid response, and return the load report.

    Responses are fetched and parsed once, into a staging area that is cleared afterwards. A failed
    slice keeps its existing rows and does not block the others.
    """
    with staging_area(lake.spark) as staging:
        responses = service.slices(requested_slices, staging)
        fault = F.when(F.col("responseId").isNull(), NO_RESPONSE).otherwise(
            F.col("fault")
        )
        outcomes = requested_slices.select(*SLICE).join(responses, list(SLICE), "left")
        _, report = run_concurrently(
            lake.spark,
            partial(lake.exports.replace_slices, filter_valid_rows(responses)),
            partial(_build_load_report, lake, outcomes.withColumn("fault", fault)),
        )
    return report


def _build_load_report(lake: Lake, outcomes: DataFrame) -> DataFrame:
    report = load_report(lake).replace(outcomes)
    failure_count = filter_not_null(report, "fault").count()
    if failure_count:
        log.warning(
            "%d slices failed to load; see the table load_report", failure_count
        )
    return report


def refresh_slices(lake: Lake, service: ExportService, catalog: DataFrame) -> DataFrame:
    """Reload slices whose release has changed, save the state, and return the load report."""
    state = lake.release_state.read()
    report = load_slices(lake, service, get_changed_slices(catalog, state))
    lake.release_state.replace(
        advance_state(catalog, state, failed=filter_not_null(report, "fault"))
    )
    return report


def backfill_commodity(
    lake: Lake, service: ExportService, catalog: DataFrame, commodity_code: int
) -> DataFrame:
    """Reload all catalog years for one commodity, due or not, without updating the state."""
    return load_slices(lake, service, get_commodity_slices(catalog, commodity_code))


def refresh_sources(lake: Lake, service: ExportService) -> None:
    """Refresh the lookups and the catalog, then the slices that the new catalog shows as due."""
    refresh_lists(lake, service.lists())
    refresh_slices(lake, service, lake.release_catalog.read())


def refresh_all(
    lake: Lake, service: ExportService, categories: DataFrame, **model_options
) -> dict[str, DataFrame]:
    """Refresh lists, slices and models in that order, and return the published models by name.

    ``model_options`` are passed to :func:`~harvestlake.plans.warehouse.rebuild_models`.
    """
    refresh_sources(lake, service)
    return rebuild_from_lake(lake, categories, **model_options)


def describe_refresh_failures(lake: Lake) -> list[str]:
    """Return messages describing the list and slice failures from the last source refresh."""
    latest_faults = (
        poll_report(lake).read().groupBy("endpoint").agg(F.max_by("fault", "polledAt"))
    )
    slice_fault_counts = (
        filter_not_null(load_report(lake).read(), "fault").groupBy("fault").count()
    )
    return sorted(
        [
            f"list {endpoint}: {fault}"
            for endpoint, fault in latest_faults.collect()
            if fault
        ]
        + [f"{count} slices: {fault}" for fault, count in slice_fault_counts.collect()]
    )


def with_slice_stats(
    slices: DataFrame, records: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each slice's ``recordCount``, total ``weeklyExports``, and first and last week."""
    slice_stats = (
        filter_not_null(records, *SLICE)
        .groupBy(*SLICE)
        .agg(
            F.count("*").alias("recordCount"),
            F.sum("weeklyExports").alias("weeklyExports"),
            F.min(WEEK).alias("firstWeek"),
            F.max(WEEK).alias("lastWeek"),
        )
    )
    return slices.join(slice_stats, list(SLICE), how).fillna({"recordCount": 0})
