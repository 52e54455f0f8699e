"""Refresh the lookup tables and release catalog from polls of the source's list endpoints."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.functions.request_paths import LIST_ENDPOINTS
from harvestlake.operators.conform import create_empty_df
from harvestlake.operators.history import build_validity_periods
from harvestlake.operators.records import filter_valid_rows, validate_list
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.schemas import COMMODITIES, declare_schema
from harvestlake.session import run_concurrently
from harvestlake.storage.lake import Lake
from harvestlake.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

POLL_REPORT = declare_schema(
    endpoint="str", polledAt="datetime", bodies="int", unsoundBodies="int", fault="str"
)
COMMODITY_HISTORY = declare_schema(
    COMMODITIES, validFrom="datetime", validTo="datetime"
)


def poll_report(lake: Lake) -> SnapshotTable:
    """Return the table of polls checked by the last refresh; ``fault`` is null for valid polls."""
    return lake.snapshot("poll_report", POLL_REPORT)


def _summarize_polls(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy("endpoint", "polledAt").agg(
        F.count("*").alias("bodies"),
        F.count("fault").alias("unsoundBodies"),
        F.min("fault").alias("fault"),
    )


def refresh_lists(
    lake: Lake, payloads: DataFrame, endpoints: Iterable[str] = tuple(LIST_ENDPOINTS)
) -> None:
    """Overwrite each list's table with its latest poll whose response bodies are all valid.

    A long list spans many bodies, and a partial load would silently drop entries. One invalid body
    therefore rejects the whole poll, and a list with no valid poll keeps its existing table. Polls
    are checked newest first and parsed once each, so the cost does not grow with the poll history.
    """
    with staging_area(lake.spark) as staging:
        refresh_jobs = (
            partial(_refresh_list, lake, payloads, name, staging) for name in endpoints
        )
        validation_dfs = [
            poll_df
            for poll_dfs in run_concurrently(lake.spark, *refresh_jobs)
            for poll_df in poll_dfs
        ]
        results_df = union_all(
            create_empty_df(lake.spark, POLL_REPORT), *validation_dfs
        )
        poll_report(lake).replace(_summarize_polls(results_df), rebalance=False)


def _refresh_list(
    lake: Lake, payloads: DataFrame, endpoint: str, staging: str
) -> list[DataFrame]:
    """Refresh one list's table and return the per-body validation results for each poll checked."""
    remaining_df = payloads.filter(F.col("endpoint") == endpoint)
    validation_dfs = []
    while latest_timestamp := remaining_df.agg(
        F.max("polledAt").cast("string")
    ).first()[0]:
        polled_at = F.lit(latest_timestamp).cast("timestamp_ntz")
        poll_df = remaining_df.filter(F.col("polledAt") == polled_at)
        validated_df = materialize(validate_list(poll_df, endpoint), staging)
        validation_dfs.append(validated_df.drop("records"))
        if filter_not_null(validated_df, "fault").isEmpty():
            lake.lists[LIST_ENDPOINTS[endpoint]].replace(
                validated_df.select(F.inline("records"))
            )
            break
        log.warning(
            "Rejected the poll of %s at %s; see the table poll_report",
            endpoint,
            latest_timestamp,
        )
        remaining_df = remaining_df.filter(F.col("polledAt") < polled_at)
    return validation_dfs


def write_commodity_history(lake: Lake, payloads: DataFrame) -> DataFrame:
    """Write the SCD Type 2 history of each commodity's name and default unit from valid polls."""
    with staging_area(lake.spark) as staging:
        validated_df = materialize(validate_list(payloads, "commodities"), staging)
        polled_at = F.col("polledAt")
        valid_polls_df = filter_valid_rows(_summarize_polls(validated_df)).select(
            "endpoint", polled_at.alias("version"), polled_at.alias("validFrom")
        )
        records_df = validated_df.select(
            polled_at.alias("version"), F.inline("records")
        )
        snapshots_df = filter_not_null(records_df, "commodityCode").distinct()
        history_table = lake.snapshot(
            "commodity_history", COMMODITY_HISTORY, sort_by=["commodityCode"]
        )
        return history_table.replace(
            build_validity_periods(
                snapshots_df, COMMODITIES.names, valid_polls_df, ["endpoint"]
            )
        )
