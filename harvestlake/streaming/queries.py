"""Streaming jobs over a directory of input tables. Each query runs in a new scratch lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from harvestlake.sources.tables import Tables
from harvestlake.storage.lake import Lake
from harvestlake.streaming import records, releases, responses
from harvestlake.streaming.jobs import StreamJob

STREAM_JOBS: dict[str, Callable[[Lake, Tables], StreamJob]] = {
    "category_week": lambda lake, tables: records.category_week(
        lake, tables.stream("exports"), tables.lookups(), tables["categories"]
    ),
    "open_sales": lambda lake, tables: records.open_sales(
        lake, tables.stream("exports")
    ),
    "slice_upsert": lambda lake, tables: responses.slice_upsert(
        lake, tables.stream("export_responses")
    ),
    "distinct_records": lambda lake, tables: responses.distinct_records(
        lake, tables.stream("export_responses")
    ),
    "fetch_health": lambda lake, tables: responses.fetch_health(
        lake, tables.stream("export_responses")
    ),
    "release_changes": lambda lake, tables: releases.release_changes(
        lake, tables.stream("lookup_payloads")
    ),
    "release_to_fetch": lambda lake, tables: releases.release_to_fetch(
        lake, tables.stream("lookup_payloads"), tables.stream("export_responses")
    ),
}


def _run_catch_up(
    job_name: str, spark: SparkSession, data_dir: str, *seed_tables: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.adopt(tables, *seed_tables)
    return STREAM_JOBS[job_name](lake, tables).catch_up()


def stream_category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly category mart, built incrementally from streamed export records."""
    return _run_catch_up("category_week", spark, data_dir)


def stream_open_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest open-sales position for each lane."""
    return _run_catch_up("open_sales", spark, data_dir)


def stream_slice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export store after upserting the latest valid response for each slice."""
    return _run_catch_up("slice_upsert", spark, data_dir, "exports")


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record versions deduplicated across re-releases, which repeat the entire slice."""
    return _run_catch_up("distinct_records", spark, data_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics for requests to the source: volume, failures and throttling."""
    return _run_catch_up("fetch_health", spark, data_dir)


def stream_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's new, revised and rolled-back releases, detected from catalog polls."""
    return _run_catch_up("release_changes", spark, data_dir)


def stream_release_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency between each release and its first fetch."""
    return _run_catch_up("release_to_fetch", spark, data_dir)
