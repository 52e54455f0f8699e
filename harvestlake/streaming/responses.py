"""Streaming jobs that consume the source's responses to slice requests."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, prepare_small_join_side, staging_area
from harvestlake.functions.times import hour_start
from harvestlake.operators.ranges import build_range_filter
from harvestlake.operators.records import (
    filter_valid_rows,
    explode_export_records,
    parse_valid_responses,
    validate_responses,
)
from harvestlake.operators.releases import get_distinct_slices
from harvestlake.operators.rows import (
    filter_not_null,
    get_latest_response_ids,
    filter_responses_by_id,
)
from harvestlake.operators.skew import spread
from harvestlake.schemas import EXPORTS, SLICE, SLICE_KEYS, declare_schema
from harvestlake.session import run_concurrently
from harvestlake.storage.lake import Lake
from harvestlake.storage.tables import KeyedTable
from harvestlake.streaming.jobs import SliceLog, StreamJob, upsert_aggregate


def rejected_responses(lake: Lake) -> KeyedTable:
    """Return the table of responses rejected by :func:`slice_upsert`; ``fault`` is the reason."""
    schema = declare_schema(SLICE_KEYS, responseId="int", status="int32", fault="str")
    return lake.keyed("rejected_responses", schema, ["responseId"])


def slice_upsert(lake: Lake, responses_df: DataFrame) -> StreamJob:
    """Build a job that upserts each slice's latest valid response into the export store.

    A slice that is already loaded is replaced only by a newer response.
    """
    rejected_table = rejected_responses(lake)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staging_area(lake.spark) as staging:
            validated_df = materialize(validate_responses(spread(batch_df)), staging)
            loaded_df = lake.exports.loaded_responses(build_range_filter(validated_df))
            newer_ids_df = (
                get_latest_response_ids(filter_valid_rows(validated_df), SLICE)
                .join(loaded_df, list(SLICE), "left")
                .filter(
                    F.isnull("loadedId") | (F.col("responseId") > F.col("loadedId"))
                )
            )
            run_concurrently(
                lake.spark,
                partial(
                    lake.exports.replace_slices,
                    filter_responses_by_id(validated_df, newer_ids_df, staging),
                ),
                partial(rejected_table.upsert, filter_not_null(validated_df, "fault")),
            )

    writer = responses_df.writeStream.foreachBatch(process_batch)
    return StreamJob(lake, "slice_upsert", writer, lake.exports.read)


def distinct_records(lake: Lake, responses_df: DataFrame) -> StreamJob:
    """Build a job that appends each record version once, deduplicating across releases.

    Batches are deduplicated against the output table. Stateful streaming deduplication would keep
    a second copy of it in the state store, and shuffle all duplicates of a record to one task.
    """
    record_log = SliceLog(lake, "distinct_records", EXPORTS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staging_area(lake.spark) as staging:
            valid_df = materialize(parse_valid_responses(spread(batch_df)), staging)
            record_log.add_unseen(
                explode_export_records(valid_df),
                prepare_small_join_side(get_distinct_slices(valid_df), staging),
            )

    return StreamJob(
        lake,
        record_log.name,
        responses_df.writeStream.foreachBatch(process_batch),
        record_log.read,
    )


def fetch_health(lake: Lake, responses_df: DataFrame) -> StreamJob:
    """Build a job that tracks hourly request metrics: volume, failures, throttling and slice count.

    Streaming aggregations do not support distinct counts, so the table stores one row per hour and
    slice, which also shows where requests failed. The result rolls those rows up by hour.
    """
    status = F.col("status")
    slice_metrics_df = responses_df.groupBy(
        hour_start("fetchedAt").alias("hourStart"), *SLICE
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(status.isNull() | (status >= 400)).alias("failures"),
        F.count_if(status == 429).alias("throttled"),
        F.zeroifnull(F.sum(F.octet_length("body"))).alias("bodyBytes"),
    )
    job = upsert_aggregate(
        lake, "fetch_health", slice_metrics_df, ["hourStart", *SLICE]
    )

    def aggregate_by_hour() -> DataFrame:
        metric_cols = ("calls", "failures", "throttled", "slices", "bodyBytes")
        grouped_by_hour = (
            job.result().withColumn("slices", F.lit(1)).groupBy("hourStart")
        )
        return grouped_by_hour.agg(*(F.sum(name).alias(name) for name in metric_cols))

    return replace(job, result=aggregate_by_hour)
