"""Track record revisions across re-releases: diffs, history, point-in-time reads and upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, prepare_small_join_side, staging_area
from harvestlake.operators.history import (
    build_validity_periods,
    build_validity_periods_in_blocks,
)
from harvestlake.operators.ranges import SLICE_BANDS, build_range_filter
from harvestlake.operators.records import explode_export_records, parse_valid_responses
from harvestlake.operators.releases import get_distinct_slices
from harvestlake.operators.rows import (
    filter_not_null,
    get_latest_response_ids,
    get_latest_responses,
    union_all,
)
from harvestlake.operators.skew import split_hot_keys
from harvestlake.schemas import (
    EXPORTS,
    MEASURES,
    RECORD_KEY,
    SLICE,
    SLICE_KEYS,
    WEEK,
    declare_schema,
)
from harvestlake.storage.export_store import BY_YEAR_AND_LANE, SOURCED_EXPORTS
from harvestlake.storage.lake import Lake
from harvestlake.storage.tables import KeyedTable

RECORD_HISTORY = declare_schema(
    SLICE_KEYS,
    countryCode="int",
    weekEndingDate="datetime",
    responseId="int",
    weeklyExports="int",
    validFrom="datetime",
    validTo="datetime",
)
# Record key columns, ordered to match the partitioning and sort order of the files.
_STORAGE_SORT_ORDER = (*BY_YEAR_AND_LANE["partition_by"], *BY_YEAR_AND_LANE["sort_by"])


def revision_diff(exports: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the records that loading each slice's latest response would add, remove or change.

    Both sides are counted per distinct row rather than joined, which avoids join fan-out when a
    key is duplicated on both sides.
    """
    valid_responses = materialize(
        parse_valid_responses(get_latest_responses(responses, SLICE))
    )
    replaced_slices = prepare_small_join_side(get_distinct_slices(valid_responses))
    combined = union_all(
        exports.join(replaced_slices, list(SLICE), "semi").withColumn(
            "stored", F.lit(True)
        ),
        explode_export_records(valid_responses).withColumn("stored", F.lit(False)),
    )
    old_count = F.col("oldRows")
    new_count = F.col("newRows")
    weekly_exports = F.col("weeklyExports")
    row_counts = combined.groupBy(*EXPORTS.names).agg(
        F.count_if("stored").alias("oldRows"),
        F.count_if(~F.col("stored")).alias("newRows"),
    )
    key_totals = row_counts.groupBy(*RECORD_KEY).agg(
        F.bool_or(old_count != new_count).alias("differs"),
        F.sum(old_count).alias("oldRows"),
        F.sum(new_count).alias("newRows"),
        F.sum(F.when(old_count > 0, weekly_exports * old_count)).alias("oldExports"),
        F.sum(F.when(new_count > 0, weekly_exports * new_count)).alias("newExports"),
    )
    change_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return key_totals.filter("differs").select(
        *RECORD_KEY,
        change_type.alias("changeType"),
        old_count,
        new_count,
        "oldExports",
        "newExports",
    )


def write_record_history(
    lake: Lake, responses: DataFrame, max_versions: int = 2000
) -> DataFrame:
    """Write every published version of each weekly export value with its validity period.

    Slices with more than ``max_versions`` valid responses are processed in blocks of that size.
    """
    tracked_cols = [*RECORD_KEY, "weeklyExports"]

    def sum_by_week(df: DataFrame) -> DataFrame:
        records = filter_not_null(
            explode_export_records(df, "version"), "countryCode", WEEK
        )
        grouped = records.groupBy(*RECORD_KEY, "version")
        return grouped.agg(F.sum("weeklyExports").alias("weeklyExports"))

    def select_versions(df: DataFrame) -> DataFrame:
        return df.select(*SLICE, "version", F.col("fetchedAt").alias("validFrom"))

    with staging_area(lake.spark) as staging:
        valid_responses = materialize(parse_valid_responses(responses), staging)
        valid_responses = valid_responses.withColumnRenamed("responseId", "version")
        non_skewed, skewed = split_hot_keys(
            valid_responses, SLICE, max_versions, staging
        )
        history = union_all(
            build_validity_periods(
                sum_by_week(non_skewed),
                tracked_cols,
                select_versions(non_skewed),
                SLICE,
            ),
            build_validity_periods_in_blocks(
                sum_by_week(skewed),
                tracked_cols,
                select_versions(skewed),
                SLICE,
                max_versions,
            ),
        )
        table = lake.snapshot("record_history", RECORD_HISTORY, **BY_YEAR_AND_LANE)
        return table.replace(history.withColumnRenamed("version", "responseId"))


def exports_as_of(
    exports: DataFrame, responses: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the records as they were known at ``as_of``, each with its source ``responseId``.

    Each slice uses its latest valid response fetched by then, falling back to ``exports``.
    """
    fetched_by_cutoff = F.col("fetchedAt") <= F.lit(as_of.isoformat()).cast(
        "timestamp_ntz"
    )
    valid_responses = materialize(
        parse_valid_responses(responses.filter(fetched_by_cutoff))
    )
    latest_ids = prepare_small_join_side(
        get_latest_response_ids(valid_responses, SLICE)
    )
    return union_all(
        explode_export_records(
            valid_responses.join(latest_ids, "responseId", "semi"), "responseId"
        ),
        exports.join(latest_ids, list(SLICE), "anti"),
    )


def latest_records(lake: Lake) -> KeyedTable:
    """Return the table with one row per commodity, market year, country and week."""
    layout = {"key_bands": SLICE_BANDS, **BY_YEAR_AND_LANE}
    return lake.keyed("latest_records", SOURCED_EXPORTS, RECORD_KEY, **layout)


def _deduplicate_in_ranges(candidates: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the highest-precedence row per key, partitioned to match :func:`latest_records`.

    Each key falls within a single range partition, so one shuffle and sort handle both
    deduplication and file layout.
    """
    # A total order over record versions makes the result independent of merge order.
    precedence = F.struct("responseId", *MEASURES, "unitId", *tie_breakers)
    return (
        filter_not_null(candidates, *RECORD_KEY)
        .repartitionByRange(*_STORAGE_SORT_ORDER)
        .groupBy(*_STORAGE_SORT_ORDER)
        .agg(F.max(precedence).alias("best"))
        .select(*RECORD_KEY, "best.*")
    )


def initialize_latest_records(lake: Lake, exports: DataFrame) -> None:
    """Populate :func:`latest_records` from ``exports``, keeping the highest-valued row per key."""
    deduplicated = _deduplicate_in_ranges(
        exports.withColumn("responseId", F.lit(None).cast("bigint"))
    )
    latest_records(lake).replace(deduplicated, rebalance=False)


def _may_take_precedence(responses: DataFrame) -> Column:
    """Return a predicate for stored rows that could take precedence over an incoming response.

    A row that predates the oldest response is overwritten if its key matches and left unchanged
    otherwise, so it needs no comparison. Parquet statistics let Spark skip files that contain only
    such rows.
    """
    oldest_response = (
        responses.select("responseId").orderBy(F.asc_nulls_first("responseId")).first()
    )
    if oldest_response is None or oldest_response.responseId is None:
        return F.lit(True)
    return F.col("responseId") >= oldest_response.responseId


def merge_latest_records(lake: Lake, responses: DataFrame) -> None:
    """Upsert records from valid responses where they are newer. Rows are never deleted."""
    table = latest_records(lake)
    with staging_area(lake.spark) as staging:
        valid_responses = materialize(parse_valid_responses(responses), staging)
        affected_slices = prepare_small_join_side(
            get_distinct_slices(valid_responses), staging
        )
        stored_records = table.read(where=build_range_filter(affected_slices)).join(
            affected_slices, list(SLICE), "semi"
        )
        candidates = union_all(
            explode_export_records(valid_responses, "responseId").withColumn(
                "held", F.lit(False)
            ),
            stored_records.filter(_may_take_precedence(valid_responses)).withColumn(
                "held", F.lit(True)
            ),
        )
        table.upsert(
            _deduplicate_in_ranges(candidates, "held").filter("NOT held"),
            rebalance=False,
        )
