"""Build a panel with exactly one row per lane and week, for consumers that rely on that key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.operators.rows import filter_not_null, get_top_n_per_group, union_all
from harvestlake.operators.skew import (
    MAX_GROUP_ROWS,
    split_hot_keys,
    estimate_num_partitions,
)
from harvestlake.schemas import EXPORTS, LANE, LANE_KEYS, SERIES, WEEK, declare_schema
from harvestlake.session import run_concurrently
from harvestlake.storage.lake import Lake
from harvestlake.storage.tables import SnapshotTable

MISSING_KEY = "missing_key"
REPEATED_WEEK = "repeated_week"

_FLOW_MEASURES = ("weeklyExports", "grossNewSales")
_BALANCE_MEASURE = "outstandingSales"
_METRIC_TYPES = dict.fromkeys(["recordCount", *_FLOW_MEASURES, _BALANCE_MEASURE], "int")


def weekly_panel(lake: Lake) -> SnapshotTable:
    """Return the published weekly panel table."""
    schema = declare_schema(LANE_KEYS, weekEndingDate="datetime", **_METRIC_TYPES)
    return lake.snapshot("weekly_panel", schema, sort_by=[*LANE, WEEK])


def get_panel_quarantine_table(lake: Lake) -> SnapshotTable:
    """Return the table of records excluded from the panel, each with its rejection ``reason``."""
    return lake.snapshot(
        "weekly_panel_quarantine", declare_schema(EXPORTS, reason="str")
    )


def publish_weekly_panel(
    lake: Lake, exports: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Overwrite the panel and its quarantine table, and return the panel.

    Each record is assigned to the first Thursday on or after its date. Records are deduplicated by
    series and week, keeping the latest date and breaking ties by the highest values. A lane's market
    years are then combined: flows are summed, and the balance comes from the latest year that has
    one. Missing weeks get zero flows and a forward-filled balance.

    A single ranking per lane separates retained from quarantined records. Lanes larger than
    ``max_rows`` stay distributed: their top-ranked records are selected, and ``exceptAll`` finds
    the rest.
    """
    records_df = exports.select(*EXPORTS.names)
    dedup_keys = [*SERIES, "week"]
    dedup_order = [
        F.desc(name)
        for name in dict.fromkeys(
            [WEEK, *_FLOW_MEASURES, _BALANCE_MEASURE, *EXPORTS.names]
        )
    ]
    has_null_key = F.greatest(*map(F.isnull, (*LANE, WEEK)))
    reason = F.when(has_null_key, MISSING_KEY).otherwise(REPEATED_WEEK)
    is_top_ranked = (
        F.row_number().over(Window.partitionBy(*dedup_keys).orderBy(*dedup_order)) == 1
    )
    num_partitions = estimate_num_partitions(records_df)
    with staging_area(lake.spark) as staging:
        regular_df, hot_df = split_hot_keys(
            filter_not_null(records_df, *LANE, WEEK), LANE, max_rows, staging
        )
        repartitioned_df = regular_df.repartition(num_partitions, *LANE).withColumn(
            "week", _week_ending_thursday()
        )
        ranked_df = materialize(
            repartitioned_df.select(*EXPORTS.names, is_top_ranked.alias("kept")),
            staging,
        )
        hot_top_ranked_df = get_top_n_per_group(
            hot_df.withColumn("week", _week_ending_thursday()),
            dedup_keys,
            dedup_order,
            1,
        )
        hot_deduped_df = materialize(hot_top_ranked_df.select(*EXPORTS.names), staging)
        weekly_df = union_all(
            _fill_missing_weeks(
                ranked_df.filter("kept").repartition(num_partitions, *LANE)
            ),
            _fill_missing_weeks(hot_deduped_df),
        )
        quarantine_df = union_all(
            records_df.filter(has_null_key),
            ranked_df.filter("NOT kept").drop("kept"),
            hot_df.select(*EXPORTS.names).exceptAll(hot_deduped_df),
        )
        panel_df, _ = run_concurrently(
            lake.spark,
            partial(weekly_panel(lake).replace, weekly_df, rebalance=False),
            partial(
                get_panel_quarantine_table(lake).replace,
                quarantine_df.withColumn("reason", reason),
            ),
        )
    return panel_df


def _week_ending_thursday() -> Column:
    return F.next_day(F.date_sub(F.col(WEEK).cast("date"), 1), "Thursday")


def _fill_missing_weeks(deduped_df: DataFrame) -> DataFrame:
    """Aggregate by lane and week, then fill gaps. Window size is bounded by the number of weeks."""
    balance_year = F.when(F.col(_BALANCE_MEASURE).isNotNull(), F.col("marketYear"))
    weekly_df = deduped_df.groupBy(*LANE, _week_ending_thursday().alias("week")).agg(
        F.count("*").alias("recordCount"),
        *(F.zeroifnull(F.sum(measure)).alias(measure) for measure in _FLOW_MEASURES),
        F.max_by(_BALANCE_MEASURE, balance_year).alias(_BALANCE_MEASURE),
    )
    lane_window = Window.partitionBy(*LANE).orderBy("week")
    days_to_next = F.coalesce(
        F.datediff(F.lead("week").over(lane_window), "week"), F.lit(7)
    )
    day_offset = F.col("days")
    return (
        weekly_df.withColumns(
            {
                _BALANCE_MEASURE: F.last(_BALANCE_MEASURE, True).over(lane_window),
                "gap": days_to_next,
            }
        )
        .withColumn("days", F.explode(F.sequence(F.lit(0), F.col("gap") - 7, F.lit(7))))
        .select(
            *LANE,
            F.date_add("week", day_offset).cast("timestamp_ntz").alias(WEEK),
            *(
                F.when(day_offset > 0, 0).otherwise(F.col(name)).alias(name)
                for name in ("recordCount", *_FLOW_MEASURES)
            ),
            _BALANCE_MEASURE,
        )
    )
