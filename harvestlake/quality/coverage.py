"""Completeness audits for the marts, the stored slices and the weekly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.times import reporting_year
from harvestlake.functions.units import is_weight_unit
from harvestlake.operators.labels import Lookups, with_labels
from harvestlake.operators.releases import RELEASE_TIME_COL, is_due
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.schemas import LANE, SERIES, SLICE, WEEK


def reconcile_mart_row_counts(
    exports: DataFrame, lookups: Lookups, categories: DataFrame
) -> DataFrame:
    """Count the staging rows that reach the yearly marts and the rows excluded by each rule."""
    yearly_totals = exports.groupBy(*LANE, "unitId", reporting_year(WEEK)).agg(
        F.count("*").alias("rowCount"), F.sum("weeklyExports").alias("weeklyExports")
    )
    total_flags = categories.select(
        "commodityCode", F.isnotnull("categoryTotalMarker").alias("isTotal")
    )
    outcome = (
        F.when(F.isnull("isTotal"), "uncategorised")
        .when(F.col("isTotal"), "category_total")
        .when(is_weight_unit(F.col("unitName")), "all_marts")
        .otherwise("weekly_only")
    )
    return (
        with_labels(yearly_totals, lookups)
        .join(total_flags, "commodityCode", "left")
        .groupBy("reportingYear", "unitName", outcome.alias("fate"))
        .agg(
            F.sum("rowCount").alias("rowCount"),
            F.sum("weeklyExports").alias("weeklyExports"),
        )
    )


def audit_slice_coverage(
    exports: DataFrame, catalog: DataFrame, state: DataFrame
) -> DataFrame:
    """Reconcile the release catalog, load state and stored exports into one ``finding`` per slice.

    'unlisted': not in the catalog. 'untracked': stored without load state. 'due': a release is
    pending. 'no_records': loaded, but has no records. Otherwise 'ok'.
    """
    release_entries = union_all(
        catalog.withColumnRenamed(RELEASE_TIME_COL, "catalogTime").withColumn(
            "listed", F.lit(True)
        ),
        state.withColumnRenamed(RELEASE_TIME_COL, "stateTime"),
    )
    max_cols = ("listed", "catalogTime", "stateTime", "marketYearEnd")
    known_slices = (
        filter_not_null(release_entries, *SLICE)
        .groupBy(*SLICE)
        .agg(
            F.min("marketYearStart").alias("start"),
            *(F.max(c).alias(c) for c in max_cols),
        )
    )
    weekly_counts = filter_not_null(exports, *SLICE).groupBy(*SLICE, WEEK).count()
    # The final week-ending date can fall up to six days after the market year ends.
    max_week_end = F.try_add("marketYearEnd", F.expr("INTERVAL 6 DAYS"))
    is_outside_year = (F.col(WEEK) < F.col("start")) | (F.col(WEEK) > max_week_end)
    slice_stats = (
        known_slices.join(weekly_counts, list(SLICE), "full")
        .groupBy(*SLICE, "listed", "catalogTime", "stateTime")
        .agg(
            F.zeroifnull(F.sum("count")).alias("recordCount"),
            F.sum(F.when(is_outside_year, F.col("count")).otherwise(0)).alias(
                "outsideYear"
            ),
        )
    )
    has_records = F.col("recordCount") > 0
    has_state = F.isnotnull("stateTime")
    finding = (
        F.when(F.isnull("listed"), "unlisted")
        .when(has_records & ~has_state, "untracked")
        .when(is_due(F.col("catalogTime"), F.col("stateTime")), "due")
        .when(has_state & ~has_records, "no_records")
        .otherwise("ok")
    )
    return slice_stats.withColumn("finding", finding).drop("listed")


def missing_weeks(exports: DataFrame) -> DataFrame:
    """Find gaps of one or more weeks between consecutive reports in each series."""
    dates = filter_not_null(exports, *LANE, WEEK).select(
        *SERIES, F.col(WEEK).cast("date").alias("day")
    )
    next_date = F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day"))
    return (
        dates.distinct()
        .withColumn("nextDay", next_date)
        .select(
            *SERIES,
            F.col("day").cast("timestamp_ntz").alias("lastReported"),
            F.col("nextDay").cast("timestamp_ntz").alias("nextReported"),
            (F.floor(F.datediff("nextDay", "day") / 7) - 1).alias("weeksMissing"),
        )
        .filter(F.col("weeksMissing") > 0)
    )
