"""Consistency audits for the reported measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.times import WEEK_MICROS, epoch_micros
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.operators.skew import MAX_GROUP_ROWS, split_hot_keys, apply_per_group
from harvestlake.schemas import LANE, MEASURES, SERIES, WEEK


def accumulated_exports_audit(
    exports: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Per series, how often ``accumulatedExports`` is not the running sum of ``weeklyExports``.

    Identical records count once. An ordinary series is audited whole, after a single shuffle. One
    of more than ``max_rows`` stays spread out, and gets its running sums from per-date totals.
    """
    regular_rows, hot_rows = split_hot_keys(
        filter_not_null(exports, *LANE, WEEK), SERIES, max_rows
    )
    key_cols = [*SERIES, WEEK]
    running_sum = F.sum(F.zeroifnull("weeklyExports")).over(
        Window.partitionBy(*SERIES).orderBy(WEEK)
    )
    hot_rows = hot_rows.distinct()
    hot_totals = hot_rows.groupBy(*key_cols).agg(
        F.sum("weeklyExports").alias("weeklyExports")
    )
    abs_diff = F.abs(F.col("accumulatedExports") - F.col("expected"))
    return (
        union_all(
            regular_rows.repartition(*SERIES)
            .distinct()
            .withColumn("expected", running_sum),
            hot_rows.join(
                hot_totals.select(*key_cols, running_sum.alias("expected")),
                key_cols,
                "left",
            ),
        )
        .groupBy(*SERIES)
        .agg(
            F.count("accumulatedExports").alias("checkedRows"),
            F.count_if(abs_diff > 0).alias("mismatches"),
            F.min(F.when(abs_diff > 0, F.col(WEEK))).alias("firstMismatch"),
            F.max(F.when(abs_diff > 0, abs_diff)).alias("largestGap"),
        )
    )


def sales_balance_audit(
    exports: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find weeks whose commitment or outstanding sales do not reconcile with the other measures.

    Commitment should equal accumulated exports plus outstanding sales. Outstanding sales should
    equal the previous week's value plus net sales minus weekly exports. Weeks with conflicting
    records are excluded.

    Records are first aggregated to one row per date, so each window partition is bounded by the
    number of dates in the series. Only series with more than ``max_rows`` rows need a separate
    shuffle for that aggregation.
    """
    return apply_per_group(
        filter_not_null(exports, *LANE, WEEK),
        SERIES,
        _find_balance_mismatches,
        max_rows,
    )


def _find_balance_mismatches(records: DataFrame) -> DataFrame:
    is_consistent = F.least(*map(_has_one_value, [*MEASURES, "unitId"]))
    consistent_weeks = (
        records.groupBy(*SERIES, WEEK)
        .agg(
            is_consistent.alias("agree"),
            *(F.min(name).alias(name) for name in MEASURES),
        )
        .filter("agree")
        .withColumn("clock", epoch_micros(WEEK))
    )
    prev_week_window = (
        Window.partitionBy(*SERIES)
        .orderBy("clock")
        .rangeBetween(-WEEK_MICROS, -WEEK_MICROS)
    )
    outstanding_sales = F.col("outstandingSales")
    net_change = F.col("currentMYNetSales") - F.col("weeklyExports")

    def build_check(name: str, reported: Column, expected: Column) -> Column:
        return F.struct(
            F.lit(name).alias("checkName"),
            reported.alias("reported"),
            expected.alias("expected"),
        )

    checks = F.array(
        build_check(
            "commitment",
            F.col("currentMYTotalCommitment"),
            F.col("accumulatedExports") + outstanding_sales,
        ),
        build_check("outstanding", outstanding_sales, F.col("openBefore") + net_change),
    )
    return (
        consistent_weeks.withColumn(
            "openBefore", F.max(outstanding_sales).over(prev_week_window)
        )
        .select(*SERIES, WEEK, F.inline(checks))
        .filter(F.col("reported") != F.col("expected"))
    )


def reconcile_category_totals(exports: DataFrame, categories: DataFrame) -> DataFrame:
    """Compare each category's reported weekly export total with the sum of its member commodities."""
    is_total = F.col("isTotal")
    category_map = (
        filter_not_null(categories, "commodityCode", "category")
        .select(
            "commodityCode",
            "category",
            F.isnotnull("categoryTotalMarker").alias("isTotal"),
        )
        .distinct()
    )
    categories_with_total = category_map.filter(is_total).select("category").distinct()
    weekly_exports = F.zeroifnull("weeklyExports")
    return (
        filter_not_null(exports, WEEK)
        .join(
            category_map.join(categories_with_total, "category", "semi"),
            "commodityCode",
        )
        .groupBy("category", WEEK)
        .agg(
            F.sum(F.when(is_total, weekly_exports).otherwise(0)).alias("reportedTotal"),
            F.sum(F.when(is_total, 0).otherwise(weekly_exports)).alias("memberTotal"),
        )
        .withColumn("difference", F.col("reportedTotal") - F.col("memberTotal"))
    )


def _has_one_value(name: str) -> Column:
    """Check whether a column has one distinct value within a group, counting null as a value."""
    all_equal = (F.count(name) == F.count("*")) & (F.min(name) == F.max(name))
    return (F.count(name) == 0) | all_equal
