"""Reports by market year. Quantities are summed as reported, without unit conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.operators.rows import filter_not_null
from harvestlake.operators.shipments import sum_shipments_by
from harvestlake.schemas import LANE, SERIES, SLICE, WEEK

_FLOW_COLUMNS = {
    "shipped": "weeklyExports",
    "grossNewSales": "grossNewSales",
    "netSales": "currentMYNetSales",
}
_BALANCE_COLUMNS = {
    "closingOutstanding": "outstandingSales",
    "closingCommitment": "currentMYTotalCommitment",
    "nextYearOutstanding": "nextMYOutstandingSales",
}


def market_year_summary(exports: DataFrame) -> DataFrame:
    """Return each slice's yearly flow totals and its balances as of the last reported week.

    Grouping sets compute both the weekly measures and the distinct buyers in a single scan.
    """
    buyer = F.when(F.col("weeklyExports") > 0, F.col("countryCode"))
    valid_exports = filter_not_null(exports, "commodityCode", WEEK).withColumn(
        "buyer", buyer
    )
    subtotals = valid_exports.groupingSets(
        [(*SLICE, WEEK), (*SLICE, "buyer")], *SLICE, WEEK, "buyer"
    ).agg(
        *(
            F.sum(measure).alias(name)
            for name, measure in (_FLOW_COLUMNS | _BALANCE_COLUMNS).items()
        )
    )
    return subtotals.groupBy(*SLICE).agg(
        *(
            F.sum(F.when(F.isnotnull(WEEK), F.col(name))).alias(name)
            for name in _FLOW_COLUMNS
        ),
        F.max(WEEK).alias("lastWeek"),
        *(F.max_by(name, WEEK).alias(name) for name in _BALANCE_COLUMNS),
        F.count("buyer").alias("destinations"),
    )


def export_pace(exports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each week's market-year-to-date shipments with the same week of the previous year.

    Each weekly row is also copied into the following market year, where a running sum
    forward-fills the previous year's total across weeks that year did not report.
    """
    year_starts = catalog.groupBy(*SLICE).agg(F.min("marketYearStart").alias("start"))
    shipped = F.col("shipped")
    prev_ytd = F.col("previousToDate")
    aligned_weeks = (
        sum_shipments_by(exports, *SLICE, WEEK)
        .join(year_starts, list(SLICE))
        .filter(F.col(WEEK) >= F.col("start"))
        .withColumn("weekNumber", F.floor(F.datediff(WEEK, "start") / 7) + 1)
        .withColumn("yearsAgo", F.explode(F.lit([0, 1])))
        .withColumn("marketYear", F.try_add("marketYear", "yearsAgo"))
        .groupBy(*SLICE, "weekNumber")
        .agg(
            F.sum(F.when(F.col("yearsAgo") == 0, shipped)).alias("own"),
            F.sum(F.when(F.col("yearsAgo") == 1, shipped)).alias("previous"),
        )
    )
    ytd_window = Window.partitionBy(*SLICE).orderBy("weekNumber")
    return (
        aligned_weeks.withColumn("shippedToDate", F.sum("own").over(ytd_window))
        .withColumn("previousToDate", F.sum("previous").over(ytd_window))
        .filter(F.isnotnull("own"))
        .withColumn(
            "paceRatio", F.when(prev_ytd > 0, F.col("shippedToDate") / prev_ytd)
        )
        .drop("own", "previous")
    )


def sales_cancellations(exports: DataFrame) -> DataFrame:
    """Return cancelled volume, share, week count and peak week per series with cancellations."""
    gross_sales = F.col("grossNewSales")
    cancellation = F.col("cancellation")
    # Records without a cancellation only contribute to total sales, so they share a null week key
    # and are combined by partial aggregation before the shuffle.
    weekly_totals = (
        filter_not_null(exports, *LANE, WEEK, "grossNewSales", "currentMYNetSales")
        .withColumn(
            "cancellation",
            F.greatest(gross_sales - F.col("currentMYNetSales"), F.lit(0)),
        )
        .groupBy(*SERIES, F.when(cancellation > 0, F.col(WEEK)).alias("week"))
        .agg(
            F.sum(gross_sales).alias("grossNewSales"),
            F.sum(cancellation).alias("cancelled"),
            F.max(cancellation).alias("largest"),
        )
    )
    total_sales = F.sum(gross_sales)
    total_cancelled = F.sum("cancelled")
    return (
        weekly_totals.groupBy(*SERIES)
        .agg(
            total_sales.alias("grossNewSales"),
            total_cancelled.alias("cancelled"),
            F.when(total_sales > 0, total_cancelled / total_sales).alias(
                "cancelledShare"
            ),
            F.count("week").alias("cancellationWeeks"),
            F.min(F.struct(-F.col("largest"), "week"))["week"].alias("worstWeek"),
        )
        .filter("cancelled > 0")
    )
