"""Time series reports on weekly shipments.

Every report pre-aggregates by date, so window functions and exact medians process one row per date
in each group. This avoids skew: a commodity with a third of all records costs no more in those
steps than any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.times import WEEK_MICROS, epoch_micros
from harvestlake.operators.rows import filter_not_null
from harvestlake.operators.shipments import lane_weeks, sum_shipments_by
from harvestlake.schemas import LANE, WEEK

TREND_ORIGIN = date(2019, 1, 1)


def weekly_moving_average(exports: DataFrame) -> DataFrame:
    """Return weekly shipments per lane with the prior week, 4-week average and 52-week total."""
    lane_window = Window.partitionBy(*LANE).orderBy("clock")
    prev_week_window = lane_window.rangeBetween(-WEEK_MICROS, -WEEK_MICROS)

    def running_total(weeks_ago: int) -> Column:
        frame = lane_window.rangeBetween(
            Window.unboundedPreceding, -weeks_ago * WEEK_MICROS
        )
        return F.zeroifnull(F.sum("shipped").over(frame))

    # Differences of running sums take constant time per row, unlike sliding frames.
    return (
        lane_weeks(exports)
        .withColumn("clock", epoch_micros(WEEK))
        .select(
            *LANE,
            WEEK,
            "shipped",
            F.max("shipped").over(prev_week_window).alias("previousWeek"),
            ((running_total(0) - running_total(4)) / 4).alias("fourWeekAverage"),
            (running_total(0) - running_total(52)).alias("trailingYear"),
        )
    )


def seasonal_profile(exports: DataFrame) -> DataFrame:
    """Compute weekly shipment statistics and a seasonal index per commodity and calendar month."""
    commodity_window = Window.partitionBy("commodityCode")
    weekly_mean = F.col("shipped") / F.col("weekCount")
    overall_mean = F.sum("shipped").over(commodity_window) / F.sum("weekCount").over(
        commodity_window
    )
    return (
        sum_shipments_by(exports, "commodityCode", WEEK)
        .repartition("commodityCode")
        .groupBy("commodityCode", F.month(WEEK).cast("bigint").alias("monthNumber"))
        .agg(
            F.count("*").alias("weekCount"),
            F.sum("shipped").alias("shipped"),
            F.median("shipped").alias("medianWeekly"),
        )
        .select(
            "commodityCode",
            "monthNumber",
            "weekCount",
            weekly_mean.alias("meanWeekly"),
            "medianWeekly",
            F.when(overall_mean > 0, weekly_mean / overall_mean).alias("seasonalIndex"),
        )
    )


def shipment_outliers(
    exports: DataFrame, min_weeks: int = 12, mad_threshold: float = 6
) -> DataFrame:
    """Return weeks more than ``mad_threshold`` median absolute deviations from the lane median."""
    lane_window = Window.partitionBy(*LANE)
    deviation = F.abs(F.col("shipped") - F.col("typical"))
    mad = F.col("spread")
    return (
        lane_weeks(exports)
        .filter("shipped > 0")
        .withColumns(
            {
                "weeks": F.count("*").over(lane_window),
                "typical": F.median("shipped").over(lane_window),
            }
        )
        .filter(F.col("weeks") >= min_weeks)
        .withColumn("spread", F.median(deviation).over(lane_window))
        .filter((mad > 0) & (deviation > mad * mad_threshold))
        .drop("weeks")
    )


def _has_variance(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def sales_shipment_lag(exports: DataFrame, max_lag_weeks: int = 12) -> DataFrame:
    """Correlate each commodity's new sales with its shipments 0 to ``max_lag_weeks`` weeks later."""
    weekly_totals = (
        filter_not_null(exports, "commodityCode", WEEK)
        .groupBy("commodityCode", WEEK)
        .agg(
            F.zeroifnull(F.sum("grossNewSales")).alias("sold"),
            F.zeroifnull(F.sum("weeklyExports")).alias("shipped"),
        )
        .withColumn("clock", epoch_micros(WEEK))
    )
    commodity_window = Window.partitionBy("commodityCode").orderBy("clock")
    offsets = (lag * WEEK_MICROS for lag in range(max_lag_weeks + 1))
    future_shipments = F.array(
        *(F.max("shipped").over(commodity_window.rangeBetween(o, o)) for o in offsets)
    )
    pairs = weekly_totals.withColumn("later", future_shipments).select(
        "commodityCode", "sold", F.posexplode("later").alias("lag", "shipped")
    )
    is_defined = (F.count("*") >= 3) & _has_variance("sold") & _has_variance("shipped")
    # F.corr would raise if either column is constant, even when its result is not used.
    correlation = F.try_divide(
        F.covar_pop("sold", "shipped"), F.stddev_pop("sold") * F.stddev_pop("shipped")
    )
    return (
        filter_not_null(pairs, "shipped")
        .groupBy("commodityCode", F.col("lag").cast("bigint").alias("lagWeeks"))
        .agg(
            F.count("*").alias("pairCount"),
            F.when(is_defined, correlation).alias("correlation"),
        )
    )


def export_trends(exports: DataFrame, min_weeks: int = 12) -> DataFrame:
    """Fit a least-squares line to each lane's shipments against weeks since ``TREND_ORIGIN``."""
    exports_with_day = exports.withColumn("day", F.datediff(WEEK, F.lit(TREND_ORIGIN)))
    elapsed_weeks = F.col("day") / 7
    # Merging partial variances of a constant series does not give exactly 0, so detect constant
    # lanes by comparing min and max.
    has_variance = _has_variance("shipped")
    covariance = F.covar_pop("shipped", elapsed_weeks)
    slope = F.when(
        has_variance, F.try_divide(covariance, F.var_pop(elapsed_weeks))
    ).otherwise(0.0)
    r_squared = F.try_divide(slope * covariance, F.var_pop("shipped"))
    return (
        sum_shipments_by(exports_with_day, *LANE, "day")
        .groupBy(*LANE)
        .agg(
            F.count("*").alias("weekCount"),
            slope.alias("slope"),
            (F.avg("shipped") - slope * F.avg(elapsed_weeks)).alias("intercept"),
            F.when(has_variance, r_squared).alias("rSquared"),
        )
        .filter(F.col("weekCount") >= min_weeks)
    )
