"""Weekly lane observations and feature engineering helpers for the predictive models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.operators.rows import filter_not_null
from harvestlake.operators.skew import MAX_GROUP_ROWS, apply_per_group
from harvestlake.schemas import LANE, WEEK


def materialize_weekly_features(
    exports: DataFrame,
    feature_fn: Callable[[DataFrame], DataFrame],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``feature_fn`` to each lane's weekly observations and materialize the result.

    Observations come from :func:`aggregate_weekly_observations`. Skewed lanes with more than
    ``max_rows`` records are pre-aggregated by week before being shuffled to a single task.
    """

    def build_lane_features(df: DataFrame) -> DataFrame:
        return feature_fn(aggregate_weekly_observations(df))

    with staging_area(exports.sparkSession) as staging_dir:
        valid_df = filter_not_null(exports, *LANE, WEEK)
        return materialize(
            apply_per_group(valid_df, LANE, build_lane_features, max_rows, staging_dir)
        )


def aggregate_weekly_observations(exports: DataFrame) -> DataFrame:
    """Aggregate exports to one row per lane and week.

    ``actual`` sums duplicate records, while ``shipped`` and ``openSales`` average them.
    """
    has_cancellation = F.bool_or(F.col("grossNewSales") > F.col("currentMYNetSales"))
    return (
        filter_not_null(exports, *LANE, WEEK)
        .groupBy(*LANE, WEEK)
        .agg(
            F.zeroifnull(F.sum("weeklyExports")).alias("actual"),
            F.greatest(F.avg("weeklyExports"), F.lit(0)).alias("shipped"),
            F.abs(F.avg("outstandingSales")).alias("openSales"),
            F.coalesce(has_cancellation, F.lit(False)).alias("cancelled"),
        )
    )


def earlier(agg_expr: Column, weeks: int | None = None) -> Column:
    """Evaluate an aggregate over a window of the lane's preceding weeks, excluding the current row.

    The window covers the last ``weeks`` rows if given, and all preceding rows otherwise.
    """
    frame_start = Window.unboundedPreceding if weeks is None else -weeks
    return agg_expr.over(
        Window.partitionBy(*LANE).orderBy(WEEK).rowsBetween(frame_start, -1)
    )


def last_open_sales() -> Column:
    """Return the latest open sales balance reported before the row's week, or zero if none."""
    return F.zeroifnull(earlier(F.last("openSales", ignorenulls=True)))


def before(cutoff: date) -> Column:
    """Check whether the row's week is before ``cutoff`` and therefore eligible for training."""
    return F.col(WEEK) < F.lit(cutoff).cast("timestamp_ntz")


def weighted_sum(feature_cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Express a fitted linear model as a weighted sum of feature columns."""
    return sum(
        F.col(name) * float(weight) for name, weight in zip(feature_cols, weights)
    )
