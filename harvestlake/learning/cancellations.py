"""Predict the probability that a destination cancels purchases in its next reported week."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.learning.lane_history import (
    before,
    earlier,
    last_open_sales,
    materialize_weekly_features,
    weighted_sum,
)
from harvestlake.operators.rows import filter_not_null
from harvestlake.schemas import LANE, WEEK

_FEATURES = ("habit", "justCancelled", "backlogShare")
# Smoothing prior: each lane starts with one week with cancellations and this many without.
_PRIOR_WEEKS_WITHOUT_CANCELLATION = 11
_NUM_FEATURE_BINS = 20


def predict_cancellations(exports: DataFrame, cutoff: date) -> DataFrame:
    """Predict weekly cancellation ``risk`` from ``cutoff`` onward, excluding each lane's first week.

    Fits a logistic regression on the lane's historical cancellation log-odds, whether it cancelled
    in the previous week, and its open sales relative to their historical mean. Features are
    discretized, so the weeks before ``cutoff`` are aggregated once into counts and the solver
    iterates only over those weighted examples.
    """
    features_df = materialize_weekly_features(exports, _build_features)
    with staging_area(exports.sparkSession) as staging_dir:
        risk = 1 / (
            1
            + F.exp(
                -_fit_logistic_regression(
                    features_df.filter(before(cutoff)), staging_dir
                )
            )
        )
    return features_df.filter(~before(cutoff)).select(
        *LANE, WEEK, "cancelled", risk.alias("risk")
    )


def _discretize(value: Column) -> Column:
    return F.floor(value * _NUM_FEATURE_BINS) / _NUM_FEATURE_BINS


def _build_features(observations: DataFrame) -> DataFrame:
    cancelled = F.col("cancelled").cast("int")
    odds = (earlier(F.sum(cancelled)) + 1) / (
        earlier(F.sum(1 - cancelled)) + _PRIOR_WEEKS_WITHOUT_CANCELLATION
    )
    backlog = last_open_sales()
    avg_backlog = F.zeroifnull(earlier(F.avg("openSales")))
    features_df = observations.select(
        *LANE,
        WEEK,
        "cancelled",
        _discretize(F.log(odds)).alias("habit"),
        earlier(F.last(cancelled)).cast("double").alias("justCancelled"),
        _discretize(backlog / (backlog + avg_backlog + 1)).alias("backlogShare"),
    )
    return filter_not_null(features_df, "justCancelled")


def _fit_logistic_regression(train_df: DataFrame, staging_dir: str) -> Column:
    counts = materialize(train_df.groupBy(*_FEATURES, "cancelled").count(), staging_dir)
    if counts.select("cancelled").distinct().count() < 2:
        return F.col("habit")
    weighted_examples = counts.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("cancelled").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4).fit(weighted_examples)
    return weighted_sum(_FEATURES, model.coefficients.toArray()) + model.intercept
