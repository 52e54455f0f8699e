"""Forecast a lane's next-week shipments from its open sales and shipment history."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.learning.lane_history import (
    before,
    earlier,
    last_open_sales,
    materialize_weekly_features,
    weighted_sum,
)
from harvestlake.operators.rows import filter_not_null
from harvestlake.schemas import LANE, WEEK

_FEATURES = ("recent", "usual", "backlog", "backlogAtUsualRate")
_PRIOR_COEFFICIENTS = (1.0, 0.0, 0.0, 0.0)
# Training labels are clipped to this multiple of the lane's scale to limit the effect of outliers.
_MAX_WEEKLY_RATIO = 2.5


def forecast_weekly_exports(exports: DataFrame, cutoff: date) -> DataFrame:
    """Compute a one-week-ahead ``forecast`` from ``cutoff`` onward, excluding each lane's first week.

    A single linear model is shared by all lanes. It is trained on the weeks before ``cutoff``, each
    normalized by its lane's scale so that lanes in pounds do not outweigh lanes in tons.
    """
    features_df = materialize_weekly_features(exports, _build_features)
    coefficients = _fit_ridge_regression(features_df.filter(before(cutoff)))
    forecast = F.greatest(weighted_sum(_FEATURES, coefficients), F.lit(0.0))
    return features_df.filter(~before(cutoff)).select(
        *LANE, WEEK, "actual", "previousActual", forecast.alias("forecast")
    )


def _build_features(observations: DataFrame) -> DataFrame:
    avg_shipped = earlier(F.avg("shipped"))
    shipment_rate = F.zeroifnull(F.try_divide(avg_shipped, earlier(F.avg("openSales"))))
    features_df = observations.select(
        *LANE,
        WEEK,
        "actual",
        earlier(F.last("actual")).alias("previousActual"),
        earlier(F.avg("shipped"), weeks=4).alias("recent"),
        avg_shipped.alias("usual"),
        last_open_sales().alias("backlog"),
        (last_open_sales() * F.least(shipment_rate, F.lit(1.0))).alias(
            "backlogAtUsualRate"
        ),
    )
    return filter_not_null(features_df, "previousActual")


def _fit_ridge_regression(train_df: DataFrame) -> np.ndarray:
    """Fit a ridge regression by solving normal equations computed in a single aggregation.

    With few examples, regularization keeps the forecast close to the recent mean.
    """
    lane_scale = F.col("usual") + F.col("backlog") / 10 + 1
    label = F.least(
        F.greatest(F.col("actual") / lane_scale, F.lit(0.0)), F.lit(_MAX_WEEKLY_RATIO)
    )
    scaled_df = train_df.withColumns(
        {"label": label, **{name: F.col(name) / lane_scale for name in _FEATURES}}
    )
    product_sums = [
        f"zeroifnull(sum({a} * {b}))" for a in (*_FEATURES, "label") for b in _FEATURES
    ]
    *gram, moments = np.reshape(
        scaled_df.selectExpr(*product_sums).first(), (-1, len(_FEATURES))
    )
    return np.linalg.solve(gram + np.eye(len(_FEATURES)), moments + _PRIOR_COEFFICIENTS)
