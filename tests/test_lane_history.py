"""Partitioning and skew handling in feature computation for the predictive models."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from harvestlake.learning import lane_history
from harvestlake.learning.cancellations import predict_cancellations
from harvestlake.learning.forecast import forecast_weekly_exports
from tests.support import assert_rows_equal, create_df, record


@pytest.mark.parametrize("predict", [forecast_weekly_exports, predict_cancellations])
def test_task_count_scales_with_row_count(spark, monkeypatch, predict):
    monkeypatch.setattr("harvestlake.operators.skew.ROWS_PER_TASK", 100)
    rows = [
        record(code, when=week_index) for code in range(400) for week_index in range(5)
    ]
    predictions = predict(create_df(spark, "exports", rows), date(2023, 1, 20))
    assert len(predictions.inputFiles()) >= 20 and predictions.count() == 800


def test_skew_handling_does_not_change_features(spark):
    def add_features(observations):
        return observations.withColumn("usual", lane_history.earlier(F.avg("shipped")))

    rows = [
        record(code, when=n % 4, shipped=n) for code in range(12) for n in range(code)
    ]
    exports = create_df(spark, "exports", rows)
    expected = add_features(
        lane_history.aggregate_weekly_observations(exports)
    ).collect()
    assert_rows_equal(
        lane_history.materialize_weekly_features(exports, add_features, max_rows=6),
        expected,
    )
