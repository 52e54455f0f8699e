"""Holt's exponential smoothing of weekly shipments per lane.

Each week's state depends on the previous one, a recurrence that window functions cannot express.
Spark sorts the lanes and NumPy processes them one Arrow batch at a time, so a lane does not have to
fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from harvestlake.operators.shipments import lane_weeks
from harvestlake.schemas import LANE, WEEK, declare_schema
from harvestlake.session import configure


def smooth_weekly_exports(
    exports: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Return weekly shipments per lane with their ``smoothed`` level. Missing weeks are not filled.

    Each lane is initialised to its first observation with zero trend. ``level_weight`` (alpha) is
    the weight of a new observation in the level, and ``trend_weight`` (beta) is the weight of a
    level change in the trend.
    """
    # (level, trend) = transition @ (previous level, previous trend) + gain * shipped
    gain = np.array([level_weight, level_weight * trend_weight])
    transition = np.array([[1.0, 1.0], [0.0, 1.0]]) - gain[:, None]

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_lane, last_state = None, None
        for batch in filter(len, batches):
            lane_keys = np.column_stack(
                [batch[col_name].to_numpy() for col_name in LANE]
            )
            shipped = batch["shipped"].to_numpy().astype(float)[:, None]
            is_lane_start = np.append(
                True, (lane_keys[1:] != lane_keys[:-1]).any(axis=1)
            )
            inputs = shipped * np.where(is_lane_start[:, None], [1.0, 0.0], gain)
            if np.array_equal(lane_keys[0], last_lane):
                inputs[0] = transition @ last_state + gain * shipped[0]
            states = _solve_recurrence(inputs, is_lane_start, transition)
            last_lane, last_state = lane_keys[-1], states[-1]
            yield batch.append_column("smoothed", pa.array(states[:, 0]))

    configure(exports.sparkSession)
    sorted_weeks = (
        lane_weeks(exports).repartition(*LANE).sortWithinPartitions(*LANE, WEEK)
    )
    return sorted_weeks.mapInArrow(
        smooth_batches, declare_schema(sorted_weeks.schema, smoothed="float")
    )


def _solve_recurrence(
    inputs: np.ndarray, is_start: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Solve ``state[i] = matrix @ state[i - 1] + inputs[i]``, resetting where ``is_start`` is true.

    Uses a vectorised segmented prefix scan: each step doubles the number of inputs a state covers.
    """
    index = np.arange(len(is_start))
    segment_offsets = index - np.maximum.accumulate(np.where(is_start, index, 0))
    states, stride = inputs.copy(), 1
    while stride <= segment_offsets.max():
        active_rows = np.flatnonzero(segment_offsets >= stride)
        states[active_rows] += states[active_rows - stride] @ matrix.T
        matrix, stride = matrix @ matrix, stride * 2
    return states
