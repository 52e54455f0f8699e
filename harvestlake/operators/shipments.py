"""Base views of export records used by most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.rows import filter_not_null
from harvestlake.schemas import LANE, WEEK


def shipments(exports: DataFrame, *required_columns: str) -> DataFrame:
    """Return records with positive ``weeklyExports`` and no nulls in ``required_columns``."""
    return filter_not_null(exports, "weeklyExports", *required_columns).filter(
        F.col("weeklyExports") > 0
    )


def sum_shipments_by(exports: DataFrame, *keys: str) -> DataFrame:
    """Sum ``weeklyExports`` as ``shipped`` by non-null ``keys``, without unit conversion."""
    non_null_df = filter_not_null(exports, *keys, "weeklyExports")
    return non_null_df.groupBy(*keys).agg(F.sum("weeklyExports").alias("shipped"))


def lane_weeks(exports: DataFrame) -> DataFrame:
    """Sum shipments by lane and week, bounding each lane's row count by the number of weeks."""
    return sum_shipments_by(exports, *LANE, WEEK)
