"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.shipments import shipments
from harvestlake.schemas import LANE, WEEK

# Exact up to 2**14 lanes; beyond that the standard error is 0.8 percent.
_LANE_SKETCH_BITS = 14
_SPLITS_PER_MERGER, _MERGERS_PER_MONTH = 16, 100
# The relative rank error is about 0.001.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_trade_lanes(exports: DataFrame) -> DataFrame:
    """Estimate the number of distinct lanes with shipments per month, per year and overall ('all').

    Records are aggregated into monthly sketches, which are merged for the yearly and overall
    counts. Every input split produces a sketch per month, so on large inputs the key is salted to
    spread each month's merge across several tasks.
    """
    month_start = F.col("month").cast("string")
    periods = F.array(
        F.left(month_start, F.lit(7)), F.left(month_start, F.lit(4)), F.lit("all")
    )
    salt = F.floor(F.spark_partition_id() / _SPLITS_PER_MERGER) % _MERGERS_PER_MONTH
    merged_sketch = F.theta_union_agg("sketch", _LANE_SKETCH_BITS)
    return (
        shipments(exports, *LANE, WEEK)
        .select(*LANE, F.trunc(WEEK, "month").alias("month"), salt.alias("merger"))
        .groupBy("month", "merger")
        .agg(F.theta_sketch_agg(F.xxhash64(*LANE), _LANE_SKETCH_BITS).alias("sketch"))
        .withColumn("periodName", F.explode(periods))
        .groupBy("periodName")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("lanes"))
    )


def approx_shipment_quantiles(exports: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of shipment size per country and reported unit."""
    quantiles = F.percentile_approx(
        "weeklyExports", [*_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    return (
        shipments(exports)
        .groupBy("countryCode", "unitId")
        .agg(
            F.count("*").alias("shipments"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
