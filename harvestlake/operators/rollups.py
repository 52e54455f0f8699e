"""Aggregations used to build the data marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.functions.units import (
    METRIC_TONS_PER_POUND,
    convert_pounds,
    is_pound_unit,
    is_weight_unit,
)
from harvestlake.schemas import LANE, MEASURES, WEEK

MART_MEASURES = ("grossNewSales", "outstandingSales", "weeklyExports")


def filter_to_weight_units(labelled_df: DataFrame) -> DataFrame:
    """Return the rows measured in a unit of weight."""
    return labelled_df.filter(is_weight_unit(F.col("unitName")))


def sum_per_unit(labelled_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum the mart measures by ``group_cols`` and reported unit. All-null groups sum to null.

    Sums use doubles, which are exact for integers up to 2**53 and avoid overflow above that.
    """
    return labelled_df.groupBy(*group_cols, "unitName").agg(*build_mart_aggregates())


def build_mart_aggregates() -> list[Column]:
    """Build the aggregate expressions used by :func:`sum_per_unit`."""
    return [
        F.sum(F.col(measure).cast("double")).alias(measure) for measure in MART_MEASURES
    ]


def convert_pounds_to_metric_tons(
    totals_df: DataFrame,
    unit_label: str,
    conversion_factor: float = METRIC_TONS_PER_POUND,
) -> DataFrame:
    """Convert mart measures in pounds to metric tons and set their unit name to ``unit_label``.

    Rows are not re-aggregated, so converted rows remain separate from those reported in tons.
    """
    unit = F.col("unitName")
    converted_measures = {
        m: convert_pounds(F.col(m), unit, conversion_factor) for m in MART_MEASURES
    }
    converted_unit = F.when(is_pound_unit(unit), unit_label).otherwise(unit)
    return totals_df.withColumns({**converted_measures, "unitName": converted_unit})


def preaggregate_by_year(exports: DataFrame) -> DataFrame:
    """Aggregate exports to one row per lane, unit and calendar year, dated by its earliest week.

    All records in a group get the same labels, so yearly totals are unchanged, while the lookup
    joins shuffle up to fifty times fewer rows and avoid commodity skew. Sums use
    doubles, as in :func:`sum_per_unit`.
    """
    sum_exprs = [
        F.sum(F.col(measure).cast("double")).alias(measure) for measure in MEASURES
    ]
    grouped_by_year = exports.groupBy(*LANE, "unitId", F.year(WEEK).alias("year"))
    return grouped_by_year.agg(F.min(WEEK).alias(WEEK), *sum_exprs).drop("year")
