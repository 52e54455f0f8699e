"""Yearly reports in metric tons, built from the same fact table rows as the yearly marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.times import reporting_year
from harvestlake.functions.units import (
    METRIC_TONS,
    METRIC_TONS_PER_POUND,
    is_pound_unit,
)
from harvestlake.operators.labels import exclude_category_totals
from harvestlake.operators.rollups import filter_to_weight_units
from harvestlake.operators.rows import filter_not_null, union_all


def filter_weight_shipments(fact: DataFrame) -> DataFrame:
    """Keep weight-unit shipments with a non-null date and quantity, and add ``reportingYear``."""
    valid_shipments = filter_not_null(
        filter_to_weight_units(exclude_category_totals(fact)),
        "weekendingDate",
        "weeklyExports",
    )
    return valid_shipments.select("*", reporting_year("weekendingDate"))


def total_tons() -> Column:
    """Aggregate shipments in metric tons, summing before conversion to limit rounding error."""
    is_pounds = is_pound_unit(F.col("unitName"))
    shipped = F.col("weeklyExports").cast("double")
    pounds_total = F.sum(F.when(is_pounds, shipped).otherwise(0))
    other_units_total = F.sum(F.when(is_pounds, 0).otherwise(shipped))
    return (pounds_total * METRIC_TONS_PER_POUND + other_units_total).alias("tons")


def region_country_rollup(fact: DataFrame) -> DataFrame:
    """Roll up yearly tons and commodity counts at the 'country', 'region' and 'world' ``grain``."""
    grain = (
        F.when(F.grouping("regionName") == 1, "world")
        .when(F.grouping("countryName") == 1, "region")
        .otherwise("country")
    )
    year, region, country = group_cols = ("reportingYear", "regionName", "countryName")
    return (
        filter_weight_shipments(fact)
        .groupingSets([group_cols, (year, region), (year,)], *group_cols)
        .agg(
            grain.alias("grain"),
            total_tons(),
            F.count_distinct("commodityCode").alias("commodityCount"),
        )
        .select(year, "grain", region, country, "tons", "commodityCount")
    )


def _aggregate_tons_by_country_category(fact: DataFrame) -> DataFrame:
    grouped = filter_weight_shipments(fact).groupBy(
        "countryName", "category", "reportingYear"
    )
    return grouped.agg(total_tons())


def top_destinations(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` destinations per category and year, with their share of total tons."""
    market_window = Window.partitionBy("category", "reportingYear")
    rank = F.row_number().over(market_window.orderBy(F.desc("tons"), "countryName"))
    return (
        _aggregate_tons_by_country_category(fact)
        .filter("tons > 0")
        .select(
            "category",
            "reportingYear",
            rank.cast("bigint").alias("place"),
            "countryName",
            "tons",
            (F.col("tons") / F.sum("tons").over(market_window)).alias("tonsShare"),
        )
        .filter(F.col("place") <= top_n)
    )


def country_year_growth(fact: DataFrame) -> DataFrame:
    """Compute tonnage growth over the previous calendar year per destination and category."""
    year_window = Window.partitionBy("countryName", "category").orderBy("reportingYear")
    prev_tons = F.col("previousTons")
    return (
        _aggregate_tons_by_country_category(fact)
        .withColumn(
            "previousTons", F.max("tons").over(year_window.rangeBetween(-1, -1))
        )
        .withColumn("growthFactor", F.when(prev_tons > 0, F.col("tons") / prev_tons))
    )


def dashboard_extracts(
    category_week: DataFrame, category_year: DataFrame, country_year: DataFrame
) -> DataFrame:
    """Combine the three marts into a dashboard table with one row per ``panel``, label and period.

    Only rows in metric tons are included, so cartons are excluded. Converted and reported tons,
    which the marts store in separate rows, are summed. ``shippedShare`` is the share of the panel's
    total for the period.
    """

    def build_panel(
        name: str, mart: DataFrame, label_col: str, period: Column, shipped_col: str
    ) -> DataFrame:
        return mart.filter(F.lower(F.trim("unitName")) == METRIC_TONS).select(
            F.lit(name).alias("panel"),
            F.col(label_col).alias("label"),
            period.alias("periodName"),
            "grossNewSales",
            F.col(shipped_col).alias("shipped"),
        )

    week = F.col("weekendingDate").cast("date").cast("string")
    year = F.col("reportingYear").cast("string")
    panels = union_all(
        build_panel("category_week", category_week, "category", week, "weeklyExports"),
        build_panel("category_year", category_year, "category", year, "yearlyExports"),
        build_panel("country_year", country_year, "countryName", year, "yearlyExports"),
    )
    period_total = F.sum("shippedTons").over(Window.partitionBy("panel", "periodName"))
    return (
        filter_not_null(panels, "periodName")
        .groupBy("panel", "label", "periodName")
        .agg(
            F.sum("grossNewSales").alias("soldTons"),
            F.sum("shipped").alias("shippedTons"),
        )
        .withColumn(
            "shippedShare",
            F.when(period_total > 0, F.col("shippedTons") / period_total),
        )
    )
