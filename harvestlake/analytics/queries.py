"""Query entry points that run the analytics reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.analytics import (
    destinations,
    market_groups,
    market_years,
    network_rank,
    overlap,
    sketches,
    smoothing,
    time_series,
    tonnage,
    trade_matrix,
)
from harvestlake.operators.sampling import stratified_sample
from harvestlake.plans import models
from harvestlake.plans.models import (
    build_fact_from_tables,
    build_yearly_fact_from_tables,
)
from harvestlake.schemas import SLICE
from harvestlake.sources.tables import Tables


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["exports"]


def region_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly metric tons per country, with regional subtotals and a world total."""
    return tonnage.region_country_rollup(
        build_yearly_fact_from_tables(Tables(spark, data_dir))
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten destinations by tonnage for each category and year."""
    return tonnage.top_destinations(
        build_yearly_fact_from_tables(Tables(spark, data_dir))
    )


def country_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year tonnage growth per destination and category."""
    return tonnage.country_year_growth(
        build_yearly_fact_from_tables(Tables(spark, data_dir))
    )


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three marts into one table of chart data points in metric tons."""
    return tonnage.dashboard_extracts(
        **models.build_marts_in_one_pass(
            build_fact_from_tables(Tables(spark, data_dir))
        )
    )


def market_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow totals and closing balances per commodity and market year."""
    return market_years.market_year_summary(_read_exports(spark, data_dir))


def export_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commodity's shipments to date with the same week of the previous market year."""
    tables = Tables(spark, data_dir)
    return market_years.export_pace(tables["exports"], tables["release_catalog"])


def sales_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' cancelled sales and the week of its largest cancellation."""
    return market_years.sales_cancellations(_read_exports(spark, data_dir))


def destination_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer concentration per commodity and market year."""
    return destinations.destination_concentration(_read_exports(spark, data_dir))


def destination_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lost buyers per commodity and market year."""
    return destinations.destination_turnover(_read_exports(spark, data_dir))


def destination_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each destination, return the five others that buy the most similar set of commodities."""
    return destinations.destination_similarity(_read_exports(spark, data_dir))


def weekly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly shipments per lane with the prior week, 4-week average and 52-week total."""
    return time_series.weekly_moving_average(_read_exports(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonality of each commodity's weekly shipments by calendar month."""
    return time_series.seasonal_profile(_read_exports(spark, data_dir))


def shipment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks whose shipments are outliers for their lane."""
    return time_series.shipment_outliers(_read_exports(spark, data_dir))


def sales_shipment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each commodity's sales with its shipments at lags of up to twelve weeks."""
    return time_series.sales_shipment_lag(_read_exports(spark, data_dir))


def export_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each lane's weekly shipments."""
    return time_series.export_trends(_read_exports(spark, data_dir))


def smooth_weekly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Holt's exponential smoothing to each lane's weekly shipments."""
    return smoothing.smooth_weekly_exports(_read_exports(spark, data_dir))


def approx_trade_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active lanes per month, per year and overall."""
    return sketches.approx_trade_lanes(_read_exports(spark, data_dir))


def approx_shipment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weekly shipment sizes per destination and unit."""
    return sketches.approx_shipment_quantiles(_read_exports(spark, data_dir))


def approx_overlapping_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of commodities that report many of the same shipments."""
    return overlap.find_overlapping_commodities(_read_exports(spark, data_dir))


def stratified_test_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by slice, so test runs cover every commodity."""
    return stratified_sample(_read_exports(spark, data_dir), SLICE, fraction, seed)


def balance_trade_matrix(
    spark: SparkSession, data_dir: str, base_year: int = 2022, target_year: int = 2023
) -> DataFrame:
    """Project base-year tons per lane onto the target year's totals, alongside the actuals."""
    tables = Tables(spark, data_dir)
    return trade_matrix.balance_trade_matrix(
        tables["exports"],
        tables.lookups(),
        tables["categories"],
        base_year,
        target_year,
    )


def trade_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each commodity and country, weighted by trade frequency."""
    return network_rank.trade_network_rank(_read_exports(spark, data_dir))


def commodity_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group commodities that depend on the same major buyers in a market year."""
    return market_groups.commodity_market_groups(_read_exports(spark, data_dir))
