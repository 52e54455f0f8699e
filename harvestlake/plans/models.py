"""The five data models: a staging table, a fact table, and three marts.

::

    exports + lookups -> staging_exports + categories -> fact_exports -> category_week
                                                                      -> category_year
                                                                      -> country_year
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize
from harvestlake.functions.times import reporting_year
from harvestlake.functions.units import (
    METRIC_TONS,
    METRIC_TONS_PER_POUND,
    METRIC_TONS_WEEKLY,
)
from harvestlake.operators.labels import (
    Lookups,
    with_labels,
    with_labels_and_category,
    exclude_category_totals,
)
from harvestlake.operators.rollups import (
    preaggregate_by_year,
    filter_to_weight_units,
    build_mart_aggregates,
    convert_pounds_to_metric_tons,
    sum_per_unit,
)
from harvestlake.schemas import FACT_EXPORTS, STAGING_EXPORTS, WEEK
from harvestlake.sources.tables import Tables

TEST_RUN_ROWS = 100


def staging_exports(
    exports: DataFrame, lookups: Lookups, test_run: bool = False
) -> DataFrame:
    """Enrich exports with lookup names. ``test_run`` keeps 100 arbitrary rows for a smoke test."""
    labelled_df = with_labels(exports, lookups).withColumnRenamed(
        WEEK, "weekendingDate"
    )
    staging_df = labelled_df.select(*STAGING_EXPORTS.names)
    return staging_df.limit(TEST_RUN_ROWS) if test_run else staging_df


def fact_exports(
    exports: DataFrame, lookups: Lookups, categories: DataFrame
) -> DataFrame:
    """Build the fact table: staging rows for categorised commodities, including category totals."""
    categorised_df = with_labels_and_category(exports, lookups, categories)
    return categorised_df.withColumnRenamed(WEEK, "weekendingDate").select(
        *FACT_EXPORTS.names
    )


def build_yearly_fact(
    exports: DataFrame, lookups: Lookups, categories: DataFrame
) -> DataFrame:
    """Build a much smaller, pre-aggregated fact table with the same totals per calendar year."""
    return fact_exports(preaggregate_by_year(exports), lookups, categories)


def build_fact_from_tables(tables: Tables) -> DataFrame:
    """Build the fact table from a directory of input tables."""
    return fact_exports(tables["exports"], tables.lookups(), tables["categories"])


def build_yearly_fact_from_tables(tables: Tables) -> DataFrame:
    """Run :func:`build_yearly_fact` on a directory of input tables."""
    return build_yearly_fact(tables["exports"], tables.lookups(), tables["categories"])


def aggregate_by_category_week(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per category, week and unit, without converting pounds."""
    return sum_per_unit(exclude_category_totals(fact), "category", "weekendingDate")


def category_week(
    fact: DataFrame, pound_factor: float = METRIC_TONS_PER_POUND
) -> DataFrame:
    """Aggregate sales and shipments by category and week, for all units."""
    return convert_pounds_to_metric_tons(
        aggregate_by_category_week(fact), METRIC_TONS_WEEKLY, pound_factor
    )


def category_year(
    fact: DataFrame, pound_factor: float = METRIC_TONS_PER_POUND
) -> DataFrame:
    """Aggregate sales and shipments by category and calendar year, for weight units only."""
    return _build_yearly_mart(fact, "category", pound_factor)


def country_year(
    fact: DataFrame, pound_factor: float = METRIC_TONS_PER_POUND
) -> DataFrame:
    """Aggregate sales and shipments by country name and calendar year, for weight units only."""
    return _build_yearly_mart(fact, "countryName", pound_factor)


def aggregate_by_year(fact: DataFrame, key: str) -> DataFrame:
    """Aggregate by ``key``, year and weight unit, without converting pounds.

    ``outstandingSales`` is a weekly balance; the published figure is nevertheless its yearly sum.
    """
    weight_records_df = filter_to_weight_units(exclude_category_totals(fact))
    return sum_per_unit(weight_records_df, key, reporting_year("weekendingDate"))


def _build_yearly_mart(fact: DataFrame, key: str, pound_factor: float) -> DataFrame:
    converted_df = convert_pounds_to_metric_tons(
        aggregate_by_year(fact, key), METRIC_TONS, pound_factor
    )
    return converted_df.withColumnRenamed("weeklyExports", "yearlyExports")


MARTS = {
    "category_week": category_week,
    "category_year": category_year,
    "country_year": country_year,
}


def preaggregate_facts(fact: DataFrame, staging: str) -> dict[str, DataFrame]:
    """Pre-aggregate the fact table for every mart in a single scan, preserving each mart's totals.

    Uses separate grouping sets for category/week and country/year, since grouping by all four would
    barely reduce the row count. Yearly rows get a date within their year. The aggregates are
    materialized in ``staging``.
    """
    week_ending = F.col("weekendingDate")
    shared_keys = ["unitName", "categoryTotalMarker"]
    weekly_keys = ["category", "week"]
    yearly_keys = ["countryName", "year"]
    detail_df = exclude_category_totals(fact).withColumns(
        {"week": week_ending, "year": F.year(week_ending)}
    )
    grouped = detail_df.groupingSets(
        [weekly_keys + shared_keys, yearly_keys + shared_keys],
        *weekly_keys,
        *yearly_keys,
        *shared_keys,
    )
    is_weekly = (F.grouping("week") == 0).alias("isWeekly")
    aggregated_df = grouped.agg(
        is_weekly, F.min(week_ending).alias("weekendingDate"), *build_mart_aggregates()
    )
    materialized_df = materialize(aggregated_df, staging)
    category_df = materialized_df.filter("isWeekly")
    country_df = materialized_df.filter("NOT isWeekly")
    return {
        "category_week": category_df,
        "category_year": category_df,
        "country_year": country_df,
    }


def build_marts_in_one_pass(fact: DataFrame) -> dict[str, DataFrame]:
    """Build all three marts from one materialized aggregate by category, country, week and unit."""
    keys = ("category", "categoryTotalMarker", "countryName", "weekendingDate")
    aggregated_df = materialize(sum_per_unit(exclude_category_totals(fact), *keys))
    return {name: build_mart(aggregated_df) for name, build_mart in MARTS.items()}
