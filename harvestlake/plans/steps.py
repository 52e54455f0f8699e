"""Individual model and ingestion steps exposed as queries, for tracing how a value is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.functions.request_paths import series_path, slice_path
from harvestlake.functions.times import reporting_year
from harvestlake.functions.units import METRIC_TONS, is_pound_unit
from harvestlake.operators import labels, records, releases, rollups
from harvestlake.operators.rows import filter_not_null
from harvestlake.plans import category_seed, models
from harvestlake.plans.models import (
    build_fact_from_tables,
    build_yearly_fact_from_tables,
)
from harvestlake.schemas import LANE, SERIES
from harvestlake.sources.tables import Tables


def join_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich export records with the commodity name and default unit."""
    tables = Tables(spark, data_dir)
    return labels.with_commodity(tables["exports"], tables["commodities"])


def join_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich export records with the country name and the region ID from the country lookup."""
    tables = Tables(spark, data_dir)
    return labels.with_country(tables["exports"], tables["countries"])


def join_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich export records with country and region names."""
    return labels.with_region(
        join_country(spark, data_dir), Tables(spark, data_dir)["regions"]
    )


def join_unit_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich export records with the unit name, using the commodity's unit if they have none."""
    return labels.with_unit(
        join_commodity(spark, data_dir), Tables(spark, data_dir)["units"]
    )


def join_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export records for categorised commodities, with their category and total flag."""
    tables = Tables(spark, data_dir)
    return labels.with_category(tables["exports"], tables["categories"])


def join_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join commodities to the category sheet by name, keeping the sheet's category names."""
    tables = Tables(spark, data_dir)
    return category_seed.match_names(tables["commodities"], tables["category_sheet"])


def recode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sheet's category names to those used in the published tables."""
    return category_seed.recode_categories(Tables(spark, data_dir)["category_sheet"])


def join_release_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's catalog release time and last loaded release time."""
    tables = Tables(spark, data_dir)
    return releases.align_releases(tables["release_catalog"], tables["release_state"])


def distinct_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct slices in the release catalog."""
    return releases.get_distinct_slices(Tables(spark, data_dir)["release_catalog"])


def build_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the slice-level and series-level request paths for every stored series."""
    series = (
        filter_not_null(Tables(spark, data_dir)["exports"], *SERIES)
        .select(*SERIES)
        .distinct()
    )
    return series.withColumns({"slicePath": slice_path(), "seriesPath": series_path()})


def explode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all valid responses, including older ones, into typed rows with ``responseId``."""
    valid_responses = records.parse_valid_responses(
        Tables(spark, data_dir).for_parsing("export_responses")
    )
    return records.explode_export_records(valid_responses, "responseId")


def filter_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude category totals, leaving the fact rows used by the weekly mart."""
    return labels.exclude_category_totals(
        build_fact_from_tables(Tables(spark, data_dir))
    )


def filter_weight_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows used by the yearly marts: weight units only, without category totals."""
    return rollups.filter_to_weight_units(filter_category_totals(spark, data_dir))


def sum_category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly category mart before unit conversion."""
    return models.aggregate_by_category_week(
        build_fact_from_tables(Tables(spark, data_dir))
    )


def sum_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly category mart before unit conversion."""
    return models.aggregate_by_year(
        build_yearly_fact_from_tables(Tables(spark, data_dir)), "category"
    )


def sum_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly country mart before unit conversion."""
    return models.aggregate_by_year(
        build_yearly_fact_from_tables(Tables(spark, data_dir)), "countryName"
    )


def pounds_to_metric_tons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's year and mart measures, converted to metric tons if ``poundUnit``."""
    fact = build_fact_from_tables(Tables(spark, data_dir)).select(
        *LANE,
        "weekendingDate",
        reporting_year("weekendingDate"),
        is_pound_unit(F.col("unitName")).alias("poundUnit"),
        "unitName",
        *rollups.MART_MEASURES,
    )
    return rollups.convert_pounds_to_metric_tons(fact, METRIC_TONS)
