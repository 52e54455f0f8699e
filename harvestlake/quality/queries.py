"""Data quality audits exposed as queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators.labels import with_labels
from harvestlake.plans.category_seed import build_category_seed
from harvestlake.quality import category_sheet, coverage, figures, keys, payloads
from harvestlake.schemas import LANE
from harvestlake.sources.tables import Tables
from harvestlake.storage.lake import Lake


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows with a null commodity code, and warn if there are any."""
    tables = Tables(spark, data_dir)
    key_counts = tables["exports"].groupBy(*LANE, "unitId").count()
    return keys.check_not_null(
        with_labels(key_counts, tables.lookups()), "commodityCode", "count"
    )


def duplicate_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (commodity, country, week) keys and classify the cause of each."""
    return keys.duplicate_record_keys(Tables(spark, data_dir)["exports"])


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that would cause the models to mislabel, drop or duplicate rows."""
    tables = Tables(spark, data_dir)
    return keys.audit_lookup_keys(
        tables["exports"], tables.lookups(), tables["categories"]
    )


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the responses that fail validation and return one finding per violation."""
    responses = Tables(spark, data_dir).for_parsing("export_responses")
    return payloads.quarantine_responses(Lake.scratch(spark), responses)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that the source returned in each poll."""
    return payloads.detect_schema_drift(
        Tables(spark, data_dir).for_parsing("export_responses")
    )


def payload_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each response's release date with the release catalog."""
    tables = Tables(spark, data_dir)
    return payloads.audit_release_dates(
        tables.for_parsing("export_responses"), tables["release_catalog"]
    )


def accumulated_exports_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check accumulated exports against the running sum of weekly exports for each series."""
    return figures.accumulated_exports_audit(Tables(spark, data_dir)["exports"])


def sales_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks whose commitment or outstanding sales do not reconcile with the other measures."""
    return figures.sales_balance_audit(Tables(spark, data_dir)["exports"])


def category_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's reported weekly total with the sum of its member commodities."""
    tables = Tables(spark, data_dir)
    return figures.reconcile_category_totals(tables["exports"], tables["categories"])


def mart_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows that reach the yearly marts and the rows excluded by each rule."""
    tables = Tables(spark, data_dir)
    return coverage.reconcile_mart_row_counts(
        tables["exports"], tables.lookups(), tables["categories"]
    )


def slice_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each slice as up to date, stale, empty, untracked or missing from the catalog."""
    tables = Tables(spark, data_dir)
    return coverage.audit_slice_coverage(
        tables["exports"], tables["release_catalog"], tables["release_state"]
    )


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the weekly reports of each series."""
    return coverage.missing_weeks(Tables(spark, data_dir)["exports"])


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest sheet entry for each commodity name without an exact match."""
    tables = Tables(spark, data_dir)
    return category_sheet.suggest_name_matches(
        tables["commodities"], tables["category_sheet"]
    )


def recategorization_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commodities whose category would change if the sheet were applied."""
    tables = Tables(spark, data_dir)
    sheet = tables["category_sheet"].drop("Total").distinct()
    proposed = build_category_seed(tables["commodities"], sheet)
    return category_sheet.assess_recategorization_impact(
        tables["categories"], proposed, tables["exports"]
    )
