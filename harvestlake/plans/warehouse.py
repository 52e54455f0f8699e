"""Publish the models as clustered tables and register views for SQL users."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake import schemas
from harvestlake.folders import staging_area
from harvestlake.functions.units import METRIC_TONS_PER_POUND
from harvestlake.operators import labels
from harvestlake.operators.labels import Lookups, with_category
from harvestlake.operators.rows import count_rows, union_all
from harvestlake.plans import models
from harvestlake.session import run_concurrently
from harvestlake.storage.lake import Lake
from harvestlake.storage.names import SOURCE_VIEW_NAMES, create_or_update_view
from harvestlake.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

CATEGORIES_VIEW_NAME = "commodity_categories"

_LAYOUTS = {
    "fact_exports": (schemas.FACT_EXPORTS, ["countryName", "category"]),
    "category_week": (schemas.CATEGORY_WEEK, ["category"]),
    "category_year": (schemas.CATEGORY_YEAR, ["category", "reportingYear"]),
    "country_year": (schemas.COUNTRY_YEAR, ["countryName", "reportingYear"]),
}


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a temp view over ``rows`` and return a DataFrame that reads from it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def register_source_views(lake: Lake) -> dict[str, DataFrame]:
    """Register the lake's exports and lookups as temp views, without moving or changing files."""
    lake.name_sources()
    return {name: lake.spark.table(name) for name in SOURCE_VIEW_NAMES.values()}


def publish_persistent_views(lake: Lake, database: str) -> list[str]:
    """Create persistent views in ``database`` for the five sources and staging; return their names.

    Any session sharing the catalog sees current rows through the views, even after later refreshes.
    """
    lake.name_sources(database)
    source_views = {
        table: f"{database}.{name}" for table, name in SOURCE_VIEW_NAMES.items()
    }
    lake.spark.sql(f"""
        CREATE OR REPLACE VIEW {database}.staging_exports AS
        SELECT e.commodityCode, coalesce(c.commodityName, '{labels.NO_COMMODITY}') AS commodityName,
               e.countryCode, coalesce(k.countryDescription, '{labels.NO_COUNTRY}') AS countryName,
               r.regionId, coalesce(r.regionName, '{labels.NO_REGION}') AS regionName,
               {", ".join(schemas.MEASURES)}, e.weekEndingDate AS weekendingDate,
               e.unitId, coalesce(lower(u.unitNames), '{labels.NO_UNIT}') AS unitName
        FROM {source_views["exports"]} e
        LEFT JOIN {source_views["commodities"]} c ON c.commodityCode = e.commodityCode
        LEFT JOIN {source_views["countries"]} k ON k.countryCode = e.countryCode
        LEFT JOIN {source_views["regions"]} r ON r.regionId = k.regionId
        LEFT JOIN {source_views["units"]} u ON u.unitId = coalesce(e.unitId, c.unitId)
        """)
    return [*SOURCE_VIEW_NAMES.values(), "staging_exports"]


def get_model_table(lake: Lake, name: str) -> SnapshotTable:
    """Return the snapshot table for the named fact or mart model."""
    schema, cluster_by = _LAYOUTS[name]
    return lake.snapshot(name, schema, cluster_by=cluster_by)


def publish_model(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a model's table, point its temp view at the new files, and return their rows."""
    return register_temp_view(get_model_table(lake, name).replace(rows), name)


def check_readable(*sources: DataFrame) -> None:
    """Fail fast if any source has an unreadable file.

    Filters on a sentinel code that no source uses. This opens every file, while Parquet statistics
    let Spark skip reading the rows.
    """
    probes = (
        df.filter(df[0] == -(2**63)).select(df[0].alias("code")) for df in sources
    )
    union_all(*probes).write.format("noop").mode("append").save()


def warn_of_missing_codes(staging: DataFrame) -> None:
    """Log how many staging rows have a null commodity code, without dropping them or failing."""
    if null_count := staging.filter(F.isnull("commodityCode")).count():
        log.warning("%d staging rows have no commodityCode", null_count)


def rebuild_models(
    lake: Lake,
    exports: DataFrame,
    lookups: Lookups,
    categories: DataFrame,
    *,
    test_run: bool = False,
    pound_factor: float = METRIC_TONS_PER_POUND,
) -> dict[str, DataFrame]:
    """Rebuild all five models and return the published DataFrames by name.

    Staging remains a view. The joins run once, for the fact table; the marts share one scan of it.
    """
    check_readable(exports, *lookups, categories)
    staging = register_temp_view(
        models.staging_exports(exports, lookups, test_run), "staging_exports"
    )
    if test_run:
        fact_rows = with_category(staging, categories)
    else:
        fact_rows = models.fact_exports(exports, lookups, categories)
    fact, _ = run_concurrently(
        lake.spark,
        partial(publish_model, lake, "fact_exports", fact_rows),
        partial(warn_of_missing_codes, staging),
    )
    with staging_area(lake.spark) as staging_dir:
        preaggregated = models.preaggregate_facts(fact, staging_dir)
        publish_tasks = (
            partial(
                publish_model, lake, name, build_mart(preaggregated[name], pound_factor)
            )
            for name, build_mart in models.MARTS.items()
        )
        marts = dict(zip(models.MARTS, run_concurrently(lake.spark, *publish_tasks)))
    return {"staging_exports": staging, "fact_exports": fact, **marts}


def rebuild_from_lake(
    lake: Lake, categories: DataFrame, **options
) -> dict[str, DataFrame]:
    """Register the source and category mapping views, then run :func:`rebuild_models` on them."""
    if not lake.exports.table.versions():
        raise FileNotFoundError(f"No exports have been loaded into {lake.root}")
    exports, *lookups = register_source_views(lake).values()
    categories = register_temp_view(categories, CATEGORIES_VIEW_NAME)
    return rebuild_models(lake, exports, Lookups(*lookups), categories, **options)


def register_models(lake: Lake, database: str) -> None:
    """Create or update persistent views in ``database`` over the current fact and mart files."""
    for name, (schema, _) in _LAYOUTS.items():
        create_or_update_view(f"{database}.{name}", get_model_table(lake, name), schema)


def compute_control_totals(published_models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's row count and sums across all units, for reconciling builds."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        exports_col = (
            "yearlyExports" if "yearlyExports" in df.columns else "weeklyExports"
        )
        return df.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("rowCount"),
            F.sum(F.col("grossNewSales").cast("double")).alias("grossNewSales"),
            F.sum(F.col("outstandingSales").cast("double")).alias("outstandingSales"),
            F.sum(F.col(exports_col).cast("double")).alias("shipped"),
        )

    return union_all(
        *(compute_totals(name, df) for name, df in published_models.items())
    )


def compute_view_totals(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return each view's row count, distinct row count and, if present, total ``weeklyExports``."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        weekly_exports = (
            F.col("weeklyExports") if "weeklyExports" in df.columns else F.lit(None)
        )
        counts = count_rows(df, weekly_exports.cast("bigint"))
        view_totals = counts.select(F.lit(name).alias("tableName"), "*")
        return view_totals.withColumnRenamed("total", "weeklyExports")

    return union_all(*(compute_totals(name, df) for name, df in views.items()))
