"""Build the category mapping from a manually edited sheet and load its CSV seed for the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.operators.rows import join_null_safe, union_all
from harvestlake.plans.warehouse import CATEGORIES_VIEW_NAME, register_temp_view
from harvestlake.schemas import CATEGORIES
from harvestlake.storage.files import read_csv

# Maps category names in the sheet to the names used in the published tables.
CATEGORY_RECODES = {"Oil": "Grain/Seed Oil"}


def recode_categories(
    sheet: DataFrame, recodes: Mapping[str, str] = CATEGORY_RECODES
) -> DataFrame:
    """Replace the sheet's ``Category`` values by exact match, including case and whitespace."""
    return sheet.replace(dict(recodes), subset=["Category"])


def match_names(commodities: DataFrame, sheet: DataFrame) -> DataFrame:
    """Join commodities to sheet rows on exact name, keeping unmatched rows from both sides.

    This is a null-safe full outer join, written as a left join plus an anti join because Spark
    can split a skewed key in those but not in a full outer join.
    """
    codes_df = commodities.select("commodityCode", "commodityName")
    categories_df = sheet.select(
        F.col("Name").alias("commodityName"),
        F.col("Category").alias("category"),
        "categoryTotalMarker",
    )
    unmatched_df = join_null_safe(
        categories_df, codes_df, ["commodityName"], "anti"
    ).drop("commodityName")
    return union_all(
        join_null_safe(codes_df, categories_df, ["commodityName"], "left"), unmatched_df
    )


def build_category_seed(commodities: DataFrame, sheet: DataFrame) -> DataFrame:
    """Build an updated category mapping, keeping unmatched rows for manual completion."""
    return match_names(commodities, recode_categories(sheet))


def load_category_seed(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated CSV as the categories temp view, treating empty fields as null."""
    seed_df = read_csv(spark, path, CATEGORIES).replace("", None)
    return register_temp_view(seed_df, CATEGORIES_VIEW_NAME)
