"""Validation checks to run on an edited category sheet before it is applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.fuzzy_join import find_fuzzy_matches
from harvestlake.operators.labels import exclude_category_totals
from harvestlake.operators.rows import filter_not_null, union_all


def suggest_name_matches(commodities: DataFrame, sheet: DataFrame) -> DataFrame:
    """Suggest an unmatched sheet entry for each commodity name missing from the sheet.

    The suggestion is the closest match within an edit distance of two, ignoring case and leading
    or trailing spaces. It is null if there is no such match.
    """
    all_names = union_all(
        commodities.select(
            F.col("commodityName").alias("name"), F.lit(False).alias("inSheet")
        ),
        sheet.select(F.col("Name").alias("name"), F.lit(True).alias("inSheet")),
    )
    unmatched_names = (
        filter_not_null(all_names, "name")
        .groupBy("name")
        .agg(F.min("inSheet").alias("onlyInSheet"), F.max("inSheet").alias("inSheet"))
        .filter(F.col("onlyInSheet") == F.col("inSheet"))
        .withColumn("text", F.lower(F.trim("name")))
    )
    unmatched_commodities = unmatched_names.filter(~F.col("inSheet"))
    candidates = (
        unmatched_names.filter("inSheet")
        .groupBy(F.col("text").alias("candidate"))
        .agg(F.min("name").alias("sheetName"))
    )
    best_matches = (
        find_fuzzy_matches(unmatched_commodities, candidates)
        .join(candidates, "candidate")
        .groupBy("text")
        .agg(F.min(F.struct("distance", "sheetName")).alias("nearest"))
    )
    return unmatched_commodities.join(best_matches, "text", "left").select(
        F.col("name").alias("commodityName"),
        "nearest.sheetName",
        F.col("nearest.distance").cast("bigint").alias("distance"),
    )


def assess_recategorization_impact(
    current: DataFrame, proposed: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return the commodities a proposed mapping would recategorize, with affected record counts."""
    is_new = F.col("isNew")
    mappings = union_all(
        current.withColumn("isNew", F.lit(False)),
        proposed.withColumn("isNew", F.lit(True)),
    )

    def collect_categories(condition: Column, alias: str) -> Column:
        return F.array_sort(F.collect_set(F.when(condition, F.col("category")))).alias(
            alias
        )

    recategorized = (
        filter_not_null(exclude_category_totals(mappings), "commodityCode", "category")
        .groupBy("commodityCode")
        .agg(
            collect_categories(~is_new, "oldCategories"),
            collect_categories(is_new, "newCategories"),
        )
        .filter(F.col("oldCategories") != F.col("newCategories"))
    )
    volumes = exports.groupBy("commodityCode").agg(
        F.count("*").alias("recordCount"), F.sum("weeklyExports").alias("weeklyExports")
    )
    return recategorized.join(volumes, "commodityCode", "left").fillna(
        {"recordCount": 0}
    )
