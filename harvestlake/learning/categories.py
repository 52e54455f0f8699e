"""Suggest a category for each commodity based on its name and unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize
from harvestlake.operators.rows import filter_not_null, get_top_n_per_group

# A feature shared by all commodities, which makes the most frequent category the fallback.
_ANY_COMMODITY = "*"
# Votes are fixed-point integers at this scale, so ties do not depend on summation order.
_VOTE_SCALE = 1_000_000


def suggest_categories(commodities: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each commodity's curated ``category``, ``suggested`` category and ``confidence``.

    A commodity's features are its name tokens and its units. Each feature votes for the category it
    most often co-occurs with, weighted by how specific it is to that category. Counts are
    leave-one-out, excluding the commodity being scored, so a suggestion that disagrees with the
    curated category is independent evidence against it.
    """
    labels = (
        filter_not_null(categories, "commodityCode", "category")
        .groupBy("commodityCode")
        .agg(
            F.when(F.min("category") == F.max("category"), F.min("category")).alias(
                "category"
            )
        )
    )
    features_df = materialize(
        _extract_features(commodities).join(labels, "commodityCode", "left")
    )
    votes = (
        features_df.join(
            materialize(_aggregate_feature_stats(features_df)), "clue", "left"
        )
        .withColumn("choice", _leave_one_out_top_category())
        .groupBy("commodityCode", "category", F.col("choice.label").alias("suggested"))
        .agg(F.sum(_vote_weight()).alias("votes"))
    )
    top_candidate = F.min(
        F.when(F.isnotnull("votes"), F.struct(-F.col("votes"), "suggested"))
    )
    return votes.groupBy("commodityCode", "category").agg(
        top_candidate["suggested"].alias("suggested"),
        (F.max("votes") / (F.sum("votes") + _VOTE_SCALE // 10)).alias("confidence"),
    )


def _extract_features(commodities: DataFrame) -> DataFrame:
    normalized_name = F.lower(F.upper(F.coalesce("commodityName", F.lit(""))))
    tokens = F.regexp_extract_all(normalized_name, F.lit(r"[\p{L}\p{N}]+"), 0)
    extra_features = F.array(F.concat(F.lit("unit "), "unitId"), F.lit(_ANY_COMMODITY))
    features_df = commodities.select(
        "commodityCode", F.explode(F.concat(tokens, extra_features)).alias("clue")
    )
    return filter_not_null(features_df, "commodityCode", "clue").distinct()


def _aggregate_feature_stats(features_df: DataFrame) -> DataFrame:
    """Return each feature's count of labeled commodities and its two most frequent categories.

    Two are enough because leaving out one commodity cannot move a third category to the top.
    """
    counts = (
        filter_not_null(features_df, "category").groupBy("clue", "category").count()
    )
    top_categories = (
        get_top_n_per_group(counts, ["clue"], [F.desc("count"), "category"], 2)
        .groupBy("clue")
        .agg(F.collect_list(F.struct("count", "category")).alias("leaders"))
    )
    return top_categories.join(
        counts.groupBy("clue").agg(F.sum("count").alias("uses")), "clue"
    )


def _leave_one_out_top_category() -> Column:
    def exclude_own_label(candidate: Column) -> Column:
        own_count = candidate["category"].eqNullSafe(F.col("category")).cast("int")
        return F.struct(
            (own_count - candidate["count"]).alias("rank"),
            candidate["category"].alias("label"),
        )

    return F.array_min(
        F.filter(F.transform("leaders", exclude_own_label), lambda c: c["rank"] < 0)
    )


def _vote_weight() -> Column:
    leave_one_out_count = F.col("uses") - F.isnotnull("category").cast("int")
    return F.ceil(
        F.pow(F.col("choice.rank") / (leave_one_out_count + 1), 2) * _VOTE_SCALE
    )
