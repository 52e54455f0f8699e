"""Recommend new destinations for each commodity using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.analytics.destinations import get_destinations_by_commodity
from harvestlake.folders import materialize
from harvestlake.operators.cooccurrence import cooccurrence
from harvestlake.operators.rows import get_top_n_per_group, union_all
from harvestlake.operators.skew import spread

# Added to a buyer's commodity count to shrink affinities for buyers with little history.
_AFFINITY_SHRINKAGE = 5
_POPULARITY_WEIGHT = 0.01
# Scores are summed as fixed-point integers at this scale, so equal scores tie exactly.
_SCORE_SCALE = 10**9


def recommend_destinations(
    exports: DataFrame, last_market_year: int, top_n: int = 10
) -> DataFrame:
    """Return each commodity's ``top_n`` countries that had not bought it by ``last_market_year``.

    A candidate's score sums, over existing buyers, the share of each buyer's commodities that the
    candidate also buys, plus a small popularity term. Among candidates with no affinity, only the
    ``top_n`` most popular that are new to the commodity could be selected, so the rest are pruned.
    """
    baskets = materialize(
        get_destinations_by_commodity(
            exports.filter(F.col("marketYear") <= last_market_year)
        )
    )
    affinities = materialize(_compute_item_affinities(baskets))
    max_basket_size = baskets.agg(F.max(F.size("basket"))).first()[0] or 0
    top_buyers = _get_top_buyers(affinities, max_basket_size + top_n)

    baskets = spread(baskets)
    affinity_candidates = baskets.withColumn("item", F.explode("basket")).join(
        affinities, "item", "left"
    )
    popularity_rank = F.explode(F.sequence(F.lit(0), F.size("basket") + top_n - 1))
    popular_candidates = baskets.withColumn("standing", popularity_rank).join(
        top_buyers, "standing"
    )
    affinity = F.zeroifnull(F.sum("affinity")) / _SCORE_SCALE
    score = affinity + F.log(F.max("breadth")) * _POPULARITY_WEIGHT
    scored_candidates = (
        union_all(affinity_candidates, popular_candidates)
        .groupBy("commodityCode", F.col("other").alias("countryCode"))
        .agg(
            score.alias("score"),
            F.count_if(F.col("item") == F.col("other")).alias("purchases"),
        )
        .filter("purchases = 0")
    )
    recommendations = get_top_n_per_group(
        scored_candidates, ["commodityCode"], [F.desc("score"), "countryCode"], top_n
    )
    return recommendations.select("commodityCode", "place", "countryCode", "score")


def _compute_item_affinities(baskets: DataFrame) -> DataFrame:
    """Compute the affinity from buyer ``item`` to ``other``, and the latter's commodity count."""
    shared_count = F.col("shared")
    commodity_count = F.max(F.when(F.col("item") == F.col("other"), shared_count))
    affinity = shared_count / (
        commodity_count.over(Window.partitionBy("item")) + _AFFINITY_SHRINKAGE
    )
    return cooccurrence(baskets).select(
        "item",
        "other",
        F.ceil(affinity * _SCORE_SCALE).alias("affinity"),
        commodity_count.over(Window.partitionBy("other")).alias("breadth"),
    )


def _get_top_buyers(affinities: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` countries by commodity count, with a zero-based rank in ``standing``."""
    sort_key = F.struct(-F.col("breadth"), "other", "breadth").alias("country")
    top_buyers = (
        affinities.filter("item = other")
        .select(sort_key)
        .orderBy("country")
        .limit(top_n)
    )
    ranked = F.posexplode(F.array_sort(F.collect_list("country"))).alias(
        "standing", "country"
    )
    return top_buyers.select(ranked).select(
        "standing", "country.other", "country.breadth"
    )
