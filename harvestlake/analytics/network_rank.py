"""PageRank on the bipartite graph of commodities and the countries that regularly buy them.

Scores only propagate from countries to commodities and back, so one sweep of the lane matrix
advances the country scores by two iterations. The scores of an ``even`` iteration and the following
``odd`` one are tracked together. The final even scores are the country results; the commodity
results are derived from the final odd scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.operators.lane_matrix import LaneMatrix, per_commodity
from harvestlake.operators.rows import union_all
from harvestlake.operators.shipments import shipments
from harvestlake.schemas import LANE, WEEK


def trade_network_rank(
    exports: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank ``score``, weighting lanes by number of weeks with shipments."""
    if iterations < 2 or iterations % 2:
        raise ValueError(
            f"The number of passes must be even and positive, not {iterations}"
        )
    by_lane = shipments(exports, *LANE, WEEK).groupBy(*LANE)
    weights = by_lane.agg(F.count_distinct(WEEK).alias("weight"))
    with staging_area(exports.sparkSession) as staging_dir, LaneMatrix(
        weights, staging_dir
    ) as matrix:
        pagerank = _PageRank(
            1 / max(matrix.commodity_count + matrix.country_count, 1), damping
        )
        scores = matrix.iterate(
            pagerank.start(matrix.cells), pagerank.sweep, iterations // 2 - 1
        )
        cells = matrix.with_values(scores)
        commodities = cells.groupBy("commodityCode").agg(
            pagerank.damped(_sum_country_contributions("odd"))
        )
        countries = pagerank.sweep(cells).select("countryCode", "even")
        node_scores = union_all(
            _to_node_scores("commodity", commodities),
            _to_node_scores("country", countries),
        )
        return materialize(node_scores)


@dataclass(frozen=True)
class _PageRank:
    first_score: float
    damping: float

    def damped(self, contributions: Column) -> Column:
        return contributions * self.damping + (1 - self.damping) * self.first_score

    def start(self, cells: DataFrame) -> DataFrame:
        """Return the country scores at iterations 0 (``even``) and 1 (``odd``)."""
        initial_score = F.lit(self.first_score)
        return self._hand_to_countries(cells, {"odd": initial_score}).withColumn(
            "even", initial_score
        )

    def sweep(self, cells: DataFrame) -> DataFrame:
        """Advance the ``even`` and ``odd`` country scores by two iterations."""
        contributions = {
            name: per_commodity(_sum_country_contributions(name))
            for name in ("even", "odd")
        }
        return self._hand_to_countries(
            cells, {name: self.damped(col) for name, col in contributions.items()}
        )

    def _hand_to_countries(
        self, cells: DataFrame, scores: dict[str, Column]
    ) -> DataFrame:
        transition_prob = F.col("weight") / per_commodity(F.sum("weight"))
        contributions = cells.withColumns(
            {name: score * transition_prob for name, score in scores.items()}
        )
        return contributions.groupBy("countryCode").agg(
            F.sum("weight").alias("countryWeight"),
            *(self.damped(F.sum(name)).alias(name) for name in scores),
        )


def _sum_country_contributions(score_col: str) -> Column:
    return F.sum(F.col(score_col) * F.col("weight") / F.col("countryWeight"))


def _to_node_scores(node_type: str, scores: DataFrame) -> DataFrame:
    return scores.select(F.lit(node_type), "*").toDF("nodeType", "code", "score")
