"""Iterative computation over a sparse commodity-by-country matrix.

The matrix is partitioned by commodity once and cached. Each iteration joins one value per country
to it, processes each commodity's cells within their partition, and aggregates by country again, so
only the country values are exchanged between iterations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize

MAX_BROADCAST_COUNTRIES = 500_000
_PASSES_PER_CHECKPOINT = 5
_MIN_CELLS, _MAX_CELLS = 1_000, 5_000_000


def per_commodity(agg_expr: Column) -> Column:
    """Apply an aggregate over a window partitioned by commodity, with one cell per country."""
    return agg_expr.over(Window.partitionBy("commodityCode"))


class LaneMatrix:
    """Sparse matrix keyed by ``commodityCode`` and ``countryCode``, cached inside a ``with`` block.

    Cells are materialized first, so cached partitions are cheap to recompute after executor loss.
    The cells and the iteration checkpoints are written to the staging area ``within``.
    """

    def __init__(
        self,
        cells: DataFrame,
        within: str | None = None,
        broadcast_limit: int = MAX_BROADCAST_COUNTRIES,
    ) -> None:
        materialized_df = materialize(cells, within)
        self._within = within
        distinct_counts = [
            F.count_distinct(name) for name in ("commodityCode", "countryCode")
        ]
        num_cells, self.commodity_count, self.country_count = materialized_df.agg(
            F.count("*"), *distinct_counts
        ).first()
        self._few_countries = self.country_count <= broadcast_limit
        # AQE does not resize cached partitions, so derive the partition count from the cell count.
        parallelism = cells.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(parallelism, num_cells // _MIN_CELLS + 1), num_cells // _MAX_CELLS
        )
        partitioned_df = materialized_df.repartition(num_partitions, "commodityCode")
        self.cells = partitioned_df.sortWithinPartitions("commodityCode")

    def __enter__(self) -> LaneMatrix:
        self.cells.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self.cells.unpersist()

    def hinted(self, country_values: DataFrame) -> DataFrame:
        """Hint a broadcast join, or a sort-merge join if the country count exceeds the limit."""
        return country_values.hint("broadcast" if self._few_countries else "merge")

    def with_values(self, country_values: DataFrame) -> DataFrame:
        """Join the cells to ``country_values`` on ``countryCode``."""
        return self.cells.join(self.hinted(country_values), "countryCode")

    def iterate(
        self,
        country_values: DataFrame,
        step: Callable[[DataFrame], DataFrame],
        num_iterations: int,
    ) -> DataFrame:
        """Repeatedly join the cells to the country values and apply ``step`` to update the values."""
        for iteration in range(1, num_iterations + 1):
            country_values = step(self.with_values(country_values))
            if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == num_iterations:
                country_values = materialize(country_values, self._within)
        return country_values
