"""Count item co-occurrences in baskets using matrix multiplication instead of a self-join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.session import configure


def cooccurrence(baskets: DataFrame, items_per_tile: int = 512) -> DataFrame:
    """Count the ``shared`` baskets for each ``item`` and ``other`` pair, omitting zero counts.

    The ``basket`` column must hold arrays of distinct integers. An item paired with itself gives
    its own basket count. Each batch is encoded as a binary incidence matrix and multiplied by its
    transpose, so only per-batch totals are shuffled. The matrix is tiled to bound memory usage.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_tile_products(batch["basket"], items_per_tile)

    configure(baskets.sparkSession)
    partial_counts = baskets.select("basket").mapInArrow(
        count_pairs, "item long, other long, shared long"
    )
    return partial_counts.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def _compute_tile_products(
    baskets: pa.ListArray, tile_width: int
) -> Iterator[pa.RecordBatch]:
    items, col_indices = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    row_indices = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())

    tiles = {}
    for start in range(0, len(items), tile_width):
        tile_mask = (col_indices >= start) & (col_indices < start + tile_width)
        tiles[start] = row_indices[tile_mask], col_indices[tile_mask] - start

    def build_incidence_matrix(start: int, selected_rows: np.ndarray) -> np.ndarray:
        tile_rows, tile_columns = tiles[start]
        row_mask = np.isin(tile_rows, selected_rows)
        matrix = np.zeros((len(selected_rows), min(tile_width, len(items) - start)))
        matrix[
            np.searchsorted(selected_rows, tile_rows[row_mask]), tile_columns[row_mask]
        ] = 1
        return matrix

    for left, right in product(tiles, repeat=2):
        # Only baskets with items in both tiles contribute; these are rare at high item cardinality.
        common_rows = np.intersect1d(tiles[left][0], tiles[right][0])
        if len(common_rows):
            counts = (
                build_incidence_matrix(left, common_rows).T
                @ build_incidence_matrix(right, common_rows)
            ).astype(np.int64)
            i, j = np.nonzero(counts)
            yield pa.record_batch(
                {
                    "item": items[left + i],
                    "other": items[right + j],
                    "shared": counts[i, j],
                }
            )
