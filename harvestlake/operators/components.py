"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with the longest path, and the number of edges never increases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area


def connected_components(
    edges: DataFrame, partition_cols: Sequence[str] = (), within: str | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` holds undirected edges between ``node`` and ``neighbour``. Each combination of the
    non-null ``partition_cols`` is a separate graph. Only the result is retained on shared storage,
    in the staging area ``within`` if one is given.
    """
    distinct_edges = (
        edges.filter("node != neighbour")
        .select(*partition_cols, "node", "neighbour")
        .distinct()
    )
    with staging_area(edges.sparkSession) as staging_dir:
        current_edges = materialize(distinct_edges, staging_dir)
        while True:
            current_edges = materialize(
                _small_star(_large_star(current_edges, partition_cols), partition_cols),
                staging_dir,
            )
            if _is_star_forest(current_edges, partition_cols):
                return materialize(
                    current_edges.withColumnRenamed("neighbour", "root"), within
                )


def _build_edges(
    df: DataFrame, partition_cols: Sequence[str], *col_pairs: tuple[str, str]
) -> DataFrame:
    edge_structs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in col_pairs
    )
    return df.select(*partition_cols, F.inline(F.array(*edge_structs)))


def _symmetrize_edges(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    return _build_edges(
        edges, partition_cols, ("node", "neighbour"), ("neighbour", "node")
    )


def _with_min_neighbour(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    keys = [*partition_cols, "node"]
    min_neighbours = edges.groupBy(*keys).agg(
        F.least("node", F.min("neighbour")).alias("lowest")
    )
    return edges.join(min_neighbours, keys)


def _large_star(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(
        _symmetrize_edges(edges, partition_cols), partition_cols
    ).filter("neighbour > node")
    return _build_edges(larger_neighbours, partition_cols, ("neighbour", "lowest"))


def _small_star(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = _build_edges(
        _with_min_neighbour(edges, partition_cols),
        partition_cols,
        ("node", "lowest"),
        ("neighbour", "lowest"),
    )
    return new_edges.filter("node != neighbour").distinct()


def _is_star_forest(edges: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges, partition_cols)
        .groupBy(*partition_cols, "node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter("lowest < node AND degree > 1").isEmpty()
