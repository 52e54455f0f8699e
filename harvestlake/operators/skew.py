"""Partitioning helpers that maintain parallelism when file or group sizes are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize
from harvestlake.operators.rows import join_null_safe, union_all

MAX_GROUP_ROWS = 100_000
ROWS_PER_TASK = 500_000


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
    staging: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular rows and hot-key rows, whose group size exceeds ``max_rows``.

    Regular groups fit in one task and can use a single-shuffle plan, so only hot keys incur the
    cost of a plan that splits groups. Hot-key rows include their group size in ``groupRows``.
    Counting reads only the key columns.
    """
    group_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("groupRows"))
    hot_keys_df = materialize(
        group_sizes_df.filter(F.col("groupRows") > max_rows), staging
    )
    return join_null_safe(df, hot_keys_df, keys, "anti"), join_null_safe(
        df, hot_keys_df, keys, "inner"
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to use all cores, at up to about ``ROWS_PER_TASK`` rows each."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    max_rows: int = MAX_GROUP_ROWS,
    staging: str | None = None,
) -> DataFrame:
    """Apply ``transform``, whose aggregations and windows must stay within groups of ``keys``.

    Regular groups are shuffled once, without pre-aggregation, into partitions whose size does not
    grow with the input. Only groups larger than ``max_rows`` use map-side aggregation, because on
    mostly distinct rows it just consumes memory and widens the rows.
    """
    regular_df, hot_df = split_hot_keys(df, keys, max_rows, staging)
    return union_all(
        transform(regular_df.repartition(estimate_num_partitions(df), *keys)),
        transform(hot_df.drop("groupRows")),
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Hash-partition by the first column across all cores, for expensive work on small inputs."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )


def spread(scan_df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_across_cores` to a file scan if it has fewer splits than cores.

    JSON compresses so well that a single split can take minutes to parse. Streaming DataFrames are
    always repartitioned because their micro-batches are not known in advance.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(scan_df)
        if scan_df.isStreaming or scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )
