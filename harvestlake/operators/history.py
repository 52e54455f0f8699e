"""Build SCD Type 2 validity periods from successive full snapshots.

``versions`` has one row per ``version``, with its ``validFrom`` timestamp. Versions are ordered
within ``partition_cols``, and each belongs to exactly one partition. ``snapshots`` has one row per
``version`` and entry, identified by ``entry_cols``. The result has one row per entry and maximal
run of consecutive versions containing it. Each row holds the run's first ``version`` and
``validFrom``; ``validTo`` is the timestamp of the version following the run, if there is one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_validity_periods(
    snapshots: DataFrame,
    entry_cols: Sequence[str],
    versions: DataFrame,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Build validity periods when each partition's versions can be sorted in a single task."""
    return _merge_runs(
        snapshots.join(
            _with_next_version(versions, partition_cols).drop(*partition_cols),
            "version",
        ),
        entry_cols,
    )


def build_validity_periods_in_blocks(
    snapshots: DataFrame,
    entry_cols: Sequence[str],
    versions: DataFrame,
    partition_cols: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Build periods for large histories within blocks of numeric versions, then merge the blocks."""
    block_keys = [*partition_cols, "block"]
    versions_with_block = versions.withColumn(
        "block", F.expr(f"version DIV {block_size}")
    )
    block_starts = versions_with_block.groupBy(*block_keys).agg(
        F.min("version").alias("version"),
        F.min_by("validFrom", "version").alias("validFrom"),
    )
    lead_cols = ("nextVersion", "validTo")
    next_blocks = _with_next_version(block_starts, partition_cols).select(
        *block_keys, F.struct(*lead_cols).alias("nextBlock")
    )
    version_periods = (
        _with_next_version(versions_with_block, block_keys)
        .join(next_blocks, block_keys)
        .withColumns(
            {name: F.coalesce(name, f"nextBlock.{name}") for name in lead_cols}
        )
        .drop("nextBlock", *partition_cols)
    )
    return _merge_runs(
        _merge_runs(snapshots.join(version_periods, "version"), [*entry_cols, "block"]),
        entry_cols,
    )


def _with_next_version(versions: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("version")
    return versions.withColumns(
        {
            "nextVersion": F.lead("version").over(window),
            "validTo": F.lead("validFrom").over(window),
        }
    )


def _merge_runs(periods: DataFrame, entry_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*entry_cols).orderBy("version")
    starts_run = ~F.lag("nextVersion").over(window).eqNullSafe(F.col("version"))
    return (
        periods.withColumn("startsRun", starts_run)
        .withColumn("run", F.count_if("startsRun").over(window))
        .groupBy(*entry_cols, "run")
        .agg(
            F.min("version").alias("version"),
            F.max_by("nextVersion", "version").alias("nextVersion"),
            F.min_by("validFrom", "version").alias("validFrom"),
            F.max_by("validTo", "version").alias("validTo"),
        )
        .drop("run")
    )
