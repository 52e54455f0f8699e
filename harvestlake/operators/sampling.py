"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.operators.rows import join_null_safe, union_all
from harvestlake.operators.skew import MAX_GROUP_ROWS, split_hot_keys


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    seed: int,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up, and add a ``sampleWeight`` column.

    Uses systematic sampling: each stratum is sorted by a seeded row hash, and rows are selected at
    regular intervals from a random start. Every row in a stratum is equally likely to be selected,
    and the sample is independent of input order and task retries. Strata larger than ``max_rows``
    are sorted in buckets of about that size, with duplicates collapsed into one row and a count.
    This changes the query plan but not the sample.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {fraction}")
    order_by = [F.xxhash64(F.lit(seed), *df.columns), *df.columns]
    stratum_size = F.col("groupRows")
    end_position = F.col("end")
    sample_size = F.ceil(stratum_size * F.lit(Decimal(str(fraction)))).cast("bigint")
    random_start = F.pmod(F.xxhash64(F.lit(seed), *strata), stratum_size)

    def count_samples_up_to(position: Column) -> Column:
        return F.call_function(
            "div",
            position.cast("decimal(19,0)") * sample_size + random_start,
            stratum_size,
        )

    def select_sample(ranked_df: DataFrame) -> DataFrame:
        sample_count = count_samples_up_to(end_position) - count_samples_up_to(
            end_position - F.col("copies")
        )
        weight = (stratum_size / sample_size).alias("sampleWeight")
        return ranked_df.select(
            *df.columns, weight, sample_count.alias("times")
        ).filter("times > 0")

    regular_df, hot_df = split_hot_keys(df, strata, max_rows)
    return union_all(
        select_sample(_rank_within_strata(regular_df, strata, order_by)).drop("times"),
        _replicate_rows(
            select_sample(
                _rank_within_large_strata(hot_df, strata, order_by, max_rows)
            ),
            max_rows,
        ),
    )


def _rank_within_strata(
    df: DataFrame, strata: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*strata).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "copies": F.lit(1),
            "end": F.row_number().over(ordered_window),
            "groupRows": F.count("*").over(unbounded_window),
        }
    )


def _rank_within_large_strata(
    df: DataFrame,
    strata: Sequence[str],
    order_by: Sequence[Column | str],
    max_rows: int,
) -> DataFrame:
    bucket_keys = [*strata, "part"]
    # Bucket by hash range to preserve the stratum's sort order across buckets.
    num_buckets = F.ceil(F.col("groupRows") / max_rows)
    bucketed_df = df.withColumn(
        "part", F.floor((order_by[0] / 2.0**64 + 0.5) * num_buckets)
    )
    preceding_row_count = F.sum("count").over(
        Window.partitionBy(*strata).orderBy("part")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_row_count.alias("offset"))
    )
    distinct_df = bucketed_df.groupBy(*bucketed_df.columns).agg(
        F.count("*").alias("copies")
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(*bucket_keys).orderBy(*order_by)
    )
    joined_df = join_null_safe(distinct_df, offsets_df, bucket_keys, "left")
    return joined_df.withColumn("end", F.col("offset") + running_count)


def _replicate_rows(df: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each row by its ``times`` value, distributing chunks of copies across partitions."""
    num_copies = F.col("times")
    chunk_start = F.col("first")
    chunks_df = df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(chunk_size)))
    )
    copy_indices = F.sequence(
        chunk_start, F.least(num_copies, chunk_start + chunk_size - 1)
    )
    repartitioned_df = chunks_df.repartition(*chunks_df.columns)
    return repartitioned_df.withColumn("copy", F.explode(copy_indices)).drop(
        "times", "first", "copy"
    )
