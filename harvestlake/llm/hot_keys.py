"""DataFrame operations that keep partitions balanced and bounded under key skew."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GROUPS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_groups(
    spark: SparkSession, total_size: int, target_group_size: float
) -> int:
    """Estimate the number of hash groups needed to keep groups small and tasks balanced."""
    return max(
        math.ceil(total_size / target_group_size),
        _GROUPS_PER_PARTITION * get_shuffle_partitions(spark),
    )


def salt(spark: SparkSession, *columns: str) -> Column:
    """Return a deterministic salt that distributes a key's rows across all shuffle partitions."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(spark)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table that is unique on ``join_key``, salting the key by ``spread_by``.

    Lookup rows are replicated only for salts that occur with their key, so rare keys add no cost.
    """
    salted_df = df.withColumn("salt", salt(df.sparkSession, spread_by))
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")


def filter_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, keeping or dropping ties together.

    The cutoff comes from a histogram of the counts, which avoids sorting or collecting the rows.
    """
    histogram_df = counts_df.groupBy("count").agg(F.count("*").alias("rows"))
    remaining = limit
    for count, num_rows in (
        histogram_df.orderBy(F.desc("count")).limit(limit + 1).collect()
    ):
        remaining -= num_rows
        if remaining < 0:
            return counts_df.filter(F.col("count") > count)
    return counts_df
