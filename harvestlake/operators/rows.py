"""Common DataFrame transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import prepare_small_join_side


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows pushdown."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def get_new_distinct_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows not in ``existing_df``, using null-safe comparison.

    Uses a single aggregation, which deduplicates before the shuffle. ``subtract`` would join first.
    """
    flagged_df = union_all(
        df, existing_df.select(*df.columns, F.lit(True).alias("seen"))
    )
    distinct_df = flagged_df.groupBy(*df.columns).agg(F.count("seen").alias("seen"))
    return distinct_df.filter("seen = 0").drop("seen")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in every input partition before the shuffle, so a hot key shuffles
    at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = df.withColumn("place", row_number).filter(F.col("place") <= n)
    return ranked_df.withColumn("place", F.col("place").cast("bigint"))


def get_latest_response_ids(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest ``responseId`` per group without reading or shuffling response bodies."""
    return responses.groupBy(*keys).agg(F.max("responseId").alias("responseId"))


def get_latest_responses(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full row of the latest response in each group."""
    return filter_responses_by_id(responses, get_latest_response_ids(responses, keys))


def filter_responses_by_id(
    responses: DataFrame, ids_df: DataFrame, staging: str | None = None
) -> DataFrame:
    """Keep the responses whose ID is in ``ids_df``. IDs are unique, so the join is not skewed."""
    return responses.join(
        prepare_small_join_side(ids_df.select("responseId"), staging),
        "responseId",
        "semi",
    )


def count_rows(df: DataFrame, sum_col: Column, filter_words: int = 2**20) -> DataFrame:
    """Compute the exact ``rowCount`` and ``distinctRows``, and the sum of ``sum_col`` as ``total``.

    The first pass shuffles only row hashes. Duplicate hashes set a bit in a bitmap filter of at
    most ``filter_words`` 64-bit words. Rows whose bit is unset are unique and are simply counted.
    The rest are compared on all columns, so hash or bit collisions affect only performance.
    """
    row_hash = F.xxhash64(*df.columns)

    def get_word_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), F.lit(filter_words))

    def get_bit_index(hash_col: Column) -> Column:
        return hash_col.bitwiseAND(63).cast("int")

    duplicate_hashes_df = (
        df.groupBy(row_hash.alias("digest")).count().filter("count > 1")
    )
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), get_bit_index(F.col("digest"))
    )
    bitmap_df = duplicate_hashes_df.groupBy(
        get_word_index(F.col("digest")).alias("_word")
    ).agg(F.bit_or(mask).alias("_bits"))
    is_possible_duplicate = F.col("_suspect")
    grouped_df = (
        df.withColumn("_digest", row_hash)
        .join(
            F.broadcast(bitmap_df),
            get_word_index(F.col("_digest")) == F.col("_word"),
            "left",
        )
        .withColumn(
            "_suspect",
            F.bit_get("_bits", get_bit_index(F.col("_digest"))).eqNullSafe(1),
        )
        .groupBy(
            is_possible_duplicate,
            *(F.when(is_possible_duplicate, F.col(name)) for name in df.columns),
        )
        .agg(F.count("*").alias("rows"), F.sum(sum_col).alias("total"))
    )
    return grouped_df.agg(
        F.zeroifnull(F.sum("rows")).alias("rowCount"),
        F.zeroifnull(
            F.sum(F.when(is_possible_duplicate, 1).otherwise(F.col("rows")))
        ).alias("distinctRows"),
        F.sum("total").alias("total"),
    )
