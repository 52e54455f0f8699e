"""Fuzzy join that finds all string pairs within edit distance two, without a cross join.

Each candidate is split into blocks. Two edits affect at most two blocks and leave the others
unchanged, shifted by at most one character per edit. Each candidate is therefore indexed under one
blocking key per pair of omitted blocks, and each text probes those keys at every possible shift.

Strings that differ only within two blocks, such as names with a lot number, create hot keys. For
those keys, the two blocks are split recursively until the bucket is small or only two characters
are omitted. Any remaining hot keys are salted; their candidates are all within two edits of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.operators.rows import union_all
from harvestlake.operators.skew import repartition_across_cores

MAX_EDIT_DISTANCE = 2
MAX_BUCKET_SIZE = 64

_NUM_BLOCKS = 12


def find_fuzzy_matches(
    texts: DataFrame, candidates: DataFrame, max_crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all ``text`` and ``candidate`` pairs within two edits, with their ``distance``."""
    distance = F.levenshtein("text", "candidate", MAX_EDIT_DISTANCE)
    with staging_area(texts.sparkSession) as staging_dir:
        candidate_pairs = pairs_to_compare(texts, candidates, staging_dir, max_crowd)
        return materialize(
            candidate_pairs.withColumn("distance", distance)
            .filter("distance >= 0")
            .distinct()
        )


def pairs_to_compare(
    texts: DataFrame,
    candidates: DataFrame,
    staging_dir: str,
    max_crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Pair ``text`` with ``candidate`` once per key match. The result reads from ``staging_dir``."""
    probes = _whole(texts, "text")
    index = _whole(candidates, "candidate")
    pair_dfs = []
    while True:
        probes = _extend_blocking_keys(probes, "text", [-1, 0, 1])
        index = materialize(_extend_blocking_keys(index, "candidate", [0]), staging_dir)
        bucket_stats = index.groupBy("key").agg(
            F.ceil(F.count("*") / max_crowd).alias("salts"),
            F.bool_or(F.length("rest") > MAX_EDIT_DISTANCE).alias("divisible"),
        )
        hot_keys = materialize(bucket_stats.filter("salts > 1"), staging_dir)
        pair_dfs.append(_salted_join(probes, index, hot_keys))
        splittable_keys = hot_keys.filter("divisible")
        if splittable_keys.isEmpty():
            return union_all(*pair_dfs)
        probes = materialize(
            probes.join(splittable_keys, "key", "semi").distinct(), staging_dir
        )
        index = index.join(splittable_keys, "key", "semi")


def _whole(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(
        text_col, F.lit(0).alias("key"), F.col(text_col).alias("rest")
    ).distinct()


def _extend_blocking_keys(df: DataFrame, text_col: str, shifts: list[int]) -> DataFrame:
    """Hash all but two blocks of ``rest`` into ``key``; the omitted blocks become the new ``rest``."""
    text = F.col("rest")
    first_block = F.col("firstBlock")
    second_block = F.col("secondBlock")
    inner_shift = F.col("firstShift")
    outer_shift = inner_shift + F.col("secondShift")
    length = F.length(text) - outer_shift
    num_blocks = F.least(F.greatest(length, F.lit(1)), F.lit(_NUM_BLOCKS))

    def slice_blocks(start, start_shift, stop, stop_shift):
        offset = F.floor(length * start / num_blocks) + start_shift
        return F.substr(
            text, offset + 1, F.floor(length * stop / num_blocks) + stop_shift - offset
        )

    key_segments = (
        slice_blocks(0, 0, first_block, 0),
        slice_blocks(first_block + 1, inner_shift, second_block, inner_shift),
        slice_blocks(second_block + 1, outer_shift, num_blocks, outer_shift),
    )
    omitted_blocks = F.concat(
        slice_blocks(first_block, 0, first_block + 1, inner_shift),
        slice_blocks(second_block, inner_shift, second_block + 1, outer_shift),
    )
    remainder = F.when(first_block < second_block, omitted_blocks).otherwise(
        slice_blocks(first_block, 0, first_block + 1, outer_shift)
    )
    return (
        repartition_across_cores(df.select(text_col, "key", "rest"))
        .withColumn("firstShift", F.explode(F.lit(shifts)))
        .withColumn("secondShift", F.explode(F.lit(shifts)))
        .withColumn("firstBlock", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("secondBlock", F.explode(F.sequence(first_block, num_blocks - 1)))
        .select(
            text_col,
            F.xxhash64("key", length, first_block, second_block, *key_segments),
            remainder,
        )
        .toDF(text_col, "key", "rest")
    )


def _salted_join(probes: DataFrame, index: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Join on keys that will not be split further, salting hot keys by candidate hash."""

    def filter_final_keys(df: DataFrame) -> DataFrame:
        flagged_df = df.join(hot_keys, "key", "left").fillna(
            {"salts": 1, "divisible": False}
        )
        return flagged_df.filter("NOT divisible")

    probe_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    candidate_salt = F.pmod(F.xxhash64("candidate"), F.col("salts"))
    # Force a sort-merge join: Spark greatly underestimates both sides and might broadcast one.
    salted_index = (
        filter_final_keys(index).withColumn("salt", candidate_salt).hint("merge")
    )
    candidate_pairs = (
        filter_final_keys(probes)
        .withColumn("salt", probe_salts)
        .join(salted_index, ["key", "salt"])
    )
    return candidate_pairs.select("text", "candidate")
