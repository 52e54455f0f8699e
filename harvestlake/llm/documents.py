"""Helpers for reading document tables, accessing their text and applying keep/drop decisions.

A document table has at least ``doc_id`` and ``text`` columns. Operators never assume that ids are
non-null or unique, and only read the columns they explicitly reference.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlake.folders import estimate_size_bytes, materialize
from harvestlake.session import configure

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ONE_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a few files too small to split."""
    docs = configure(spark).read.parquet(f"{data_dir}/documents.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(docs) < _ONE_ROW_GROUP_BYTES
        and len(docs.inputFiles()) < num_cores
    ):
        return docs.repartition(num_cores, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, where ``quality`` is 1 for a good document and 0 for a bad one."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Returns false for a null id.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with the same ``doc_id`` in :func:`filter_by_decisions`."""
    return F.xxhash64("text").alias("text_hash")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``decisions`` marks as ``kept``, preserving all columns.

    ``decisions`` has one row per row of ``docs``, keyed by ``doc_id`` and :func:`text_hash`. If rows
    share a key and are not all kept, at most one is retained: the first when sorted by JSON form.
    Only keys with dropped rows are joined, so texts are not shuffled as long as that set is small.
    """
    decisions_by_key = decisions.groupBy("doc_id", "text_hash").agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    affected_keys = materialize(decisions_by_key.filter("NOT all_stay"))
    join_keys = docs["doc_id"], F.xxhash64(docs["text"])
    join_condition = join_keys[0].eqNullSafe(affected_keys["doc_id"]) & (
        join_keys[1] == affected_keys["text_hash"]
    )
    unaffected_docs = docs.join(affected_keys, join_condition, "anti")
    duplicate_keys = affected_keys.filter("one_stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    row_number_col = f"place_{uuid.uuid4().hex}"
    window = Window.partitionBy(*join_keys).orderBy(F.to_json(F.struct("*")))
    ranked_duplicates = docs.join(duplicate_keys, join_condition, "semi").withColumn(
        row_number_col, F.row_number().over(window)
    )
    return unaffected_docs.union(
        ranked_duplicates.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )
