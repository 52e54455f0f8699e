"""Exact deduplication using Grace hash partitioning.

Records are written to a spill table on shared storage and partitioned by a hash of their content.
A bucket that fits in memory is fully deduplicated with an open-addressing hash table that compares
complete content. An oversized bucket is spilled again and repartitioned with a new hash.

Rehashing cannot split a group of duplicates, so records are pre-aggregated before every spill:
per batch on the first pass, and per salted partition of an oversized bucket on later passes. Only
each group's highest-ranked record so far (its leader) keeps its content and enters the next pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from harvestlake.folders import materialize, staging_area
from harvestlake.llm.batches import map_batches
from harvestlake.llm.documents import (
    WHITESPACE,
    filter_by_decisions,
    text_hash,
    text_or_empty,
)
from harvestlake.llm.hot_keys import estimate_num_groups

BUCKET_BYTES = 16 << 20

_RECORD_OVERHEAD_BYTES = 128
_MIN_RECORDS_PER_BUCKET = 8
_DEDUP_SORT_KEYS = [
    ("n_chars", "descending"),
    ("doc_id", "ascending"),
    ("text_hash", "ascending"),
    ("record", "ascending"),
]
_RESULT_COLUMNS = ("leader", "keep_id", "group_size")


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII spaces, tabs and line breaks from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def find_duplicate_groups(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.
    Rows are duplicates when their texts are identical after ``normalise``. The ``kept`` row has the
    most code points before normalisation, with ties broken by smallest id. ``text_sha256`` is the
    digest of the normalised text and is not used for comparison.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    sort last. Duplicate input rows each produce an output row and count towards the group size, and
    exactly one row per group is kept. Empty input produces empty output; other columns are ignored.
    """
    records = _build_dedup_records(docs, normalise, bucket_bytes)
    with staging_area(docs.sparkSession) as staging:
        spills, merged_df = [], map_batches(
            records, _merge_duplicate_records, records.schema.toNullable()
        )
        while True:
            rehashed_df = merged_df.withColumn(
                "hash", F.xxhash64(F.lit(len(spills)), "content")
            )
            spills.append(materialize(rehashed_df, staging))
            pending_df = spills[-1].filter("pending").drop("text_sha256")
            pending_bytes = pending_df.agg(F.sum("bytes")).first()[0]
            if not pending_bytes:
                return materialize(_outcomes(spills))
            buckets = estimate_num_groups(
                docs.sparkSession, pending_bytes, bucket_bytes / 2
            )
            merged_df = _collapse_buckets(pending_df, buckets, bucket_bytes, staging)


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_whitespace
) -> DataFrame:
    """Return the row that :func:`find_duplicate_groups` keeps for each group, with all columns."""
    return filter_by_decisions(docs, find_duplicate_groups(docs, normalise))


def find_first_occurrences(
    contents: Sequence[bytes], hash_fn: Callable[[bytes], int] = xxh3_64_intdigest
) -> np.ndarray:
    """Return the index of each value's first occurrence, using linear probing (load factor < 0.5)."""
    table_size = 2 * len(contents) + 1
    slots = [-1] * table_size
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hash_fn(content) % table_size
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) % table_size
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _build_dedup_records(
    docs: DataFrame, normalise: Callable[[Column], Column], bucket_bytes: int
) -> DataFrame:
    """Initialise each row as the pending leader of a singleton group.

    A record's size estimate is capped at an eighth of a bucket. Otherwise duplicates of a very
    large record might never land in the same partition.
    """
    records = docs.select(
        F.monotonically_increasing_id().alias("record"),
        "doc_id",
        text_hash(),
        F.length(text_or_empty()).alias("n_chars"),
        normalise(text_or_empty()).cast("binary").alias("content"),
    )
    max_record_bytes = F.lit(max(bucket_bytes // _MIN_RECORDS_PER_BUCKET, 1))
    return records.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "bytes": F.least(
                F.length("content") + _RECORD_OVERHEAD_BYTES, max_record_bytes
            ),
            "leader": F.col("record"),
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "pending": F.lit(True),
        }
    )


def _collapse_buckets(
    records: DataFrame, buckets: int, bucket_bytes: int, staging: str
) -> DataFrame:
    """Deduplicate each bucket, salting oversized buckets and leaving their leaders pending."""
    bucketed_df = records.withColumn("bucket", F.pmod("hash", F.lit(buckets))).drop(
        "hash"
    )
    bucket_sizes_df = bucketed_df.groupBy("bucket").agg(F.sum("bytes").alias("load"))
    oversized_df = materialize(
        bucket_sizes_df.filter(F.col("load") > bucket_bytes), staging
    )
    num_salts = F.coalesce(F.ceil(2 * F.col("load") / bucket_bytes), F.lit(1))
    salted_df = (
        bucketed_df.join(oversized_df, "bucket", "left")
        .withColumn("part", F.pmod(F.xxhash64("bucket", "record"), num_salts))
        .withColumn("pending", F.col("load").isNotNull())
        .drop("load")
    )
    merged_df = salted_df.groupBy("bucket", "part").applyInArrow(
        _merge_duplicate_records, salted_df.schema.toNullable()
    )
    return merged_df.drop("bucket", "part")


def _merge_duplicate_records(records: pa.Table) -> pa.Table:
    """Map each record to its highest-ranked duplicate. Only pending leaders retain their content."""
    sorted_records = records.sort_by(_DEDUP_SORT_KEYS)
    leader_indices = find_first_occurrences(sorted_records["content"].to_pylist())
    group_sizes = np.zeros(len(leader_indices), np.int64)
    np.add.at(group_sizes, leader_indices, sorted_records["group_size"].to_numpy())
    is_pending = pc.and_(
        sorted_records["pending"], leader_indices == np.arange(len(leader_indices))
    )
    updated_columns = {
        "leader": sorted_records["record"].take(leader_indices),
        "keep_id": sorted_records["doc_id"].take(leader_indices),
        "group_size": group_sizes[leader_indices],
        "pending": is_pending,
        "content": pc.if_else(is_pending, sorted_records["content"], None),
    }
    return pa.table(
        dict(zip(sorted_records.column_names, sorted_records.columns)) | updated_columns
    )


def _outcomes(spills: Sequence[DataFrame]) -> DataFrame:
    """Resolve each row's final leader. Join fan-out per leader is at most one bucket of rows."""
    resolved_df = spills[-1]
    for spill_df in reversed(spills[:-1]):
        later_pass_df = resolved_df.select(
            F.col("record").alias("leader"), F.struct(*_RESULT_COLUMNS).alias("later")
        )
        result = F.coalesce("later", F.struct(*_RESULT_COLUMNS))
        joined_df = spill_df.drop("content").join(later_pass_df, "leader", "left")
        resolved_df = joined_df.withColumns(
            {name: result[name] for name in _RESULT_COLUMNS}
        )
    is_leader = (F.col("record") == F.col("leader")).alias("kept")
    return resolved_df.select(
        "doc_id", "keep_id", "group_size", is_leader, "text_sha256", "text_hash"
    )
