"""Document fingerprinting with bottom-k sketches of word shingles, in pure Spark SQL.

A sketch is the sorted array of the ``k`` smallest distinct 64-bit hashes of a text's shingles. This
is a uniform sample that is consistent across texts, so sketches can be merged into the sketch of a
union and compared to estimate overlap (Broder, 1997). A text with fewer than ``k`` distinct
shingles retains every hash, so estimates involving only such texts are exact.

Sketches must be built with the same ``k`` to be merged or compared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.llm.documents import WORD_PATTERN
from harvestlake.operators.rows import get_top_n_per_group

K = 128
SHINGLE_WORDS = 5

_SHINGLES_PER_CHUNK = 4096
_MAX_HASH = 2**63 - 1


def fingerprint_documents(
    docs: DataFrame, k: int = K, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``sketch`` and estimated ``distinct_shingles`` count.

    Null, empty and blank texts get an empty sketch. Null ids and duplicate rows are preserved.
    Empty input gives empty output, and other columns are ignored. Requires no shuffle.
    """
    sketches = docs.select(
        "doc_id", sketch(F.col("text"), k, shingle_size).alias("sketch")
    )
    return sketches.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def sketch(text: Column, k: int = K, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the case-sensitive bottom-k sketch of a full text.

    A text with fewer than ``shingle_size`` words is a single shingle. Long texts are hashed and
    merged chunk by chunk, so only one chunk's hashes are in memory at a time.
    """

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_size + 1, F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start)
            )
            hashes = F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, shingle_size))
            )
            return merge(acc, hashes, k)

        empty = F.array().cast("array<long>")
        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), sketch_words
    )


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_sketches_by_group(
    sketches: DataFrame, group_cols: Sequence[str], k: int = K
) -> DataFrame:
    """Return the merged ``sketch`` for each group, such as all documents from one source.

    Each task emits at most ``k`` hashes per group, regardless of its size. Null keys form a group.
    """
    hashes = sketches.select(
        F.struct(*group_cols).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    smallest_hashes = get_top_n_per_group(
        hashes.distinct(), ["key"], [F.asc_nulls_last("hash")], k
    )
    merged = smallest_hashes.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def estimate_jaccard(a: Column, b: Column, k: int = K) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
    union_size = _count_in_shared_range(F.array_union(a, b), a, b, k)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(a, b)), union_size), F.lit(1.0)
    )


def estimate_containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimate the fraction of the first text's shingles that also occur in the second.

    Returns 1 if the first text is empty. Returns null if the second text is so much longer that
    none of the hashes in ``a`` fall within the range sampled by ``b``.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(a, b)), _count_in_shared_range(a, a, b, k)
    )
    return F.when(F.size(a) == 0, 1.0).otherwise(containment)


def distinct_shingles(hashes: Column, k: int = K) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    range_fraction = (F.get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return F.coalesce(F.try_divide(F.lit(k - 1), range_fraction), F.size(hashes))


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def _count_in_shared_range(hashes: Column, a: Column, b: Column, k: int) -> Column:
    """Count the hashes that fall within the range fully covered by both sketches."""
    upper_bound = F.least(F.get(a, k - 1), F.get(b, k - 1), F.lit(_MAX_HASH))
    return _evaluate_once(
        upper_bound,
        lambda bound: F.size(F.filter(hashes, lambda value: value <= bound)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` per element in higher-order functions."""
    return F.transform(F.array(value), func)[0]
