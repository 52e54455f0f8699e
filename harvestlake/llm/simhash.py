"""SimHash near-duplicate detection using an inverted index on fingerprint bytes.

Fingerprints that differ in at most ``d`` of 64 bits match in at least ``8 - d`` of their 8 bytes.
The index holds a posting list of fingerprints for each (position, byte). Scanning the lists counts
each pair's matching bytes, and candidates that reach the minimum are verified by Hamming distance.

There are only 2,048 posting lists, so they grow with the corpus. A list too large for one task is
intersected with the lists of later positions, which guarantees its pairs one more matching byte and
shrinks it about 256-fold. No list is dropped, and the work per entry stays bounded at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from harvestlake.folders import materialize, staging_area
from harvestlake.llm.batches import batch_udf, text_bytes
from harvestlake.llm.documents import filter_by_decisions, text_hash
from harvestlake.llm.hot_keys import estimate_num_groups, salted_left_join
from harvestlake.operators.components import connected_components
from harvestlake.operators.rows import union_all

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MAX_POSTING_LIST_SIZE = 2048

_SEED = 42
_FINGERPRINT_BYTES = 8
_VOTE_BATCH_SIZE = 1 << 14
_POSTINGS_PER_GROUP = 200_000
_COUNTER_BATCH_SIZE = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, 64-bit ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` for each
    row. Fingerprints within ``max_distance`` bits are connected. ``component_id`` is the smallest id
    in the component, and ``kept`` flags exactly one row per component, which has that id.

    Texts are not truncated. Null texts and texts without words get fingerprint zero and are matched
    normally. Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if
    every id in the component is null. Empty input gives empty output. Other columns are ignored.
    """
    hashed = docs.select(
        "doc_id",
        text_hash(),
        fingerprint(shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row"),
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "row")
    with staging_area(docs.sparkSession) as staging:
        rows = materialize(hashed, staging)
        fingerprints = materialize(
            rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), staging
        )
        edges = build_fingerprint_edges(
            fingerprints, staging, max_distance, max_list_size
        )
        roots = connected_components(edges, within=staging).withColumnRenamed(
            "node", "fingerprint"
        )
        members = fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        representatives = members.groupBy("root").agg(F.min("first").alias("first"))
        assignments = salted_left_join(
            members.drop("first"), representatives, "root", spread_by="fingerprint"
        )
        groups = salted_left_join(
            rows, assignments, "fingerprint", spread_by="row"
        ).select(
            "doc_id",
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first.row") == F.col("row")).alias("kept"),
            "text_hash",
        )
        return materialize(groups)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicate_groups` component, with all its columns."""
    return filter_by_decisions(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and repeated shingles are counted each time. A text with fewer
    than ``shingle_words`` words forms a single shingle.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        votes = np.zeros(64, np.uint32)
        for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[offset : offset + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])

    return batch_udf(
        lambda texts: list(map(compute_simhash, texts.to_pylist())), "long"
    )(text_bytes())


def build_fingerprint_edges(
    fingerprints: DataFrame,
    staging: str,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Build (``node``, ``neighbour``) edges with the same components as the near-duplicate graph.

    ``fingerprints`` must be unique on ``fingerprint``. Each task reduces its verified pairs to at
    most one edge per entry, which avoids emitting every pair in a dense cluster. The result reads
    from tables materialized in ``staging``.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("Only distances from 0 to 7 bits guarantee a shared byte")
    postings = union_all(
        *_build_bounded_posting_lists(
            fingerprints, staging, max_distance, max_list_size
        )
    )
    num_groups = estimate_num_groups(
        fingerprints.sparkSession, postings.count(), _POSTINGS_PER_GROUP
    )
    return (
        postings.withColumn("group", F.pmod("list", F.lit(num_groups)))
        .groupBy("group")
        .applyInArrow(
            lambda group: _build_edges_from_postings(group, max_distance),
            "node long, neighbour long",
        )
    )


def _build_bounded_posting_lists(
    fingerprints: DataFrame, staging: str, max_distance: int, max_list_size: int
) -> Iterator[DataFrame]:
    """Yield posting lists capped at roughly ``max_list_size`` that cover every near-duplicate pair.

    A near-duplicate pair's k-th matching byte lies within the first ``max_distance + k`` positions,
    so only those lists are needed.
    """
    min_matches = _FINGERPRINT_BYTES - max_distance
    num_fingerprints = fingerprints.count()

    def prepare_for_count_filter(df: DataFrame, num_matched: int) -> DataFrame:
        # If all pairs already meet the minimum, recount the last byte to emit them as candidates.
        is_complete = int(num_matched == min_matches)
        return df.select(
            "list",
            "fingerprint",
            (F.col("position") + 1 - is_complete).alias("from_position"),
            F.lit(min_matches - num_matched + is_complete).alias("missing"),
        )

    postings = fingerprints.select(
        "fingerprint", F.lit(0).alias("list"), F.lit(-1).alias("position")
    )
    for num_matched in range(1, min_matches + 1):
        next_positions = F.sequence(
            F.col("position") + 1, F.lit(max_distance + num_matched - 1)
        )
        byte = F.expr("shiftrightunsigned(fingerprint, 8 * position) & 255")
        postings = postings.select(
            "fingerprint", "list", F.explode(next_positions).alias("position")
        )
        postings = postings.withColumn("list", F.xxhash64("list", "position", byte))
        if (
            num_matched < min_matches
            and num_fingerprints > max_list_size * 256**num_matched
        ):
            continue
        list_sizes = postings.groupBy("list").agg(F.count("*").alias("entries"))
        oversized_lists = materialize(
            list_sizes.filter(F.col("entries") > max_list_size), staging
        )
        if oversized_lists.isEmpty():
            yield prepare_for_count_filter(postings, num_matched)
            return
        yield prepare_for_count_filter(
            postings.join(oversized_lists, "list", "anti"), num_matched
        )
        postings = materialize(postings.join(oversized_lists, "list"), staging)
    yield prepare_for_count_filter(
        _split_into_block_pairs(postings, max_list_size), min_matches
    )


def _split_into_block_pairs(postings: DataFrame, max_list_size: int) -> DataFrame:
    """Hash lists that cannot be split by another byte into blocks, and emit a list per block pair."""
    num_blocks = F.ceil(2 * F.col("entries") / max_list_size)
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    paired = postings.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return paired.filter(block_id != F.col("other")).withColumn(
        "list",
        F.xxhash64("list", F.least(block_id, "other"), F.greatest(block_id, "other")),
    )


def _build_edges_from_postings(postings: pa.Table, max_distance: int) -> pa.Table:
    """Build edges from complete posting lists by count filtering and verifying candidate pairs."""
    sorted_postings = postings.sort_by("list")
    list_ids, fingerprints, from_position, required_matches = (
        sorted_postings[name].to_numpy()
        for name in ("list", "fingerprint", "from_position", "missing")
    )
    _, list_starts, list_indices, list_sizes = np.unique(
        list_ids, return_index=True, return_inverse=True, return_counts=True
    )
    batch_ids = (np.cumsum(list_sizes**2) - list_sizes**2) // (2 * _COUNTER_BATCH_SIZE)
    batch_bounds = [*list_starts[np.diff(batch_ids, prepend=-1) > 0], len(list_ids)]
    roots = fingerprints.copy()
    for batch in (slice(start, stop) for start, stop in pairwise(batch_bounds)):
        bits = fingerprints[batch].astype("<u8")
        a, b = _count_filter(
            list_indices[batch], bits, from_position[batch], required_matches[batch]
        )
        within_distance = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        roots[batch] = fingerprints[batch][
            _find_component_roots(len(bits), a[within_distance], b[within_distance])
        ]
    return pa.table({"node": fingerprints, "neighbour": roots}).filter(
        fingerprints != roots
    )


def _count_filter(
    list_indices: np.ndarray,
    fingerprints: np.ndarray,
    from_position: np.ndarray,
    required_matches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs within each list with enough matching bytes from ``from_position`` on."""
    pair_counts = _count_following_duplicates(list_indices)
    pair_offsets = np.cumsum(pair_counts) - pair_counts
    match_counts = np.zeros(pair_counts.sum(), np.uint8)
    for position, values in enumerate(
        fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ):
        keys = list_indices * 256 + values
        entries = np.flatnonzero(from_position <= position)
        entries = entries[np.argsort(keys[entries], kind="stable")]
        a, b = (entries[side] for side in _equal_key_pairs(keys[entries]))
        match_counts[pair_offsets[a] + b - a - 1] += 1
    candidates = np.flatnonzero(
        match_counts >= np.repeat(required_matches.astype(np.uint8), pair_counts)
    )
    a = np.searchsorted(pair_offsets, candidates, side="right") - 1
    return a, a + 1 + candidates - pair_offsets[a]


def _count_following_duplicates(keys: np.ndarray) -> np.ndarray:
    """Count the duplicates that follow each key in a sorted array."""
    return np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1


def _equal_key_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pair_counts = _count_following_duplicates(keys)
    a = np.repeat(np.arange(len(keys)), pair_counts)
    return a, a + 1 + np.arange(len(a)) - np.repeat(
        np.cumsum(pair_counts) - pair_counts, pair_counts
    )


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots
