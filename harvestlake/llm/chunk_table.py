"""Encode texts using a lookup table of distinct chunks, so each chunk is segmented only once.

The table has two parts. Frequent chunks would be hot keys in a join, so they are broadcast. The
remaining rare chunks are hash-partitioned into buckets and segmented per bucket.

One row per word would make the join many times larger than the corpus, so it operates on blocks.
A block is a dictionary-encoded batch of texts. Its dictionary lists the frequent chunks, followed
by the block's own rare chunks ordered by bucket. Each block sends one bundle of chunks per bucket
and receives their token ids in the same order. Chunks are deduplicated within a bundle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from harvestlake.folders import materialize, staging_area
from harvestlake.llm.batches import batch_udf, map_batches, text_bytes
from harvestlake.llm.hot_keys import filter_most_frequent
from harvestlake.llm.token_ids import ID_BYTES, ID_TYPE, MAX_CACHED_CHUNK_LENGTH

MAX_BROADCAST_CHUNKS = 500_000

SplitFn = Callable[[pa.Array], pa.ListArray]
SegmentFn = Callable[[list[bytes]], list[bytes]]

_BUCKET_BYTES = 16 << 20
_BUCKETS_PER_CORE = 4
_BUNDLE_TYPE = pa.struct({"bucket": pa.int64(), "chunks": pa.binary()})
# Delimits the ids of adjacent chunks. Ids are serialized as id + 1, which wraps this value to zero.
_SENTINEL_ID = b"\xff" * ID_BYTES


def encode_by_chunks(
    docs: DataFrame,
    split: SplitFn,
    segment: SegmentFn,
    finish: Callable[[list[bytes]], dict[str, pa.Array]],
    columns: str,
    shared_chunks: int = MAX_BROADCAST_CHUNKS,
) -> DataFrame:
    """Encode each text and return its ``doc_id`` with the output ``columns``.

    ``split`` splits a batch of texts into chunks, which must not contain spaces. ``segment`` maps
    chunks to binary token ids, and ``finish`` builds ``columns`` from each text's binary token ids.
    At most ``shared_chunks`` chunks are broadcast.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    with staging_area(spark) as staging:
        chunk_counts = materialize(_count_chunks(docs, split), staging)
        num_buckets = _estimate_num_buckets(chunk_counts)
        broadcast_chunks = spark.sparkContext.broadcast(
            _encode_frequent_chunks(chunk_counts, segment, shared_chunks)
        )

    def batch_to_block(batch: pa.Table) -> pa.Table:
        block = _build_block(
            split(batch["text"]), broadcast_chunks.value["chunk"], num_buckets
        )
        return block.add_column(
            0, "doc_ids", _to_single_row_list(batch["doc_id"].combine_chunks())
        )

    def block_to_rows(block: pa.Table, bundles: pa.Table) -> pa.Table:
        token_ids = _assemble_token_ids(block, broadcast_chunks.value["ids"], bundles)
        return pa.table(
            {"doc_id": pc.list_flatten(block["doc_ids"]), **finish(token_ids)}
        )

    blocks = map_batches(
        docs.select("doc_id", text_bytes()),
        batch_to_block,
        f"doc_ids array<{id_type}>, offsets array<int>, positions array<binary>,"
        " bundles array<struct<bucket: long, chunks: binary>>",
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    segmented = _segment_buckets(blocks.select("block", F.inline("bundles")), segment)
    cogrouped = (
        blocks.drop("bundles").groupBy("block").cogroup(segmented.groupBy("block"))
    )
    return cogrouped.applyInArrow(block_to_rows, f"doc_id {id_type}, {columns}")


def _count_chunks(docs: DataFrame, split: SplitFn) -> DataFrame:
    """Count each short ``chunk`` over the batches in which it repeats; group the rest under null.

    ``bytes`` counts a chunk's length once per batch, so its sum bounds the total size of the bundles.
    """

    def count_batch(batch: pa.Table) -> pa.Table:
        chunks, counts = split(batch["text"]).flatten().value_counts().flatten()
        sizes = pc.binary_length(chunks)
        is_candidate = pc.and_(
            pc.greater(counts, 1), pc.less_equal(sizes, MAX_CACHED_CHUNK_LENGTH)
        )
        stats = pa.table(
            {
                "chunk": pc.if_else(is_candidate, chunks, None),
                "n": counts,
                "size": sizes,
            }
        )
        return stats.group_by("chunk", use_threads=False).aggregate(
            [("n", "sum"), ("size", "sum")]
        )

    return (
        map_batches(
            docs.select(text_bytes()),
            count_batch,
            "chunk binary, n_sum long, size_sum long",
        )
        .groupBy("chunk")
        .agg(F.sum("n_sum").alias("count"), F.sum("size_sum").alias("bytes"))
    )


def _estimate_num_buckets(chunk_counts: DataFrame) -> int:
    """Choose enough buckets to keep each small and use all cores. More would only shrink bundles."""
    total_bytes = chunk_counts.agg(F.sum("bytes")).first()[0] or 0
    num_cores = chunk_counts.sparkSession.sparkContext.defaultParallelism
    return max(total_bytes // _BUCKET_BYTES + 1, _BUCKETS_PER_CORE * num_cores)


def _encode_frequent_chunks(
    chunk_counts: DataFrame, segment: SegmentFn, limit: int
) -> pa.Table:
    """Collect up to ``limit`` frequent chunks with their token ids, most frequent first."""
    frequent_chunks = filter_most_frequent(
        chunk_counts.filter(F.isnotnull("chunk")), limit
    )
    token_ids = batch_udf(lambda chunks: segment(chunks.to_pylist()), "binary")(
        frequent_chunks["chunk"]
    )
    return (
        frequent_chunks.withColumn("ids", token_ids)
        .toArrow()
        .sort_by([("count", "descending")])
        .drop("count")
    )


def _build_block(
    chunks_by_text: pa.ListArray, frequent_chunks: pa.ChunkedArray, num_buckets: int
) -> pa.Table:
    """Build a one-row block: chunk ``positions``, per-text ``offsets`` into them and ``bundles``."""
    chunks = chunks_by_text.flatten().dictionary_encode()
    distinct_chunks = chunks.dictionary
    match_indices = pc.index_in(frequent_chunks, distinct_chunks)
    positions = np.full(len(distinct_chunks), -1)
    positions[match_indices.drop_null().to_numpy()] = np.flatnonzero(
        match_indices.is_valid()
    )

    rare_indices = np.flatnonzero(positions < 0)
    rare_entries = sorted(
        (crc32(chunk) % num_buckets, chunk, index)
        for chunk, index in zip(
            distinct_chunks.take(rare_indices).to_pylist(), rare_indices.tolist()
        )
    )
    positions[[index for _, _, index in rare_entries]] = len(
        frequent_chunks
    ) + np.arange(len(rare_entries))
    bundles = [
        (bucket, compress(b" ".join(chunk for _, chunk, _ in bucket_entries), level=9))
        for bucket, bucket_entries in groupby(rare_entries, itemgetter(0))
    ]
    return pa.table(
        {
            "offsets": _to_single_row_list(chunks_by_text.offsets),
            "positions": [_compress_varints(positions.astype(ID_TYPE)[chunks.indices])],
            "bundles": _to_single_row_list(pa.array(bundles, _BUNDLE_TYPE)),
        }
    )


def _segment_buckets(bundles: DataFrame, segment: SegmentFn) -> DataFrame:
    """Compute the token ``ids`` for each bundle.

    Bundles are streamed, so a task caches only one bucket's distinct chunks at a time.
    """

    def segment_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_chunk = {}

        def encode_bundle(bundle: bytes) -> list[bytes]:
            chunks = decompress(bundle).split(b" ")
            if uncached := [chunk for chunk in chunks if chunk not in ids_by_chunk]:
                ids_by_chunk.update(zip(uncached, segment(uncached)))
            return _compress_varints(
                np.frombuffer(_SENTINEL_ID.join(map(ids_by_chunk.get, chunks)), ID_TYPE)
                + 1
            )

        for batch in batches:
            token_ids = pa.array(
                map(encode_bundle, batch["chunks"].to_pylist()), pa.list_(pa.binary())
            )
            yield batch.select(["block", "bucket"]).append_column("ids", token_ids)

    by_bucket = bundles.groupBy("bucket")
    return by_bucket.applyInArrow(
        segment_bucket, "block long, bucket long, ids array<binary>"
    )


def _assemble_token_ids(
    block: pa.Table, frequent_ids: pa.ChunkedArray, bundles: pa.Table
) -> list[bytes]:
    """Assemble the token ids of each text in a block from the frequent chunk ids and bundle ids."""
    bundle_token_ids = bundles.sort_by("bucket")["ids"].to_pylist()
    rare_ids = chain.from_iterable(
        (_decompress_varints(ids) - 1).tobytes().split(_SENTINEL_ID)
        for ids in bundle_token_ids
    )
    id_lookup = pa.concat_arrays(
        [*frequent_ids.chunks, pa.array(rare_ids, pa.binary())]
    )
    positions = _decompress_varints(block["positions"][0].as_py())
    ids_by_text = pa.ListArray.from_arrays(
        block["offsets"][0].values, id_lookup.take(positions)
    )
    return pc.binary_join(ids_by_text, b"").to_pylist()


def _to_single_row_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compress_varints(values: np.ndarray) -> list[bytes]:
    """Varint-encode integers and compress each byte plane (first bytes, second bytes, etc.)."""
    planes = []
    while len(values):
        has_continuation = values > 127
        plane_bytes = np.where(has_continuation, values | 128, values).astype(np.uint8)
        planes.append(compress(plane_bytes.tobytes()))
        values = values[has_continuation] >> 7
    return planes


def _decompress_varints(planes: list[bytes]) -> np.ndarray:
    values = np.empty(0, ID_TYPE)
    for plane in reversed(planes):
        high_bits = values
        plane_bytes = np.frombuffer(decompress(plane), np.uint8)
        values = (plane_bytes & 127).astype(ID_TYPE)
        values[plane_bytes > 127] |= high_bits << 7
    return values
