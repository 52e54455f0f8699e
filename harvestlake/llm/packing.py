"""Sequence packing of tokenised documents, using best-fit decreasing over a length histogram.

Pieces of equal length are interchangeable, so the packing plan is built from counts alone. Its size
and cost depend on the sequence capacity, not on the number of documents. Each piece is then
assigned to a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize
from harvestlake.llm.batches import batch_udf, cache_per_worker, text_bytes
from harvestlake.llm.hot_keys import salt
from harvestlake.llm.token_ids import ID_BYTES, pack_ids
from harvestlake.llm.word_tokens import text_encoder

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1

_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"


class SequenceLayout(NamedTuple):
    """A layout shared by several ``sequences``: (length, count) ``runs`` and ``room`` free tokens."""

    room: int
    sequences: int
    runs: tuple[tuple[int, int], ...]


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and binary ``ids``. Null and empty texts produce one piece containing only the EOS token, and
    there is no limit on text length. Rows with null ids and duplicate rows each produce their own
    pieces. Empty input produces empty output; other columns are ignored.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, text_encoder, Path(tokenizer_path).read_bytes()
    )

    def encode_and_split(text: bytes) -> list[tuple[int, int, int, bytes]]:
        token_ids = get_encoder()(text) + pack_ids([eos_id])
        chunk_bytes = capacity * ID_BYTES
        chunks = (
            token_ids[start : start + chunk_bytes]
            for start in range(0, len(token_ids), chunk_bytes)
        )
        return [
            (i, i * capacity, len(chunk) // ID_BYTES, chunk)
            for i, chunk in enumerate(chunks)
        ]

    split_udf = batch_udf(
        lambda texts: list(map(encode_and_split, texts.to_pylist())), _PIECES_TYPE
    )
    # The array is never empty, but plain inline would make Spark tokenise again to check that.
    return docs.select("doc_id", F.inline_outer(split_udf(text_bytes())))


def pack_pieces(pieces_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces_df`` must have ``doc_id``, ``piece`` and ``length``. Pieces that tie on all three get
    adjacent ranks. Other columns are passed through, but existing ``sequence_id`` and ``offset``
    columns are replaced. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    Empty input produces empty output.
    """
    spark = pieces_df.sparkSession
    payload = F.struct("*").alias("payload")
    wrapped_df = pieces_df.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", payload
    )
    materialized_df = materialize(
        wrapped_df.withColumn("row", F.monotonically_increasing_id())
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slot_ranges_df = spark.createDataFrame(
        _build_slot_ranges(plan_layouts(histogram, capacity))
    )
    slot_index = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("slot_length"))
        & (slot_index >= 0)
        & (slot_index < F.col("slots"))
    )
    return (
        _rank_within_length(materialized_df)
        .join(F.broadcast(slot_ranges_df), join_condition)
        .select(
            "payload.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + slot_index % F.col("per_sequence") * valid_length
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Plan sequence layouts by best-fit-decreasing bin packing over a ``histogram`` of lengths.

    A sequence that receives a piece remains the best fit for that length until no more fit, so
    whole groups of sequences are filled in one step. Each length adds at most two layouts, and a
    layout has fewer than ``sqrt(2 * capacity)`` runs, which bounds the size of the plan.
    """
    get_free_space, layouts = attrgetter("room"), []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=get_free_space)
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else SequenceLayout(capacity, remaining, ())
            )
            per_sequence = min(best_fit.room // length, remaining)
            num_filled = min(best_fit.sequences, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            new_layout = SequenceLayout(
                best_fit.room - per_sequence * length,
                num_filled,
                (*best_fit.runs, (length, per_sequence)),
            )
            insort(layouts, new_layout, key=get_free_space)
            if best_fit.runs and num_filled < best_fit.sequences:
                insort(
                    layouts,
                    best_fit._replace(sequences=best_fit.sequences - num_filled),
                    key=get_free_space,
                )
    return layouts


def _build_slot_ranges(layouts: list[SequenceLayout]) -> pa.Table:
    """Map each layout run to its range of within-length ranks and its first sequence and offset."""
    slot_ranges = []
    sequence_id = 0
    next_rank_by_length = {}
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            first_rank = next_rank_by_length.get(length, 0)
            num_slots = per_sequence * layout.sequences
            slot_ranges.append(
                (length, first_rank, num_slots, per_sequence, sequence_id, offset)
            )
            next_rank_by_length[length] = first_rank + num_slots
            offset += per_sequence * length
        sequence_id += layout.sequences
    column_names = (
        "slot_length first_rank slots per_sequence first_sequence first_offset".split()
    )
    return pa.Table.from_struct_array(
        pa.array(slot_ranges, pa.struct(dict.fromkeys(column_names, pa.int64())))
    )


def _rank_within_length(pieces_df: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, salting the window to avoid partition skew."""
    salted_df = pieces_df.withColumn("salt", salt(pieces_df.sparkSession, "row"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    rank_offsets_df = (
        salted_df.groupBy("length", "salt").count().withColumn("earlier", rank_offset)
    )
    salted_window = Window.partitionBy("length", "salt").orderBy(
        "doc_id", "piece", "row"
    )
    rank = F.col("earlier") + F.row_number().over(salted_window) - 1
    return salted_df.join(rank_offsets_df, ["length", "salt"]).withColumn("rank", rank)
