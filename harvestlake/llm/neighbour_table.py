"""Bigram counts stored as an adjacency table, with one row per block of units.

There are nearly as many word bigrams as tokens, so one row per bigram would be several times the
size of the corpus. They are instead encoded as compressed runs of sorted keys, both in transit and
in storage, and are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import compress, decompress

from harvestlake.session import configure

_PAIRS_PER_RUN = 1 << 20


class BlockLayout(NamedTuple):
    """Round-robin assignment of ``units`` to ``blocks``: ``unit = slot * blocks + block``."""

    units: int
    blocks: int

    @property
    def slots(self) -> int:
        """The maximum number of units per block."""
        return -(-self.units // self.blocks)


class Neighbours(NamedTuple):
    """Sparse bigram ``counts`` between the units in a block's ``slots`` and those in ``others``."""

    slots: np.ndarray
    others: np.ndarray
    counts: np.ndarray


def build_neighbour_table(bigrams_df: DataFrame, layout: BlockLayout) -> DataFrame:
    """Build one row per ``block``, with its encoded neighbour ``run`` and per-slot ``frequencies``.

    ``bigrams_df`` must have the unit columns ``before`` and ``after`` and a ``count``. Counts for
    duplicate pairs are summed.
    """
    configure(bigrams_df.sparkSession)
    keys_per_side = layout.slots * layout.units

    def build_runs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = pa.Table.from_batches(batches).columns
        before, after, counts = (
            column.to_numpy().astype(np.int64) for column in columns
        )
        sides = []
        for side, (unit, neighbour) in enumerate([(before, after), (after, before)]):
            slot, block = np.divmod(unit, layout.blocks)
            sides.append(
                (
                    (2 * block + side) * keys_per_side
                    + slot * layout.units
                    + neighbour,
                    counts,
                )
            )
        keys, counts = _merge_runs(sides)
        blocks, keys = np.divmod(keys, 2 * keys_per_side)
        block_starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        runs = [
            _encode_run(keys[start:end], counts[start:end])
            for start, end in pairwise([*block_starts, len(keys)])
        ]
        return pa.record_batch({"block": blocks[block_starts], "run": runs})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= _PAIRS_PER_RUN:
                yield build_runs(buffer)
                buffer = []
        if buffer:
            yield build_runs(buffer)

    def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_unmerged = [], 0
        for batch in batches:
            for run in batch["run"]:
                buffer.append(_decode_run(run.as_py()))
                num_unmerged += len(buffer[-1][0])
                if num_unmerged > max(_PAIRS_PER_RUN, len(buffer[0][0])):
                    buffer, num_unmerged = [_merge_runs(buffer)], 0
        keys, counts = _merge_runs(buffer)
        is_successor = keys < keys_per_side
        frequencies = np.bincount(
            keys[is_successor] // layout.units, counts[is_successor]
        ).astype(np.int64)
        run = _encode_run(keys, counts)
        yield pa.record_batch(
            {"block": batch["block"][:1], "run": [run], "frequencies": [frequencies]}
        )

    runs_df = bigrams_df.select("before", "after", "count").mapInArrow(
        encode_partition, "block long, run binary"
    )
    runs_by_block = runs_df.groupBy("block")
    return runs_by_block.applyInArrow(
        merge_block, "block long, run binary, frequencies array<long>"
    )


def iter_blocks(
    table: pa.Table, layout: BlockLayout
) -> Iterator[tuple[int, Neighbours, Neighbours]]:
    """Yield ``(block, successors, predecessors)`` for each row of a neighbour table."""
    for block, run in zip(table["block"].to_pylist(), table["run"]):
        keys, counts = _decode_run(run.as_py())
        slots, neighbours = np.divmod(keys, layout.units)
        split = np.searchsorted(slots, layout.slots)
        successors = Neighbours(slots[:split], neighbours[:split], counts[:split])
        yield block, successors, Neighbours(
            slots[split:] - layout.slots, neighbours[split:], counts[split:]
        )


def _merge_runs(
    runs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs into sorted distinct keys and their summed counts."""
    keys, counts = map(np.concatenate, zip(*runs))
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _encode_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress delta-encoded keys followed by counts, split into byte planes (mostly zeros)."""
    values = np.concatenate([np.diff(keys, prepend=0), counts], dtype="<i8")
    return compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), level=1)


def _decode_run(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(decompress(run), np.uint8).reshape(8, -1)
    deltas, counts = np.stack(byte_planes, axis=1).view("<i8").reshape(2, -1)
    return deltas.cumsum(), counts
