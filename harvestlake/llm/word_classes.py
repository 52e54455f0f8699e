"""Exchange clustering: move each unit to the class that maximises class bigram likelihood.

A unit is a word, or a group of rare words that share a class. Units are partitioned into blocks,
each stored with its units' neighbours. In each pass, every block reassigns its own units while all
other assignments stay fixed. The new assignments are then broadcast, at one byte per unit for up to
255 classes. Based on Kneser and Ney (1993), distributed as in Uszkoreit and Brants (2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.llm.batches import map_batches
from harvestlake.llm.neighbour_table import (
    BlockLayout,
    iter_blocks,
    build_neighbour_table,
)

PASSES = 2
UNITS_PER_BLOCK = 1024

_SWEEPS = 5
_CELL_SCHEMA = "row long, column long, count long"


def exchange_classes(
    bigrams: DataFrame,
    num_units: int,
    classes: int,
    num_passes: int = PASSES,
    block_units: int = UNITS_PER_BLOCK,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram count matrix.

    ``bigrams`` holds a ``count`` per (``before``, ``after``) unit pair and is read once. One block
    of the most frequent units is clustered first, with the rest in a placeholder class. All units
    can then move in each of ``num_passes`` passes. Unseen units are assigned to the largest class.
    """
    layout = BlockLayout(num_units, -(-num_units // block_units))
    assignments = np.full(num_units, classes, np.min_scalar_type(classes))
    with staging_area(bigrams.sparkSession) as staging:
        neighbours = materialize(build_neighbour_table(bigrams, layout), staging)
        frequent_units = _get_most_frequent_units(neighbours, layout, block_units + 1)
        initial_units, neighbours = frequent_units[:block_units], neighbours.drop(
            "frequencies"
        )
        assignments[initial_units] = _cluster_initial_units(
            neighbours, layout, initial_units, classes
        )
        for _ in range(num_passes if len(frequent_units) > block_units else 0):
            assignments = _run_exchange_pass(neighbours, layout, assignments, classes)
        unassigned = assignments == classes
        assignments[unassigned] = np.bincount(
            assignments[~unassigned], minlength=1
        ).argmax()
        return assignments, _count_class_bigrams(
            neighbours, layout, assignments, classes
        )


def _get_most_frequent_units(
    neighbours: DataFrame, layout: BlockLayout, limit: int
) -> np.ndarray:
    slots = neighbours.select(
        "block", F.posexplode("frequencies").alias("slot", "count")
    )
    units = slots.withColumn("unit", F.col("slot") * layout.blocks + F.col("block"))
    top_units = units.filter("count > 0").orderBy(F.desc("count"), "unit").limit(limit)
    return np.array([row.unit for row in top_units.collect()], np.int64)


def _count_class_bigrams(
    neighbours: DataFrame, layout: BlockLayout, assignments: np.ndarray, size: int
) -> np.ndarray:
    """Return the ``size`` by ``size`` matrix of class bigram counts."""
    return _to_dense_matrix(
        _aggregate_class_cells(neighbours, layout, assignments, size).toArrow(), size
    )


def _aggregate_class_cells(
    neighbours: DataFrame, layout: BlockLayout, assignments: np.ndarray, size: int
) -> DataFrame:
    assignments_bc = neighbours.sparkSession.sparkContext.broadcast(assignments)

    def count_cells(batch: pa.Table) -> pa.Table:
        unit_classes = assignments_bc.value
        counts = np.zeros(size * size, np.int64)
        for block, following, _ in iter_blocks(batch, layout):
            source_classes = unit_classes[block :: layout.blocks].astype(np.int64)[
                following.slots
            ]
            np.add.at(
                counts,
                source_classes * size + unit_classes[following.others],
                following.counts,
            )
        cells = np.flatnonzero(counts)
        return pa.table(
            {"row": cells // size, "column": cells % size, "count": counts[cells]}
        )

    cells = map_batches(neighbours, count_cells, _CELL_SCHEMA)
    return cells.groupBy("row", "column").agg(F.sum("count").alias("count"))


def _to_dense_matrix(cells: pa.Table, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[cells["row"].to_numpy(), cells["column"].to_numpy()] = cells[
        "count"
    ].to_numpy()
    return matrix


def _cluster_initial_units(
    neighbours: DataFrame, layout: BlockLayout, initial_units: np.ndarray, classes: int
) -> np.ndarray:
    """Cluster ``initial_units`` with all other units fixed in the placeholder class."""
    size = classes + 1 + len(initial_units)
    matrix_indices = np.full(layout.units, classes, np.min_scalar_type(size))
    matrix_indices[initial_units] = np.arange(classes + 1, size)

    def exchange_block(cells: pa.Table) -> pa.Table:
        counts = _to_dense_matrix(cells, size)
        initial_classes = np.arange(len(initial_units)) % classes
        membership = np.eye(classes + 1)[
            np.concatenate([np.arange(classes + 1), initial_classes])
        ]
        return pa.table(
            {
                "classes": [
                    _exchange_block_units(
                        counts, initial_classes, membership.T @ counts @ membership
                    )
                ]
            }
        )

    cells = _aggregate_class_cells(neighbours, layout, matrix_indices, size)
    clustered = (
        cells.groupBy().applyInArrow(exchange_block, "classes array<long>").toArrow()
    )
    return clustered["classes"].combine_chunks().flatten().to_numpy()


def _run_exchange_pass(
    neighbours: DataFrame, layout: BlockLayout, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Run one exchange pass over all blocks and collect the updated class assignments.

    Each block tracks its own units individually and aggregates all others by class, which limits
    its count matrix to ``(block_units + classes + 1) ** 2`` entries.
    """
    transitions = _count_class_bigrams(neighbours, layout, assignments, classes + 1)
    assignments_bc = neighbours.sparkSession.sparkContext.broadcast(assignments)

    def exchange_blocks(batch: pa.Table) -> pa.Table:
        unit_classes, results = assignments_bc.value, []
        for block, following, preceding in iter_blocks(batch, layout):
            initial_classes = unit_classes[block :: layout.blocks]
            size = classes + 1 + len(initial_classes)
            slots, blocks = np.divmod(following.others, layout.blocks)
            matrix_indices = np.where(
                blocks == block, classes + 1 + slots, unit_classes[following.others]
            )
            out_cells = (classes + 1 + following.slots) * size + matrix_indices
            in_cells = (
                unit_classes[preceding.others] * np.int64(size)
                + classes
                + 1
                + preceding.slots
            )
            cross_block_counts = preceding.counts * (
                preceding.others % layout.blocks != block
            )
            weights = np.concatenate([following.counts, cross_block_counts])
            counts = np.bincount(
                np.concatenate([out_cells, in_cells]), weights, size * size
            )
            new_classes = _exchange_block_units(
                counts.reshape(size, size), initial_classes, transitions
            )
            results.append(new_classes.astype(unit_classes.dtype).tobytes())
        return pa.table({"block": batch["block"], "classes": results})

    new_assignments = assignments.copy()
    for row in map_batches(
        neighbours, exchange_blocks, "block long, classes binary"
    ).collect():
        new_assignments[row.block :: layout.blocks] = np.frombuffer(
            row.classes, new_assignments.dtype
        )
    return new_assignments


def _exchange_block_units(
    counts: np.ndarray, initial_classes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Reassign a block's units one at a time. ``counts`` is indexed by classes first, then units."""
    transitions, num_classes = transitions.copy(), len(transitions)
    class_totals = transitions.sum(axis=1)
    unit_classes = initial_classes.astype(np.int64)
    block_counts = counts[num_classes:, num_classes:]
    self_loops = block_counts.diagonal().copy()
    np.fill_diagonal(block_counts, 0)
    out_counts = counts[num_classes:, :num_classes].copy()
    in_counts = counts[:num_classes, num_classes:].T.copy()
    left, right = np.nonzero(block_counts > 0)
    np.add.at(out_counts, (left, unit_classes[right]), block_counts[left, right])
    np.add.at(in_counts, (right, unit_classes[left]), block_counts[left, right])
    for _ in range(_SWEEPS):
        misassigned = _find_misassigned_units(
            transitions, class_totals, unit_classes, in_counts, out_counts, self_loops
        )
        if not len(misassigned):
            break
        for unit in misassigned.tolist():
            source = unit_classes[unit]
            incoming = in_counts[unit]
            outgoing = out_counts[unit]
            _add_unit(
                transitions,
                class_totals,
                source,
                -incoming,
                -outgoing,
                -self_loops[unit],
            )
            gains = _compute_likelihood_gains(
                transitions, class_totals, incoming, outgoing, self_loops[unit]
            )
            unit_classes[unit] = target = gains[:-1].argmax()
            _add_unit(
                transitions, class_totals, target, incoming, outgoing, self_loops[unit]
            )
            for counts_by_class, neighbour_counts in (
                (out_counts, block_counts[:, unit]),
                (in_counts, block_counts[unit]),
            ):
                counts_by_class[:, source] -= neighbour_counts
                counts_by_class[:, target] += neighbour_counts
    return unit_classes


def _find_misassigned_units(
    transitions: np.ndarray,
    class_totals: np.ndarray,
    unit_classes: np.ndarray,
    in_counts: np.ndarray,
    out_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Find units that fit another class better, vectorising :func:`_compute_likelihood_gains`."""
    if (unit_classes == len(class_totals) - 1).all():
        return np.arange(len(unit_classes))
    membership = unit_classes[:, None] == np.arange(len(class_totals))
    self_loops = self_loops[:, None]
    unit_totals = out_counts.sum(axis=1, keepdims=True) + self_loops
    intra_counts = transitions.diagonal() - membership * (
        in_counts + out_counts + self_loops
    )
    gains = _compute_intra_class_gains(
        intra_counts,
        class_totals - membership * unit_totals,
        in_counts,
        out_counts,
        self_loops,
        unit_totals,
    )
    for matrix, outgoing, incoming in (transitions, out_counts, in_counts), (
        transitions.T,
        in_counts,
        out_counts,
    ):
        for column, increments in zip(matrix.T, outgoing.T):
            unique_increments, inverse = np.unique(increments, return_inverse=True)
            gains += _n_log_n_delta(column, unique_increments[:, None]).take(
                inverse, axis=0
            )
        # Account for removing the unit from its class, which changes only that row and column.
        column = matrix.T[unit_classes]
        own_class_counts = outgoing[membership][:, None]
        gains += ~membership * (
            _n_log_n_delta(column - incoming, own_class_counts)
            - _n_log_n_delta(column, own_class_counts)
        )
        row = matrix[unit_classes]
        row_without_unit = row - outgoing - membership * (incoming + self_loops)
        gains[membership] += (
            _n_log_n_delta(row_without_unit, outgoing) - _n_log_n_delta(row, outgoing)
        ).sum(axis=1)
    return np.flatnonzero(gains[:, :-1].argmax(axis=1) != unit_classes)


def _add_unit(
    transitions: np.ndarray,
    class_totals: np.ndarray,
    target: int,
    incoming: np.ndarray,
    outgoing: np.ndarray,
    self_loops: float,
) -> None:
    transitions[target] += outgoing
    transitions[:, target] += incoming
    transitions[target, target] += self_loops
    class_totals[target] += outgoing.sum() + self_loops


def _compute_likelihood_gains(
    transitions: np.ndarray,
    class_totals: np.ndarray,
    incoming: np.ndarray,
    outgoing: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Compute the log-likelihood gain from adding a unit with these bigram counts to each class."""
    increments = np.concatenate([outgoing, incoming])
    (nonzero_indices,) = increments.nonzero()
    affected_counts = np.concatenate([transitions.T, transitions]).take(
        nonzero_indices, axis=0
    )
    unit_total = outgoing.sum() + self_loops
    intra_gains = _compute_intra_class_gains(
        transitions.diagonal(), class_totals, incoming, outgoing, self_loops, unit_total
    )
    return (
        _n_log_n_delta(affected_counts, increments[nonzero_indices, None]).sum(axis=0)
        + intra_gains
    )


def _compute_intra_class_gains(
    intra_counts: np.ndarray,
    class_totals: np.ndarray,
    incoming: np.ndarray,
    outgoing: np.ndarray,
    self_loops: np.ndarray | float,
    unit_total: np.ndarray | float,
) -> np.ndarray:
    """Compute the gain terms due to each class's total count and self-transitions."""
    diagonal_gains = _n_log_n_delta(
        intra_counts + incoming, outgoing + self_loops
    ) - _n_log_n_delta(intra_counts, outgoing)
    return diagonal_gains - 2 * _n_log_n_delta(class_totals, unit_total)


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray | float) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    result = np.maximum(counts, 1)
    np.log(result, out=result)
    result *= counts
    return result
