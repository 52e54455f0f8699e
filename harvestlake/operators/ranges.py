"""Summarize a set of keys as a few range predicates for partition pruning and data skipping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of equal-width bands for each slice key column.
SLICE_BANDS = {"marketYear": 8, "commodityCode": 16}
# Gaps between boxes up to the band width divided by this value are too small to be worth skipping.
_GAPS_PER_BAND = 4

# Bounding box that maps each column name to its [min, max] bounds.
Box = dict[str, list[int | None]]


def build_range_filter(
    keys: DataFrame | list[Box], band_counts: Mapping[str, int] = SLICE_BANDS
) -> Column:
    """Build a predicate that matches all ``keys`` and can be pushed down to Parquet scans.

    ``keys`` is either a DataFrame or the output of :func:`compute_bounding_boxes`.
    """
    boxes = (
        compute_bounding_boxes(keys, band_counts)
        if isinstance(keys, DataFrame)
        else keys
    )
    return F.expr(_join_with_or(map(_box_to_sql, boxes)))


def build_complement_filters(
    boxes: list[Box], band_counts: Mapping[str, int] = SLICE_BANDS
) -> list[Column]:
    """Build two disjoint predicates that together match every row outside the boxes.

    A plain negation mixes partition and data columns, which prevents pruning. Instead, the first
    predicate matches years with no box, and the second matches the gaps in the remaining years.
    """
    *prefix_cols, last_col = band_counts
    ranges_by_prefix = defaultdict(list)
    for box in boxes:
        ranges_by_prefix[_box_to_sql({name: box[name] for name in prefix_cols})].append(
            _box_to_sql({last_col: box[last_col]})
        )
    gap_conditions = (
        f"{prefix} AND ({last_col} IS NULL OR NOT {_join_with_or(ranges)})"
        for prefix, ranges in ranges_by_prefix.items()
    )
    # Prefix ranges may overlap, so a gap under one prefix can fall inside a box under another.
    is_outside = ~build_range_filter(boxes).eqNullSafe(True)
    return [
        ~F.expr(_join_with_or(ranges_by_prefix)).eqNullSafe(True),
        F.expr(_join_with_or(gap_conditions)) & is_outside,
    ]


def build_min_max_aggregates(columns: Iterable[str]) -> list[Column]:
    """Build a ``[min, max]`` aggregate per column to compute a group's bounding box."""
    return [F.array(F.min(name), F.max(name)).alias(name) for name in columns]


def compute_bounding_boxes(
    keys: DataFrame,
    band_counts: Mapping[str, int] = SLICE_BANDS,
    global_bounds: Box | None = None,
) -> list[Box]:
    """Compute bounding boxes that cover all ``keys``. Pass ``global_bounds`` to avoid a scan.

    Each integer column's range is split into bands according to ``band_counts``, and each non-empty
    grid cell yields one box. This caps the number of boxes regardless of the number of keys.
    Nearly adjacent boxes are merged, since a long predicate is slow to evaluate on every row.
    """
    min_max_aggs = build_min_max_aggregates(band_counts)
    band_exprs = []
    band_widths = {}
    for name, (low, high) in (
        global_bounds or keys.agg(*min_max_aggs).first().asDict()
    ).items():
        band_widths[name] = 1 if low is None else (high - low) // band_counts[name] + 1
        band_exprs.append(
            F.floor(
                (F.col(name).cast("double") - (low or 0)) / float(band_widths[name])
            )
        )
    boxes = [
        box.asDict()
        for box in keys.groupBy(*band_exprs)
        .agg(*min_max_aggs)
        .select(*band_counts)
        .collect()
    ]
    last_col = list(band_counts)[-1]
    return _merge_boxes(boxes, last_col, band_widths[last_col] // _GAPS_PER_BAND)


def _merge_boxes(boxes: Iterable[Box], merge_col: str, max_gap: int) -> list[Box]:
    """Merge boxes that differ only in ``merge_col`` with at most ``max_gap`` values between them."""
    merged, groups = [], defaultdict(list)
    for box in boxes:
        if box[merge_col][0] is None:
            merged.append(box)
        else:
            groups[
                tuple(
                    tuple(bounds) for name, bounds in box.items() if name != merge_col
                )
            ].append(box)
    for group in groups.values():
        first, *others = sorted(group, key=itemgetter(merge_col))
        merged.append(first)
        for box in others:
            (start, end), (low, high) = merged[-1][merge_col], box[merge_col]
            if low - end - 1 <= max_gap:
                merged[-1] = {**box, merge_col: [start, max(end, high)]}
            else:
                merged.append(box)
    return merged


def _box_to_sql(box: Box) -> str:
    # Null keys fall into their own grid cell, where both bounds are null.
    conditions = (
        f"{name} IS NULL" if low is None else f"{name} >= {low} AND {name} <= {high}"
        for name, (low, high) in box.items()
    )
    return f"({' AND '.join(conditions) or 'true'})"


def _join_with_or(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"
