"""Detect changes by comparing the source's release catalog with the last loaded state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.functions.request_paths import slice_path
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.schemas import SLICE

RELEASE_TIME_COL = "releaseTimeStamp"
PREVIOUS_RELEASE_TIME_COL = "previousReleaseTimeStamp"


def get_distinct_slices(df: DataFrame) -> DataFrame:
    """Return the distinct slice keys, ignoring rows with a null in any key column."""
    return filter_not_null(df, *SLICE).select(*SLICE).distinct()


def get_commodity_slices(catalog: DataFrame, commodity_code: int) -> DataFrame:
    """Return the distinct slices in the catalog for one commodity."""
    return get_distinct_slices(catalog.filter(F.col("commodityCode") == commodity_code))


def align_releases(catalog: DataFrame, state: DataFrame) -> DataFrame:
    """Return one row per slice in either table, with the latest release timestamp from each.

    ``releaseTimeStamp`` comes from the catalog and ``previousReleaseTimeStamp`` from the state.
    """
    combined_df = union_all(
        catalog.select(*SLICE, RELEASE_TIME_COL),
        state.select(*SLICE, F.col(RELEASE_TIME_COL).alias(PREVIOUS_RELEASE_TIME_COL)),
    )
    max_timestamps = [
        F.max(time_col).alias(time_col)
        for time_col in (RELEASE_TIME_COL, PREVIOUS_RELEASE_TIME_COL)
    ]
    return filter_not_null(combined_df, *SLICE).groupBy(*SLICE).agg(*max_timestamps)


def is_due(release_time: Column, loaded_release_time: Column) -> Column:
    """Return whether a slice has a release that differs from the loaded one, including rollbacks."""
    return release_time.isNotNull() & ~release_time.eqNullSafe(loaded_release_time)


def get_changed_slices(catalog: DataFrame, state: DataFrame) -> DataFrame:
    """Return the slices that need loading, with both release timestamps and their request path."""
    changed_df = align_releases(catalog, state).filter(
        is_due(F.col(RELEASE_TIME_COL), F.col(PREVIOUS_RELEASE_TIME_COL))
    )
    return changed_df.withColumn("requestPath", slice_path())


def advance_state(
    catalog: DataFrame, state: DataFrame, failed: DataFrame | None = None
) -> DataFrame:
    """Return the post-load state: each slice's catalog timestamp, falling back to its previous one.

    Slices in ``failed`` keep their previous state so that the next run retries them.
    """
    if failed is not None:
        catalog = catalog.join(failed, list(SLICE), "anti")
    aligned_df = align_releases(catalog, state)
    return aligned_df.select(
        *SLICE,
        F.coalesce(RELEASE_TIME_COL, PREVIOUS_RELEASE_TIME_COL).alias(RELEASE_TIME_COL),
    )
