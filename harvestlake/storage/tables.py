"""Versioned, file-based tables that can be overwritten while they are being read.

Overwriting a directory in place deletes its contents first, so a failed write loses the old rows
and a job cannot read the data it replaces. Instead, each write goes to a new version directory and
is committed once Spark writes its ``_SUCCESS`` marker::

    <table>/full/version=1/       full snapshot
    <table>/changes/version=2/    all rows for the upserted keys
    <table>/folded/version=3/     partial compaction: updated partitions only, same rows
    <table>/compacted/version=4/  full compaction: a single version, same rows

A table supports one writer at a time. ``superseded()`` lists the directories that a retention
policy may delete, oldest first, and ``vacuum()`` deletes the ones written by the current run.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlake.folders import (
    get_broadcast_threshold,
    fits_broadcast,
    get_dir_size_bytes,
    glob_paths,
    delete_staging_dir,
)
from harvestlake.operators.conform import create_empty_df
from harvestlake.operators.ranges import (
    compute_bounding_boxes,
    build_range_filter,
    build_min_max_aggregates,
    build_complement_filters,
)
from harvestlake.operators.rows import union_all
from harvestlake.schemas import declare_schema
from harvestlake.storage.files import WRITE_OPTIONS, read_csv_with_known_header

FULL = "full"
CHANGES = "changes"
FOLDED = "folded"
COMPACTED = "compacted"
REMOVED = "removed"
GRACE_SECONDS = 24 * 3600
MAX_RANGE_ROWS = 2_000_000

_SCOPES = (FULL, CHANGES, FOLDED, COMPACTED)
_SNAPSHOT_SCOPES = (FULL, COMPACTED)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_FOLDER_PATTERN = re.compile(rf".*/({'|'.join(_SCOPES)})/version=(\d+)")


class Version(NamedTuple):
    """A table version, created by a single write."""

    number: int
    scope: str
    folder: str


def get_update_versions(versions: Sequence[Version]) -> list[Version]:
    """Return the change versions whose keys override rows of earlier ``versions``."""
    return [version for version in versions[1:] if version.scope == CHANGES]


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is overwritten in full. It reads as empty until the first write.

    Rows with the same ``partition_by`` and ``cluster_by`` values are co-located and sorted to
    enable data skipping. Adaptive query execution (AQE) sizes the files by splitting skewed keys
    and coalescing small partitions; range partitioning cannot split a single key and evaluates its
    input twice. ``sort_by`` adds a secondary sort within each file. With ``in_ranges``, files are
    range-partitioned on the full sort order, and the number of ranges scales with the data.

    ``after_write`` is called after each new version is committed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    in_ranges: bool = False
    after_write: Callable[[], None] | None = None
    _own: dict[Version, float] = field(default_factory=dict, init=False, compare=False)

    def replace(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the new files.

        If ``rebalance`` is false, there is no shuffle: each input partition writes its own files.
        """
        self._write(df.select(*self.schema.names), FULL, rebalance)
        return self.read()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        live_versions = self.live_versions()
        if not live_versions:
            return create_empty_df(self.spark, self.schema)
        if self.file_format == "csv":
            return read_csv_with_known_header(
                self.spark, [live_versions[0].folder], self.schema.names, self.schema
            )
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.load(live_versions[0].folder).select(*self.schema.names)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._list("/_SUCCESS")

    def live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the latest snapshot, its latest partial compaction and any subsequent changes."""
        snapshot, partial_compaction, changes = [], [], []
        for version in (
            v for v in self.versions() if as_of is None or v.number <= as_of
        ):
            if version.scope == CHANGES:
                changes.append(version)
            elif version.scope == FOLDED:
                partial_compaction, changes = [version], []
            else:
                snapshot = [version]
                partial_compaction = []
                changes = []
        return [*snapshot, *partial_compaction, *changes]

    def not_folded_away(self, versions: Sequence[Version]) -> str:
        """Build a SQL predicate that prunes partition copies superseded by a partial compaction."""
        partial_compactions = (
            version for version in versions if version.scope == FOLDED
        )
        predicates = (
            f"NOT (version < {v.number} AND {self._in_partitions_of([v])})"
            for v in partial_compactions
        )
        return " AND ".join(predicates) or "true"

    def superseded(self) -> list[str]:
        """List the directories of superseded and aborted writes, which new readers do not need."""
        live_versions = self.live_versions()
        latest_number = live_versions[-1].number if live_versions else 0
        return [
            v.folder
            for v in self._list()
            if v.number < latest_number and v not in live_versions
        ]

    def vacuum(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Delete versions that this instance wrote and then superseded over ``grace_seconds`` ago.

        The grace period lets active readers finish. Versions from other runs are never deleted.
        """
        cutoff_time = time.monotonic() - grace_seconds
        rewrites_past_grace = (
            v
            for v, written_at in self._own.items()
            if v.scope != CHANGES and written_at <= cutoff_time
        )
        cutoff_number = max(
            (version.number for version in rewrites_past_grace), default=0
        )
        retained_numbers = {
            version.number for version in self.live_versions(cutoff_number)
        }
        for version in [
            v
            for v in self._own
            if v.number < cutoff_number and v.number not in retained_numbers
        ]:
            delete_staging_dir(self.spark, version.folder)
            del self._own[version]

    def _list(self, marker: str = "") -> list[Version]:
        paths = glob_paths(
            self.spark, f"{self.path}/{{{','.join(_SCOPES)}}}/version=*{marker}"
        )
        matches = filter(None, map(_VERSION_FOLDER_PATTERN.match, paths))
        return sorted(Version(int(match[2]), match[1], match[0]) for match in matches)

    def _partitions(self, versions: Iterable[Version]) -> set[str]:
        """Return the top-level partition directory names (``column=value``) in ``versions``."""
        paths = (
            path for v in versions for path in glob_paths(self.spark, f"{v.folder}/*=*")
        )
        return {path.rpartition("/")[2] for path in paths}

    def _in_partitions_of(self, versions: Iterable[Version]) -> str:
        """Build a SQL predicate matching the partitions in ``versions``. Values must be numeric."""
        partition_names = sorted(self._partitions(versions))
        predicates = (
            name.replace("=", " <=> ").replace(_NULL_PARTITION, "NULL")
            for name in partition_names
        )
        return f"({' OR '.join(predicates) or 'false'})"

    def _write(
        self, df: DataFrame, scope: str, rebalance: bool = True, ranges: int = 1
    ) -> None:
        shuffle_cols = [*self.partition_by, *self.cluster_by]
        sort_cols = [*shuffle_cols, *self.sort_by]
        if rebalance and self.in_ranges:
            # AQE can coalesce the session's default range partitions, but never splits one.
            needs_more_partitions = ranges > int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            df = df.repartitionByRange(
                *([ranges] if needs_more_partitions else []), *sort_cols
            )
        elif (
            rebalance
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            df = df.hint("rebalance", *shuffle_cols)
        elif rebalance and self.cluster_by:
            df = df.repartition(*shuffle_cols)
        if sort_cols:
            df = df.sortWithinPartitions(sort_cols)
        next_number = max((version.number for version in self._list()), default=0) + 1
        version = Version(
            next_number, scope, f"{self.path}/{scope}/version={next_number}"
        )
        (
            df.write.format(self.file_format)
            .options(**WRITE_OPTIONS[self.file_format])
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .partitionBy(*self.partition_by)
            .save(version.folder)
        )
        self._own[version] = time.monotonic()
        if self.after_write:
            self.after_write()


@dataclass(frozen=True, kw_only=True)
class KeyedTable(SnapshotTable):
    """A merge-on-read Parquet or JSON table that supports upserts by key.

    A key may have many rows, and key comparison is null-safe. An upsert writes only its own rows;
    readers resolve each key to the latest version that contains it. Compaction runs once there are
    at least ``compact_after`` updates and their total size reaches that of the partitions to be
    rewritten, which bounds write amplification.

    ``key_bands`` specifies the integer keys that determine the file layout, in the format expected
    by ``build_range_filter``. When the updated keys are too large to broadcast, only rows in their
    ranges are shuffled.
    """

    keys: Sequence[str]
    key_bands: Mapping[str, int] | None = None
    compact_after: int = 8

    def upsert(self, df: DataFrame, rebalance: bool = True) -> None:
        """Replace all stored rows for the keys in ``df``. This operation is idempotent.

        A row whose optional ``removed`` column is true is a tombstone that deletes its key.
        See :meth:`replace` for ``rebalance``.
        """
        is_removed = F.col(REMOVED) if REMOVED in df.columns else F.lit(False)
        self._write(
            df.select(*self.schema.names, is_removed.alias(REMOVED)), CHANGES, rebalance
        )
        if self._updates_outweigh_their_partitions():
            self.fold_updates()
            self.vacuum()

    def read(self, as_of: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current rows, or the rows as of version ``as_of``.

        ``where`` is a predicate on the key columns. Passing it here also prunes the update scan.
        """
        entries_df = self.entries(self.live_versions(as_of), where)
        return entries_df.filter(~F.col(REMOVED)).drop(REMOVED)

    def entries(
        self, versions: Sequence[Version], where: Column | None = None
    ) -> DataFrame:
        """Return the latest rows or ``removed`` tombstone for each key in ``versions``."""
        key_filter = F.lit(True) if where is None else where
        if update_versions := get_update_versions(versions):
            earlier_df, latest_df, updates_df = (
                self.written(subset).filter(key_filter)
                for subset in (versions[:-1], versions[-1:], update_versions)
            )
            # The latest update cannot be superseded, so its rows skip the join.
            merged_df = union_all(
                self._not_overtaken(earlier_df, updates_df), latest_df
            )
        else:
            merged_df = self.written(versions).filter(key_filter)
        return merged_df.select(
            *self.schema.names, F.col(REMOVED).eqNullSafe(True).alias(REMOVED)
        )

    def written(self, versions: Sequence[Version]) -> DataFrame:
        """Read all rows and tombstones in ``versions``, superseded or not, with their ``version``.

        Partitions rewritten by a partial compaction in ``versions`` are skipped in older versions.
        """
        schema = declare_schema(self.schema, removed="bool", version="int")
        scans = [
            self.spark.read.load(
                folders, self.file_format, schema, basePath=f"{self.path}/{scope}"
            )
            for scope in _SCOPES
            if (
                folders := [
                    version.folder for version in versions if version.scope == scope
                ]
            )
        ]
        if not scans:
            return create_empty_df(self.spark, schema)
        return union_all(*scans).filter(self.not_folded_away(versions))

    def can_replay(self, after_version: int) -> bool:
        """Check that all updates after ``after_version`` and the rows they replaced still exist."""
        later_versions = [
            version for version in self.versions() if version.number > after_version
        ]
        if all(version.scope == CHANGES for version in later_versions):
            return True
        base_versions = [
            v for v in self.live_versions(after_version + 1) if v.scope != CHANGES
        ]
        start_number = (
            base_versions[-1].number
            if base_versions and base_versions[0].scope in _SNAPSHOT_SCOPES
            else 1
        )
        return {v.number for v in self._list()} >= set(
            range(start_number, later_versions[-1].number)
        )

    def compact(self) -> None:
        """Rewrite the table as one version with a few large files, so reads need no join."""
        self._rewrite(self.live_versions(), COMPACTED, F.lit(True))

    def fold_updates(self) -> None:
        """Compact only the partitions updated since the latest snapshot, without reading the rest.

        Falls back to :meth:`compact` if no partition can be skipped or the table is not partitioned
        by one of its ``key_bands``. Does nothing if there are no new updates.
        """
        live_versions = self.live_versions()
        if not get_update_versions(live_versions):
            return
        if self._untouched_folders(live_versions):
            self._rewrite(
                live_versions, FOLDED, F.expr(self._in_partitions_of(live_versions[1:]))
            )
        else:
            self.compact()

    def _rewrite(
        self, live_versions: Sequence[Version], scope: str, where: Column
    ) -> None:
        """Rewrite the current entries, with enough range partitions to limit each task's sort."""
        row_count = (
            self.written(live_versions).filter(where).count() if self.in_ranges else 0
        )
        self._write(
            self.entries(live_versions, where),
            scope,
            ranges=row_count // MAX_RANGE_ROWS + 1,
        )

    def _untouched_folders(self, live_versions: Sequence[Version]) -> list[str]:
        """List the latest snapshot's partition directories that a partial compaction would skip."""
        base_version, *later_versions = live_versions
        is_partitioned_by_key = self.partition_by and self.partition_by[0] in (
            self.key_bands or ()
        )
        if not is_partitioned_by_key or base_version.scope not in _SNAPSHOT_SCOPES:
            return []
        unchanged_partitions = self._partitions([base_version]) - self._partitions(
            later_versions
        )
        return [f"{base_version.folder}/{name}" for name in unchanged_partitions]

    def _not_overtaken(self, stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key has no later version in ``updates_df``."""
        latest_versions_df = updates_df.groupBy(*self.keys).agg(
            F.max("version").alias("version")
        )
        join_conditions = [
            F.col(f"stored.{k}").eqNullSafe(F.col(f"newest.{k}")) for k in self.keys
        ]
        join_conditions.append(F.col("stored.version") < F.col("newest.version"))

        def drop_superseded(df: DataFrame, join_strategy: str) -> DataFrame:
            hinted_df = latest_versions_df.hint(join_strategy).alias("newest")
            return df.alias("stored").join(hinted_df, join_conditions, "anti")

        if fits_broadcast(latest_versions_df):
            return drop_superseded(stored_df, "broadcast")
        bands = self.key_bands or {}
        key_bytes, *key_bounds = latest_versions_df.agg(
            self._key_bytes(), *build_min_max_aggregates(bands)
        ).first()
        if key_bytes <= get_broadcast_threshold(self.spark):
            return drop_superseded(stored_df, "broadcast")
        if not bands:
            return drop_superseded(stored_df, "merge")
        bounding_boxes = compute_bounding_boxes(
            updates_df, bands, dict(zip(bands, key_bounds))
        )
        unaffected_dfs = map(
            stored_df.where, build_complement_filters(bounding_boxes, bands)
        )
        return union_all(
            *unaffected_dfs,
            drop_superseded(
                stored_df.filter(build_range_filter(bounding_boxes)), "merge"
            ),
        )

    def _key_bytes(self) -> Column:
        """Build an aggregate for the keys' size in bytes; Spark's estimate counts all updated rows."""
        row_bytes = 8 * (len(self.keys) + 2) + F.octet_length(
            F.concat_ws("", *self.keys)
        )
        return F.zeroifnull(F.sum(row_bytes))

    def _updates_outweigh_their_partitions(self) -> bool:
        live_versions = self.live_versions()
        update_versions = get_update_versions(live_versions)
        if len(update_versions) < self.compact_after:
            return False
        base_bytes = self._bytes(
            version.folder
            for version in live_versions
            if version not in update_versions
        )
        rewrite_bytes = base_bytes - self._bytes(self._untouched_folders(live_versions))
        return (
            self._bytes(version.folder for version in update_versions) >= rewrite_bytes
        )

    def _bytes(self, folders: Iterable[str]) -> int:
        return sum(get_dir_size_bytes(self.spark, folder) for folder in folders)
