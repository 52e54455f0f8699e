"""Streaming job runner and shared sinks.

Each job stores its checkpoint in its lake and resumes from it on restart. An interrupted
micro-batch is replayed, which is safe because all sinks here are idempotent. No job uses a
watermark: the source revises weeks that are years old, and those revisions must not be dropped as
late data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from harvestlake.folders import materialize, prepare_small_join_side, staging_area
from harvestlake.operators.conform import create_empty_df
from harvestlake.operators.ranges import SLICE_BANDS, build_range_filter
from harvestlake.operators.releases import get_distinct_slices
from harvestlake.operators.rows import union_all, get_new_distinct_rows
from harvestlake.schemas import SLICE
from harvestlake.session import is_local, set_defaults
from harvestlake.storage.files import read_parquet_or_empty
from harvestlake.storage.lake import Lake

# Without watermarks, state grows with the data and must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. ``result()`` reads the job's output table."""

    lake: Lake
    name: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``.

        Unless the session config overrides it, state is stored in RocksDB, with one state store
        per core in local mode.
        """
        spark = self.lake.spark
        default_conf = dict(_STATE_SETTINGS)
        if is_local(spark):
            default_conf["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        applied_keys = set_defaults(spark, default_conf)
        try:
            checkpoint_path = self.lake.path(f"checkpoints/{self.name}")
            return self.writer.trigger(**trigger_options).start(
                checkpointLocation=checkpoint_path
            )
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def upsert_aggregate(
    lake: Lake, name: str, aggregate_df: DataFrame, keys: list[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregate, writing only each batch's changed groups."""
    table = lake.keyed(name, aggregate_df.schema, keys, sort_by=keys)
    writer = aggregate_df.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamJob(lake, name, writer.outputMode("update"), table.read)


@dataclass(frozen=True)
class SliceLog:
    """An append-only, deduplicated table whose files are range-partitioned by slice.

    Each batch scans only the ranges covering its slices, so its cost does not scale with the
    table's full history.
    """

    lake: Lake
    name: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return read_parquet_or_empty(
            self.lake.spark, self.lake.path(self.name), self.schema
        )

    def add_unseen(self, df: DataFrame, slices_df: DataFrame) -> DataFrame:
        """Append the new distinct rows of ``df`` and return the rows its slices already had.

        ``slices_df`` must contain every slice in ``df``.
        """
        existing_df = (
            self.read()
            .filter(build_range_filter(slices_df))
            .join(slices_df, list(SLICE), "semi")
        )
        range_cols = list(dict.fromkeys([*SLICE, *self.schema.names]))
        new_df = (
            get_new_distinct_rows(df, existing_df)
            .repartitionByRange(*range_cols)
            .sortWithinPartitions(*SLICE)
        )
        new_df.write.mode("append").parquet(self.lake.path(self.name))
        return existing_df


def recompute_affected_slices(
    lake: Lake,
    name: str,
    events_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that maintains ``transform(all events)``, for results late events can invalidate.

    Each batch appends its new events to a log, then recomputes and upserts the affected slices.
    ``transform`` must tolerate duplicate events.
    """
    event_log = SliceLog(lake, f"{name}_events", events_df.schema)
    result_schema = transform(create_empty_df(lake.spark, events_df.schema)).schema
    table = lake.keyed(name, result_schema, SLICE, sort_by=SLICE, key_bands=SLICE_BANDS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staging_area(lake.spark) as staging:
            incoming_df = materialize(batch_df, staging)
            existing_df = event_log.add_unseen(
                incoming_df,
                prepare_small_join_side(get_distinct_slices(incoming_df), staging),
            )
            table.upsert(transform(union_all(incoming_df, existing_df)))

    return StreamJob(
        lake, name, events_df.writeStream.foreachBatch(process_batch), table.read
    )
