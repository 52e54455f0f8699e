"""Log of raw API responses from live polls, retained for audits, history and streaming.

Both tables are plain, append-only Parquet directories with the names and schemas of the input
tables ``export_responses`` and ``lookup_payloads``, so a lake root works wherever those are read.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.schemas import SLICE, TABLE_SCHEMAS
from harvestlake.storage.files import read_parquet_or_empty

_REQUEST_KEYS = {"export_responses": SLICE, "lookup_payloads": ("endpoint",)}


@dataclass(frozen=True)
class ResponseLog:
    """The ``export_responses`` or ``lookup_payloads`` log table under a lake root."""

    spark: SparkSession
    root: str
    name: str

    @property
    def path(self) -> str:
        """The table's directory."""
        return f"{self.root}/{self.name}.parquet"

    def read(self) -> DataFrame:
        """Read all logged responses."""
        return read_parquet_or_empty(self.spark, self.path, TABLE_SCHEMAS[self.name])

    def next_id(self) -> int:
        """Return an ID greater than all logged IDs and any earlier timestamp-based IDs."""
        log_df = self.read()
        return (
            max(log_df.agg(F.max(log_df[0])).first()[0] or 0, time.time_ns() // 1000)
            + 1
        )

    def add(self, responses: DataFrame) -> None:
        """Append responses, skipping requests that are already logged for the same poll."""
        join_keys = [*_REQUEST_KEYS[self.name], "polledAt"]
        earliest = responses.agg(F.min("polledAt").cast("string")).first()[0]
        recent_df = self.read().filter(
            F.col("polledAt") >= F.lit(earliest).cast("timestamp_ntz")
        )
        new_df = responses.join(recent_df, join_keys, "anti").select(
            *TABLE_SCHEMAS[self.name].names
        )
        new_df.write.mode("append").parquet(self.path)
