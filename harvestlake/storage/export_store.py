"""Storage for export records, with support for overwriting individual slices."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.operators.ranges import SLICE_BANDS, build_range_filter
from harvestlake.operators.records import get_export_columns
from harvestlake.schemas import EXPORTS, LANE, SLICE, WEEK, declare_schema
from harvestlake.storage.tables import REMOVED, KeyedTable

SOURCED_EXPORTS = declare_schema(EXPORTS, responseId="int")
BY_YEAR_AND_LANE = {
    "partition_by": ("marketYear",),
    "sort_by": (*LANE, WEEK),
    "in_ranges": True,
}


class ExportStore:
    """Export records in Parquet, partitioned by market year with one file per commodity range.

    A slice has a few hundred rows, so partitioning by slice would create millions of small files.
    Slice reads instead use partition pruning on the year, then Parquet statistics. A range may end
    within a commodity, so a very large one is split. Each row stores its source response ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        after_write: Callable[[], None] | None = None,
    ) -> None:
        layout = {"keys": SLICE, "key_bands": SLICE_BANDS, **BY_YEAR_AND_LANE}
        self.table = KeyedTable(
            spark, path, SOURCED_EXPORTS, after_write=after_write, **layout
        )

    def replace(self, records: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the store with externally loaded records.

        ``rebalance`` is unnecessary if the records are already range-partitioned by slice.
        """
        exports_df = records.withColumn("responseId", F.lit(None).cast("bigint"))
        self.table.replace(exports_df, rebalance)

    def replace_slices(self, responses: DataFrame) -> None:
        """Atomically upsert valid responses, at most one per slice. Empty ones clear the slice."""
        records = responses.select(
            *SLICE, "responseId", F.explode_outer("records").alias("record")
        )
        tombstone = F.isnull("record").alias(REMOVED)
        self.table.upsert(
            records.select(*get_export_columns("record"), "responseId", tombstone)
        )

    def read(self, as_of: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current or ``as_of`` version, optionally filtering slices with ``where``."""
        return self.table.read(as_of, where).drop("responseId")

    def read_slices(self, slices: DataFrame | Iterable[tuple[int, int]]) -> DataFrame:
        """Read the records of slices given as a DataFrame or as (commodity, market year) pairs."""
        if isinstance(slices, DataFrame):
            pruned_df = self.read(where=build_range_filter(slices))
            return pruned_df.join(slices, list(SLICE), "semi").select(*EXPORTS.names)
        codes_by_year = defaultdict(list)
        for code, year in slices:
            codes_by_year[year].append(code)
        predicates = (
            (F.col("marketYear") == year) & F.col("commodityCode").isin(codes)
            for year, codes in codes_by_year.items()
        )
        return self.read(where=reduce(or_, predicates, F.lit(False)))

    def loaded_responses(self, where: Column | None = None) -> DataFrame:
        """Return each slice's latest loaded response as ``loadedId``, including empty responses."""
        lineage_df = self.table.written(self.table.live_versions()).filter(
            F.isnotnull("responseId")
        )
        filtered_df = lineage_df if where is None else lineage_df.filter(where)
        return filtered_df.groupBy(*SLICE).agg(F.max("responseId").alias("loadedId"))

    def compact(self) -> None:
        """Compact the store into a few large files. Readers use the old files until it finishes."""
        self.table.compact()

    def fold_updates(self) -> None:
        """Compact only the market years with replaced slices. Closed years are not rewritten."""
        self.table.fold_updates()
