"""Read a directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from harvestlake.folders import glob_paths
from harvestlake.operators.conform import create_empty_df
from harvestlake.operators.labels import Lookups
from harvestlake.operators.skew import spread
from harvestlake.schemas import TABLE_SCHEMAS
from harvestlake.session import configure
from harvestlake.storage.lake import Lake


class Tables(Mapping[str, DataFrame]):
    """Reads input tables with their declared schemas: ``Tables(spark, folder)["exports"]``.

    If ``folder`` is a lake root, the lake's current source tables are used as the input.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch
        lake = Lake(spark, self.folder)
        self._in_lake = lake.sources() if lake.exports.table.versions() else {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._in_lake:
            return self._in_lake[name].read()
        path = f"{self.folder}/{name}.parquet"
        schema = TABLE_SCHEMAS[name]
        # The state table does not exist before the first load, so treat it as empty.
        if name == "release_state" and not glob_paths(self.spark, path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table of JSON bodies with enough partitions to parse them on all cores."""
        return spread(self[name])

    def lookups(self) -> Lookups:
        """Return the four lookup tables used to enrich export records."""
        return Lookups(
            self["commodities"], self["countries"], self["regions"], self["units"]
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and new files, up to ``files_per_batch`` per micro-batch."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source accepts a single file only if the path is a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
