"""Schema-enforced reads and lossless writes for CSV, JSON and Parquet files."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from harvestlake.folders import (
    get_advisory_partition_bytes,
    estimate_size_bytes,
    glob_paths,
)
from harvestlake.operators.conform import check_cast, column, create_empty_df
from harvestlake.operators.rows import union_all
from harvestlake.schemas import EXPORTS, SLICE, declare_schema
from harvestlake.session import configure

# Spark's defaults would trim strings, backslash-escape quotes and truncate timestamps to millis.
_FULL_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": _FULL_TIME},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": _FULL_TIME,
    },
}
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_SLICE_BYTES_PER_TASK = 32 * 2**20
_SLICE_ROWS_PER_BATCH = 65_536
_SLICE_FILES_PER_BATCH = 256
_MIN_RANGE_BYTES = 2**20
_MIN_SLICES_PER_RANGE = 8


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a plain Parquet directory, or return an empty DataFrame if it does not exist yet."""
    if not glob_paths(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, missing_ok: bool = False
) -> DataFrame:
    """Read CSV files, matching schema columns to each file's header regardless of case or order.

    Extra columns are ignored. An empty field is null, while ``""`` is an empty string. A value that
    cannot be cast fails the job. With ``missing_ok``, a missing path returns an empty DataFrame.
    """
    if missing_ok and not glob_paths(spark, path):
        return create_empty_df(spark, schema)
    lines = (
        spark.read.text(path)
        .select("value", "_metadata.file_path")
        .where("value != ''")
    )
    numbered = lines.withColumn("line", F.monotonically_increasing_id())
    headers_df = numbered.groupBy("file_path").agg(
        F.min_by("value", "line").alias("header")
    )
    dfs = []
    for header, uris in (
        headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
    ):
        paths = [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", unquote(uri)) for uri in uris]
        dfs.append(
            read_csv_with_known_header(spark, paths, next(csv.reader([header])), schema)
        )
    if not dfs:
        raise ValueError(f"{path} has no header")
    return union_all(*dfs)


def read_csv_with_known_header(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str], schema: StructType
) -> DataFrame:
    """Like :func:`read_csv`, for files whose column names are known to be ``header``."""
    positions = {name.lower(): index for index, name in enumerate(header)}
    missing_columns = [name for name in schema.names if name.lower() not in positions]
    if missing_columns:
        raise ValueError(f"{paths[0]} lacks the columns {missing_columns}")
    string_schema = ", ".join(f"column{index} string" for index in range(len(header)))
    options = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\0"}
    raw_df = spark.read.csv(list(paths), string_schema, **options)
    return raw_df.select(
        *(
            _cast_text_field(raw_df[positions[field.name.lower()]], field)
            for field in schema
        )
    )


def _cast_text_field(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return text.alias(field.name)
    return check_cast(
        text.try_cast(field.dataType), F.nullif(text, F.lit("")), field.name
    )


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each contain one JSON array of records; numbers may be quoted.

    A malformed file, or a value that cannot be cast to its declared type, fails the job.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.schema(string_schema).json(
        path, multiLine=True, mode="FAILFAST"
    )
    return raw_df.select(
        *(_cast_text_field(column(field.name), field) for field in schema)
    )


def list_slice_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List files whose names match a glob. Files are opened only if ``content`` is read."""
    # Filtering one directory listing by name is much cheaper than resolving a glob file by file.
    directory, _, name_glob = pattern.rpartition("/")
    return configure(spark).read.load(
        directory or ".", "binaryFile", pathGlobFilter=name_glob
    )


def _with_slice_keys(files: DataFrame) -> DataFrame:
    """Parse slice keys from file names and coalesce the listing. The commodity may be null."""
    code = F.regexp_extract("path", r"_(-?\d+)_-?\d+\.parquet$", 1).try_cast("bigint")
    year = F.regexp_extract("path", r"_(-?\d+)\.parquet$", 1).cast("bigint")
    partitions_by_size = estimate_size_bytes(files) // _SLICE_BYTES_PER_TASK
    num_partitions = max(
        2 * files.sparkSession.sparkContext.defaultParallelism, partitions_by_size
    )
    return files.withColumns({"commodityCode": code, "marketYear": year}).coalesce(
        num_partitions
    )


def plan_slice_file_ranges(files: DataFrame) -> list[dict[str, int]]:
    """Group each year's listed files into task-sized commodity ranges without opening them.

    Each range has a ``rangeId``, a ``year``, and ``low`` and ``high`` commodity codes. Returns an
    empty list if a file name has no slice key, or a slice is large enough that range boundaries
    should be allowed within it.
    """
    spark = files.sparkSession
    bytes_per_task = estimate_size_bytes(files) // (
        2 * spark.sparkContext.defaultParallelism
    )
    range_bytes = min(
        max(bytes_per_task, _MIN_RANGE_BYTES), get_advisory_partition_bytes(spark)
    )
    code = F.col("commodityCode")
    year = F.col("marketYear")
    size = F.col("size")
    slices = _with_slice_keys(files).groupBy(*SLICE).agg(F.sum("length").alias("size"))
    window = Window.partitionBy(year).orderBy(code)
    cumulative_size = F.sum(size).over(window)
    starts_range = (cumulative_size == size) | (cumulative_size % range_bytes < size)
    is_eligible = (
        code.isNotNull()
        & year.isNotNull()
        & (size * _MIN_SLICES_PER_RANGE <= range_bytes)
    )
    flagged_df = slices.withColumns({"startsRange": starts_range, "fits": is_eligible})
    high = F.coalesce(
        F.try_subtract(F.lead(code).over(window), F.lit(1)), F.lit(2**63 - 1)
    )
    range_starts = (
        flagged_df.where("startsRange OR NOT fits").withColumn("high", high).collect()
    )
    if not all(row.fits for row in range_starts):
        return []
    return [
        {
            "rangeId": range_id,
            "year": row.marketYear,
            "low": row.commodityCode,
            "high": row.high,
        }
        for range_id, row in enumerate(range_starts)
    ]


def read_slice_files(
    spark: SparkSession, source: str | DataFrame, ranges: Sequence[dict[str, int]] = ()
) -> DataFrame:
    """Read export records stored as one Parquet file per slice, named ``*_<market year>.parquet``.

    Files written by pandas have nanosecond timestamps, which Spark's reader rejects, and their
    types vary by file, so tasks decode them with Arrow. Missing columns are null, extra columns are
    ignored, and a lossy cast fails the job. The files are small, so each task reads many and
    converts those with the same schema together.

    ``source`` is a glob pattern or its file listing. If ``ranges`` is the result of
    :func:`plan_slice_file_ranges` for that listing, each record also gets its file's ``rangeId``.
    """
    listing = list_slice_files(spark, source) if isinstance(source, str) else source
    files_df, key_columns, schema = _with_slice_keys(listing), ["marketYear"], EXPORTS
    if ranges:
        ranges_df = F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(list(ranges)))
        )
        join_condition = F.expr(
            "marketYear = year AND commodityCode BETWEEN low AND high"
        )
        files_df = files_df.join(ranges_df, join_condition, "left")
        key_columns, schema = [*key_columns, "rangeId"], declare_schema(
            EXPORTS, rangeId="int32"
        )
    arrow_schema = to_arrow_schema(schema)

    def cast_chunks(
        chunks: Iterable[tuple[pa.RecordBatch, list[int]]],
    ) -> Iterator[pa.RecordBatch]:
        by_schema = defaultdict(list)
        for chunk, keys in chunks:
            by_schema[chunk.schema.remove_metadata().serialize().to_pybytes()].append(
                (chunk, keys)
            )
        for schema_group in by_schema.values():
            batches, keys = zip(*schema_group)
            table = pa.Table.from_batches(batches).combine_chunks()
            arrays = dict(zip(table.column_names, table.columns))
            batch_indices = np.repeat(np.arange(len(batches)), list(map(len, batches)))
            for name, values in zip(key_columns, zip(*keys)):
                arrays[name] = pa.array(values).take(batch_indices)
            columns = [
                arrays.get(f.name, pa.nulls(len(table))).cast(f.type)
                for f in arrow_schema
            ]
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    def decode_files(
        file_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, buffered_rows = [], 0
        for content, *keys in (
            file for batch in file_batches for file in zip(*batch.columns)
        ):
            reader = pq.ParquetFile(
                pa.BufferReader(content.as_buffer()), pre_buffer=False
            )
            for chunk in reader.iter_batches(_SLICE_ROWS_PER_BATCH, use_threads=False):
                chunks.append((chunk, [key.as_py() for key in keys]))
                buffered_rows += len(chunk)
                if (
                    buffered_rows >= _SLICE_ROWS_PER_BATCH
                    or len(chunks) >= _SLICE_FILES_PER_BATCH
                ):
                    yield from cast_chunks(chunks)
                    chunks, buffered_rows = [], 0
        yield from cast_chunks(chunks)

    return files_df.select("content", *key_columns).mapInArrow(decode_files, schema)
