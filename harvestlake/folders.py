"""Utilities for the cluster's shared file system and its staging directories."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from harvestlake.session import is_local

MAX_BROADCAST_KEYS = 2_000_000


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List files and directories matching a glob on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_dir_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_staging_root(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="harvestlake-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the staging root."""
    return f"{get_staging_root(spark)}/harvestlake/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[str]:
    """Yield a unique staging directory path and delete the directory on exit."""
    staging_dir = new_staging_path(spark, "staging")
    try:
        yield staging_dir
    finally:
        delete_staging_dir(spark, staging_dir)


def delete_staging_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller named and created earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, truncating its lineage.

    The result is computed only once, survives executor loss, and has a known size for planning
    subsequent joins. Files are written under ``staging_dir`` if it is given.
    """
    spark = df.sparkSession
    path = (
        f"{staging_dir}/{uuid.uuid4().hex}"
        if staging_dir
        else new_staging_path(spark, "table")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a file scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes that AQE uses when coalescing shuffle partitions."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def prepare_small_join_side(
    keys_df: DataFrame,
    staging_dir: str | None = None,
    max_rows: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Materialize and count a join's small side if its estimate exceeds the broadcast threshold.

    Spark estimates an aggregate's size from its input, so it would otherwise shuffle the large side
    before discovering that there are few keys. Conversely, keys compress so well that file size
    underestimates them, so a materialized result above ``max_rows`` gets a sort-merge join hint to
    prevent a broadcast.
    """
    if fits_broadcast(keys_df):
        return keys_df
    materialized_df = materialize(keys_df, staging_dir)
    return (
        materialized_df
        if materialized_df.count() <= max_rows
        else materialized_df.hint("merge")
    )
