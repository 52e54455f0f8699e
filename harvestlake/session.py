"""SparkSession helpers and the configuration that the jobs depend on."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_DEFAULT_SETTINGS = {
    # Response bodies can reach 1 MB, so Spark's default batch of 4096 rows would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for the library's jobs.

    Besides applying the required and default settings, this registers the package for pickling by
    value. Its Python functions are then serialized with each task, so executors do not need the
    package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    set_defaults(spark, _DEFAULT_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def create_cluster_session() -> SparkSession:
    """Create a session that takes its master and resource settings from ``spark-submit``.

    Unless already set, the advisory partition size is raised above Spark's default to produce
    larger output files.
    """
    builder = SparkSession.builder.appName("harvestlake").config(
        "spark.ui.enabled", "false"
    )
    spark = configure(builder.getOrCreate())
    set_defaults(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m"})
    return spark


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a local session sized for development and tests."""
    settings = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("harvestlake").master(f"local[{cores}]")
    return configure(builder.config(map=settings).getOrCreate())


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
