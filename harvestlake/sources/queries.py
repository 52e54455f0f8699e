"""Queries over recorded export and energy API responses in a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.folders import materialize
from harvestlake.operators.flatten import flatten_json
from harvestlake.sources import energy_service
from harvestlake.sources.export_service import replay_requests
from harvestlake.sources.tables import Tables


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final result of each slice request after up to three retries.

    Results are materialized with successful response bodies, so later actions make no more calls.
    """
    results_df = materialize(
        replay_requests(Tables(spark, data_dir)["export_responses"])
    )
    return results_df.withColumn(
        "bodyBytes", F.octet_length("body").cast("bigint")
    ).drop("body")


def energy_route_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest metadata for each energy route from its response envelope."""
    return energy_service.route_metadata(Tables(spark, data_dir)["energy_responses"])


def energy_selected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed amount per energy record and requested field."""
    return energy_service.selected_fields(
        Tables(spark, data_dir).for_parsing("energy_responses")
    )


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the energy responses into dot-separated JSON paths and values."""
    return flatten_json(
        Tables(spark, data_dir).for_parsing("energy_responses"), ["responseId"]
    )
