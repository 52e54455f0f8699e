"""Client and parsers for the energy API, which wraps its payloads in a ``response`` envelope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.functions.json_values import OBJECT, OBJECTS, json_number, json_text
from harvestlake.functions.request_paths import route_data_path, route_description_path
from harvestlake.operators.records import succeeded, with_json
from harvestlake.operators.rows import filter_not_null, get_top_n_per_group
from harvestlake.sources.http import ApiClient


def create_energy_client(base_url: str, **options) -> ApiClient:
    """Create a client for the energy API, which takes its API key as a query parameter."""
    return ApiClient(
        base_url, key_variable="ENERGY_API_KEY", key_parameter="api_key", **options
    )


def _fields() -> Column:
    return F.array_distinct(F.array_compact("requestedFields"))


def fetch_routes(requests: DataFrame, client: ApiClient) -> DataFrame:
    """Fetch the ``requestedFields`` of each ``route``, or its metadata if that column is null.

    If the requests include a ``responseId``, the result can be passed to ``route_metadata`` and
    ``selected_fields``.
    """
    route = F.col("route")
    path = F.when(
        F.col("requestedFields").isNull(), route_description_path(route)
    ).otherwise(route_data_path(route, _fields()))
    return client.fetch(requests.withColumn("requestPath", path))


def route_metadata(responses: DataFrame) -> DataFrame:
    """Parse each route's latest metadata response, ignoring responses without an envelope."""
    metadata_responses = succeeded(responses).filter(F.col("requestedFields").isNull())
    unwrapped = filter_not_null(
        with_json(metadata_responses, "about", OBJECT, ".response"), "about"
    )
    metadata = F.col("about")
    child_ids = F.transform(
        metadata["routes"].try_cast(OBJECTS), lambda child: json_text(child["id"])
    )
    fields = F.array_sort(F.map_keys(metadata["data"].try_cast(OBJECT)))
    routes = unwrapped.select(
        "route",
        "responseId",
        route_description_path(F.col("route")).alias("requestPath"),
        json_text(metadata["id"]).alias("routeId"),
        json_text(metadata["name"]).alias("routeName"),
        json_text(metadata["description"]).alias("description"),
        F.coalesce(F.array_compact(child_ids), F.array()).alias("childRoutes"),
        F.coalesce(fields, F.array()).alias("dataFields"),
    )
    return get_top_n_per_group(routes, ["route"], [F.desc("responseId")], 1).drop(
        "place"
    )


def selected_fields(responses: DataFrame) -> DataFrame:
    """Return one ``amount`` per record and requested field; null if withheld or missing."""
    data_responses = (
        succeeded(responses)
        .withColumn("fields", _fields())
        .filter(F.size("fields") > 0)
    )
    records = with_json(data_responses, "records", OBJECTS, ".response.data").select(
        "responseId",
        "fields",
        route_data_path(F.col("route"), F.col("fields")).alias("requestPath"),
        F.posexplode("records").alias("recordIndex", "record"),
    )
    record = F.col("record")
    return (
        filter_not_null(records, "record")
        .withColumn("fieldName", F.explode("fields"))
        .select(
            "responseId",
            F.col("recordIndex").cast("bigint"),
            "fieldName",
            "requestPath",
            json_text(record["period"]).alias("period"),
            json_text(record["area"]).alias("area"),
            json_number(record[F.col("fieldName")]).alias("amount"),
        )
    )
