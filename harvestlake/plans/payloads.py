"""Archive and parse raw source payloads, including those the strict load would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import prepare_small_join_side
from harvestlake.functions.json_values import OBJECTS
from harvestlake.operators.conform import append_to_template
from harvestlake.operators.records import (
    get_export_columns,
    succeeded,
    build_typed_record,
    get_undeclared_fields,
    validate_bodies,
    with_json,
)
from harvestlake.operators.rows import filter_not_null, get_latest_responses, union_all
from harvestlake.schemas import EXPORT_RECORD, EXPORTS, SLICE, declare_schema
from harvestlake.storage.lake import Lake
from harvestlake.storage.tables import KeyedTable

ARCHIVE = declare_schema(origin="str", section="str", archiveName="str", body="str")


def payload_archive(lake: Lake) -> KeyedTable:
    """Return the JSON Lines table of raw bodies, partitioned by endpoint or market year."""
    return lake.keyed(
        "payload_archive",
        ARCHIVE,
        ["origin", "section", "archiveName"],
        file_format="json",
        partition_by=["origin", "section"],
        sort_by=["archiveName"],
    )


def archive_payloads(
    lake: Lake, list_payloads: DataFrame, responses: DataFrame
) -> None:
    """Archive each list's latest poll and each slice's latest HTTP 200 response, byte for byte.

    Entries are upserted by name. Bodies that are not JSON arrays are skipped.
    """
    latest_polls_df = prepare_small_join_side(
        list_payloads.groupBy("endpoint").agg(F.max("polledAt").alias("polledAt"))
    )
    lists_df = list_payloads.join(
        latest_polls_df, ["endpoint", "polledAt"], "semi"
    ).select(
        F.lit("lookup").alias("origin"),
        F.col("endpoint").alias("section"),
        F.col("endpoint").alias("archiveName"),
        "body",
    )
    slices_df = get_latest_responses(succeeded(responses), SLICE).select(
        F.lit("slice").alias("origin"),
        F.col("marketYear").cast("string").alias("section"),
        F.concat_ws("_", *SLICE).alias("archiveName"),
        "body",
    )
    parsed_df = with_json(union_all(lists_df, slices_df), "elements", "array<struct<>>")
    payload_archive(lake).upsert(filter_not_null(parsed_df, "elements"))


def read_archived_list(lake: Lake, endpoint: str) -> DataFrame:
    """Read a list's archived response bodies, scanning only its endpoint's partition."""
    return _read_archive_entry(lake, "lookup", endpoint, endpoint)


def read_archived_slice(lake: Lake, commodity_code: int, market_year: int) -> DataFrame:
    """Read a slice's archived response body, scanning only its market year's partition."""
    return _read_archive_entry(
        lake, "slice", str(market_year), f"{commodity_code}_{market_year}"
    )


def _read_archive_entry(lake: Lake, origin: str, section: str, name: str) -> DataFrame:
    partition_filter = (F.col("origin") == origin) & (F.col("section") == section)
    entry_df = payload_archive(lake).read(
        where=partition_filter & (F.col("archiveName") == name)
    )
    return entry_df.select("body")


def build_archive_inventory(archive: DataFrame) -> DataFrame:
    """Count the JSON array elements in each archive entry and the total fields across them."""
    field_count = F.aggregate(
        F.array_compact("elements"),
        F.lit(0),
        lambda acc, element: acc + F.size(element),
    )
    return (
        with_json(archive, "elements", OBJECTS)
        .groupBy("origin", "archiveName")
        .agg(
            F.sum(F.size("elements")).alias("elementCount"),
            F.sum(field_count).alias("memberCount"),
        )
    )


def lenient_records(responses: DataFrame) -> DataFrame:
    """Parse every JSON object in each slice's latest HTTP 200 response into the exports schema.

    Values that don't match their declared type become null. Undeclared fields are listed in
    ``extraMembers`` and stored as JSON strings in the ``extraValues`` map.
    """
    latest_responses_df = get_latest_responses(succeeded(responses), SLICE).withColumn(
        "text", F.col("body")
    )
    invalid_body = F.when(F.isnotnull("fault"), F.col("text"))
    validated_df = validate_bodies(latest_responses_df, EXPORT_RECORD).withColumn(
        "body", invalid_body
    )
    typed_records = F.transform(
        "objects", lambda fields: build_typed_record(fields, EXPORT_RECORD)
    )
    extra_fields = F.transform(
        "objects", lambda fields: get_undeclared_fields(fields, EXPORT_RECORD)
    )
    exploded_df = (
        with_json(validated_df, "objects", OBJECTS)
        .select(
            *SLICE,
            F.coalesce("records", typed_records).alias("record"),
            extra_fields.alias("extra"),
        )
        .withColumn("extra", F.coalesce("extra", F.array()))
        .select(*SLICE, F.inline(F.arrays_zip("record", "extra")))
    )
    extra_field_names = F.array_join(F.array_sort(F.map_keys("extra")), ",")
    records_df = filter_not_null(exploded_df, "record").select(
        *get_export_columns("record"),
        F.when(F.size("extra") > 0, extra_field_names).alias("extraMembers"),
        F.transform_values("extra", lambda _, value: F.to_json(value)).alias(
            "extraValues"
        ),
    )
    return append_to_template(records_df, EXPORTS)
