"""Audits of raw API response payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlake.functions.json_values import OBJECTS, json_type, json_time, json_value
from harvestlake.functions.plain_json import parse_simple_records
from harvestlake.operators.records import (
    BAD_VALUE,
    NOT_AN_ARRAY,
    NOT_AN_OBJECT,
    UNDECLARED,
    succeeded,
    with_json,
)
from harvestlake.operators.rows import (
    filter_not_null,
    join_null_safe,
    filter_responses_by_id,
)
from harvestlake.schemas import EXPORT_RECORD, EXPORT_RESPONSES, SLICE
from harvestlake.storage.lake import Lake


def _matches_declared_type(
    field_name: Column, value: Column, schema: StructType
) -> Column:
    is_valid = F.when(F.is_variant_null(value), True)
    for data_type in dict.fromkeys(field.dataType for field in schema):
        names = [field.name for field in schema if field.dataType == data_type]
        is_valid = is_valid.when(
            field_name.isin(names), json_value(value, data_type).isNotNull()
        )
    return is_valid


def payload_violations(responses: DataFrame) -> DataFrame:
    """Return one finding per invalid body, record or field in the HTTP 200 slice responses."""
    # Bodies accepted by the simple parser have no violations, so skip exploding them.
    is_simple = parse_simple_records(F.col("body"), EXPORT_RECORD).isNotNull()
    candidates = succeeded(responses).withColumn(
        "body", F.when(is_simple, "[]").otherwise(F.col("body"))
    )
    parsed = with_json(candidates, "objects", OBJECTS)
    id_cols = ["responseId", *SLICE]
    fields = (
        parsed.filter(F.isnull("objects") | (F.size("objects") > 0))
        .select(*id_cols, F.posexplode_outer("objects").alias("recordIndex", "members"))
        .filter(F.isnull("members") | (F.size("members") > 0))
        .select(
            *id_cols,
            "recordIndex",
            F.explode_outer("members").alias("memberName", "value"),
        )
    )
    record_index = F.col("recordIndex")
    field_name = F.col("memberName")
    reason = (
        F.when(record_index.isNull(), NOT_AN_ARRAY)
        .when(field_name.isNull(), NOT_AN_OBJECT)
        .when(~field_name.isin(EXPORT_RECORD.names), UNDECLARED)
        .when(
            ~_matches_declared_type(field_name, F.col("value"), EXPORT_RECORD),
            BAD_VALUE,
        )
    )
    findings = fields.select(
        *id_cols, record_index.cast("bigint"), field_name, reason.alias("reason")
    )
    return filter_not_null(findings, "reason")


def quarantine_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Write invalid responses and their findings to quarantine, and return the findings."""
    violations = payload_violations(responses)
    findings = lake.snapshot("quarantine_findings", violations.schema).replace(
        violations
    )
    rejected = filter_responses_by_id(
        responses, findings.select("responseId").distinct()
    )
    lake.snapshot("quarantine_responses", EXPORT_RESPONSES).replace(rejected)
    return findings


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the fields and JSON types seen in each poll, and whether each field is in the schema."""
    id_cols = ["polledAt", "responseId"]
    return (
        with_json(succeeded(responses), "objects", OBJECTS)
        .select(*id_cols, F.explode("objects").alias("members"))
        .select(*id_cols, F.explode("members").alias("memberName", "value"))
        .groupBy("polledAt", "memberName", json_type(F.col("value")).alias("kind"))
        .agg(
            F.count("*").alias("recordCount"),
            F.count_distinct("responseId").alias("responseCount"),
        )
        .withColumn("declared", F.col("memberName").isin(EXPORT_RECORD.names))
    )


def audit_release_dates(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare the release date in each response's first record with the release catalog."""
    payload_dates = with_json(
        succeeded(responses), "stated", "variant", "[0].dataReleaseDate"
    ).select("responseId", *SLICE, json_time(F.col("stated")).alias("dataReleaseDate"))
    catalog_dates = catalog.groupBy(*SLICE).agg(
        F.max("releaseTimeStamp").alias("catalogTime")
    )
    joined = join_null_safe(payload_dates, catalog_dates, SLICE, "left")
    return joined.withColumn(
        "matchesCatalog", F.col("dataReleaseDate") == F.col("catalogTime")
    )
