"""Parse JSON response bodies into typed records and validate them against a schema.

A body is valid if it is a well-formed array of objects containing only schema fields, each null or
of its declared type. Missing fields are null, and duplicate keys take the last value.
A response is valid if its status is 200 and its body is valid. A single error rejects the whole
body. Validation runs within each body's row, so it needs no shuffle.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlake.functions.json_values import OBJECTS, bind, json_value, parse_json
from harvestlake.functions.outsized_json import parse_oversized_json
from harvestlake.functions.plain_json import parse_simple_records
from harvestlake.functions.request_paths import LIST_ENDPOINTS
from harvestlake.operators.rows import union_all
from harvestlake.schemas import EXPORT_RECORD, EXPORTS, SLICE, TABLE_SCHEMAS
from harvestlake.session import configure

BAD_STATUS = "bad_status"
NOT_AN_ARRAY = "not_an_array"
NOT_AN_OBJECT = "not_an_object"
UNDECLARED = "undeclared"
BAD_VALUE = "bad_value"


def succeeded(responses: DataFrame) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return responses.filter(F.col("status") == 200)


def _with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    # With a plain projection, predicate pushdown would repeat the parsing in every downstream filter.
    configure(df.sparkSession)
    return df.select("*", F.inline(F.array(struct_col)))


def with_variant_document(df: DataFrame) -> DataFrame:
    """Parse ``body`` into the variant column ``document``, or null if Spark's parser rejects it."""
    return _with_fields(df, F.struct(parse_json(F.col("body")).alias("document")))


def with_json(
    df: DataFrame, output_col: str, data_type: str, path: str = ""
) -> DataFrame:
    """Extract the value at ``path`` in ``body`` into ``output_col``; see :func:`parse_json`.

    Bodies that exceed the limits of Spark's parser are handled by a fallback parser.
    """
    unparsed_body = F.when(F.col("document").isNull(), F.col("body"))
    document = F.coalesce("document", parse_oversized_json(unparsed_body))
    value = F.try_variant_get(document, f"${path}", data_type).alias(output_col)
    return _with_fields(with_variant_document(df), F.struct(value)).drop("document")


def build_typed_record(json_object: Column, schema: StructType) -> Column:
    """Convert a JSON object to a struct matching ``schema``, setting invalid values to null."""
    typed_fields = (
        json_value(json_object[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return F.when(json_object.isNotNull(), F.struct(*typed_fields))


def get_undeclared_fields(json_object: Column, schema: StructType) -> Column:
    """Return the fields of a JSON object that are not in ``schema`` (case-sensitive)."""
    return F.map_filter(json_object, lambda name, _: ~name.isin(schema.names))


def _detect_record_fault(
    json_object: Column, record: Column, schema: StructType
) -> Column:
    valid_field_count = sum(
        (record[name].isNotNull() | F.is_variant_null(json_object[name])).cast("int")
        for name in schema.names
    )
    return (
        F.when(json_object.isNull(), NOT_AN_OBJECT)
        .when(F.size(json_object) == valid_field_count, None)
        .when(F.size(get_undeclared_fields(json_object, schema)) > 0, UNDECLARED)
        .otherwise(BAD_VALUE)
    )


@lru_cache(maxsize=32)
def _build_validation_expr(schema: StructType, _context: SparkContext) -> Column:
    """Build ``records`` and ``fault`` from ``body``. This large expression is cached per context."""

    def build_result(records: Column, fault: Column) -> Column:
        return F.struct(records.alias("records"), fault.alias("fault"))

    def validate_records(json_objects: Column, records: Column) -> Column:
        faults = F.zip_with(
            json_objects,
            records,
            lambda obj, record: _detect_record_fault(obj, record, schema),
        )
        fault = F.when(json_objects.isNull(), NOT_AN_ARRAY).otherwise(
            F.array_min(faults)
        )
        return build_result(records, fault)

    def cast_and_validate(json_objects: Column) -> Column:
        records = F.transform(json_objects, lambda obj: build_typed_record(obj, schema))
        return bind(
            records, lambda typed_records: validate_records(json_objects, typed_records)
        )

    body = F.col("body")
    fallback_result = bind(parse_json(body, OBJECTS), cast_and_validate)
    return bind(
        parse_simple_records(body, schema),
        lambda simple_records: F.when(
            simple_records.isNull(), fallback_result
        ).otherwise(build_result(simple_records, F.lit(None))),
    )


def validate_bodies(df: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``body`` with typed ``records`` and a ``fault`` code, which is null for valid bodies.

    For an array that fails validation, invalid values and elements are null in ``records``.
    """
    return _with_fields(
        df, _build_validation_expr(schema, df.sparkSession.sparkContext)
    ).drop("body")


def validate_responses(
    responses: DataFrame, success_condition: Column | None = None
) -> DataFrame:
    """Validate slice responses; ``fault`` is null if and only if the response is valid.

    ``success_condition`` overrides the default check for status 200.
    """
    is_success = (
        F.col("status") == 200 if success_condition is None else success_condition
    )
    fault = F.when(is_success, F.col("fault")).otherwise(BAD_STATUS)
    return validate_bodies(responses, EXPORT_RECORD).withColumn("fault", fault)


def validate_list(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Validate one endpoint's payloads against the schema of its target table."""
    schema = TABLE_SCHEMAS[LIST_ENDPOINTS[endpoint]]
    return validate_bodies(payloads.filter(F.col("endpoint") == endpoint), schema)


def validate_list_payloads(payloads: DataFrame) -> DataFrame:
    """Validate the payloads of all list endpoints, replacing ``body`` with ``fault``."""
    return union_all(
        *(
            validate_list(payloads, endpoint).drop("records")
            for endpoint in LIST_ENDPOINTS
        )
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(F.col("fault").isNull())


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the valid responses, replacing ``body`` with the parsed ``records``."""
    return filter_valid_rows(validate_bodies(succeeded(responses), EXPORT_RECORD))


def get_export_columns(record_col: str) -> list[str]:
    """Return the export columns: slice keys from the request, all others from ``record_col``."""
    return [name if name in SLICE else f"{record_col}.{name}" for name in EXPORTS.names]


def explode_export_records(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode validated responses into one export row per record, appending ``extra_cols``."""
    return responses.select(
        *SLICE, *extra_cols, F.explode("records").alias("record")
    ).select(*get_export_columns("record"), *extra_cols)
