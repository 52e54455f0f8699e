"""Fast path for parsing JSON arrays of simple records, which covers nearly all input.

Simple records contain only schema fields, with unquoted integers and well-formed timestamps. A
single regex validates them, so Spark's typed JSON parser cannot apply any lenient coercion. This is
three times as fast as validating each field as a variant.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from harvestlake.functions.times import ISO_SECONDS

# All quantifiers are possessive, so matching runs in linear time without growing the stack.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_VALUE_PATTERNS_BY_TYPE = {
    LongType(): r"-?[0-9]++",
    TimestampNTZType(): f'"{ISO_SECONDS}"',
    StringType(): r'"(?:[^"\\]++|\\.)*+"',
}


def _build_records_pattern(schema: StructType) -> str:
    field_patterns = []
    for data_type, value_pattern in _VALUE_PATTERNS_BY_TYPE.items():
        if names := [
            re.escape(field.name) for field in schema if field.dataType == data_type
        ]:
            field_patterns.append(
                f'"(?:{"|".join(names)})"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{value_pattern}|null)'
            )

    def build_container_pattern(opening: str, item_pattern: str, closing: str) -> str:
        return rf"\{opening}{_WHITESPACE_PATTERN}(?:(?:{item_pattern}){_WHITESPACE_PATTERN},?+{_WHITESPACE_PATTERN})*+\{closing}"

    array_pattern = build_container_pattern(
        "[", build_container_pattern("{", "|".join(field_patterns), "}"), "]"
    )
    return rf"\A{_WHITESPACE_PATTERN}{array_pattern}{_WHITESPACE_PATTERN}\z"


def parse_simple_records(text: Column, schema: StructType) -> Column:
    """Parse a valid JSON array of simple records using ``schema``.

    A null result only means that the fast path does not apply; the input may still be valid.
    """
    envelope_schema = (
        StructType().add("records", ArrayType(schema)).add("corrupt", StringType())
    )
    parsed = F.from_json(
        F.concat(F.lit('{"records":'), text, F.lit("}")),
        envelope_schema,
        {"columnNameOfCorruptRecord": "corrupt"},
    )
    valid_results = F.filter(F.array(parsed), lambda result: result["corrupt"].isNull())
    return F.when(
        text.rlike(_build_records_pattern(schema)), F.get(valid_results, 0)["records"]
    )
