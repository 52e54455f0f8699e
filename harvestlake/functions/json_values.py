"""Strict JSON parsing built on Spark's variant type.

Spark's casts are lenient: they coerce ``12.5`` to 12 and ``true`` to a string. These converters
return null unless a value matches the expected type, so callers can detect invalid data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from harvestlake.functions.times import parse_time

OBJECT = "map<string,variant>"
# Non-object elements become null when an array is parsed as this type.
OBJECTS = f"array<{OBJECT}>"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Maps the first four characters of a Spark type name to its JSON type.
_JSON_TYPE_BY_PREFIX = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if referenced repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json(text: Column, target_type: str = "variant", path: str = "") -> Column:
    """Parse ``text`` as JSON, optionally extracting a path such as ``.response`` or ``[0].unitId``.

    Returns null if the text is malformed or exceeds the parser's limits, or if the value is missing
    or cannot be cast to ``target_type``. Spark's parser ignores trailing content, so the text is
    parsed as the first element of an array. The second element must match a sentinel: the text's
    own hash, which the text cannot itself contain.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return bind(
        wrapped,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == sentinel,
            F.try_variant_get(parsed, f"$[0]{path}", target_type),
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_map = F.map_from_arrays(
        F.lit([*_JSON_TYPE_BY_PREFIX]), F.lit([*_JSON_TYPE_BY_PREFIX.values()])
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 4)]


def json_text(value: Column) -> Column:
    """Return the decoded value of a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer: digits with an optional minus sign."""
    spark_type = F.schema_of_variant(value)
    is_quoted_integer = (spark_type == "STRING") & value.cast("string").rlike(
        _INTEGER_PATTERN
    )
    return F.when(
        (spark_type == "BIGINT") | is_quoted_integer, value.try_cast("bigint")
    )


def json_number(value: Column) -> Column:
    """Parse a quoted or unquoted JSON number as a double."""
    is_numeric = (json_type(value) == "number") | json_text(value).rlike(
        _NUMBER_PATTERN
    )
    return F.when(is_numeric, value.try_cast("double"))


def json_boolean(value: Column) -> Column:
    """Parse an unquoted ``true`` or ``false`` as a boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_time(value: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` string as a timestamp."""
    return parse_time(value.cast("string"))


_CONVERTERS_BY_TYPE = {
    LongType(): json_integer,
    IntegerType(): lambda value: json_integer(value).try_cast("int"),
    DoubleType(): json_number,
    BooleanType(): json_boolean,
    StringType(): json_text,
    TimestampNTZType(): json_time,
}


def json_value(value: Column, data_type: DataType) -> Column:
    """Convert a JSON value to ``data_type``, returning null if it is invalid for that type."""
    return _CONVERTERS_BY_TYPE[data_type](value)
