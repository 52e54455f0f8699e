"""Fallback parsing for well-formed JSON that exceeds the limits of Spark's parser.

Spark's parser limits nesting to 1,000 levels and rejects very long keys, numbers and strings. Such
payloads are rare, so they are parsed with Python's decoder on the executors.
"""

from __future__ import annotations

import json
import json.decoder
import json.scanner
import sys
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

# Shorter input cannot hit any of the parser's limits.
_MIN_OVERSIZED_LENGTH = 1000
_MAX_VARIANT_BYTES = 128 << 20
_MAX_VARIANT_DEPTH = 100
_MAX_INTEGER_LENGTH = 39


class JsonArray(list):
    """A decoded JSON array with its ``span`` in the source text."""

    span: slice


class JsonObject(dict):
    """A decoded JSON object with its ``span`` in the source text."""

    span: slice


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder that supports the format's four-byte offsets; PySpark's is limited to three."""

    def _get_integer_size(self, value: int) -> int:
        return max((value.bit_length() + 7) // 8, 1)


def decode_unbounded_json(text: str) -> Any:
    """Decode JSON of any depth and length, raising ``ValueError`` if it is malformed."""

    def track_span(parse_fn, container_cls):
        def parse_container(text_and_start, *args):
            members, end = parse_fn(text_and_start, *args)
            value = container_cls(members)
            value.span = slice(text_and_start[1] - 1, end)
            return value, end

        return parse_container

    def parse_number(token: str) -> int | float:
        if not token.isascii() or token.lstrip("-").isalpha():
            raise ValueError(f"{token} is not a JSON number")
        is_integer = token.lstrip("-").isdigit() and len(token) <= _MAX_INTEGER_LENGTH
        return int(token) if is_integer else float(token)

    decoder = json.JSONDecoder(
        parse_int=parse_number, parse_float=parse_number, parse_constant=parse_number
    )
    decoder.parse_array = track_span(json.decoder.JSONArray, JsonArray)
    decoder.parse_object = track_span(json.decoder.JSONObject, JsonObject)
    # Unlike the C scanner, the pure-Python scanner supports nesting up to the recursion limit.
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 3 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def parse_oversized_json(text: Column) -> Column:
    """Parse JSON rejected by Spark's parser into a variant, returning null if it is malformed.

    Containers nested more than 100 levels deep are kept as raw JSON strings. A document exceeding
    the 128 MB variant size limit fails the job.
    """

    def limit_depth(value: Any, source: str, remaining_depth: int) -> Any:
        if not isinstance(value, (dict, list)):
            return value
        if not remaining_depth:
            return source[value.span]
        if isinstance(value, list):
            return [
                limit_depth(element, source, remaining_depth - 1) for element in value
            ]
        return {
            key: limit_depth(member, source, remaining_depth - 1)
            for key, member in value.items()
        }

    def encode_variant(source: str | None) -> tuple[bytes, bytes] | None:
        if source is None:
            return None
        try:
            document = decode_unbounded_json(source)
        except ValueError:
            return None
        shallow_json = json.dumps(
            limit_depth(document, source, _MAX_VARIANT_DEPTH), ensure_ascii=False
        )
        return _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(
            shallow_json.encode(errors="replace").decode()
        )

    def encode_variant_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_variant, batch.to_pylist()), to_arrow_type(VariantType())
        )

    candidate_text = F.when(F.octet_length(text) >= _MIN_OVERSIZED_LENGTH, text)
    return F.arrow_udf(encode_variant_batch, VariantType())(candidate_text)
