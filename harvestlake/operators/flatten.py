"""Flatten nested data into columns when the schema is known, or into rows when it is not."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from harvestlake.folders import materialize
from harvestlake.functions.json_values import OBJECT, json_type
from harvestlake.functions.outsized_json import decode_unbounded_json
from harvestlake.operators.conform import column
from harvestlake.operators.records import with_variant_document
from harvestlake.operators.rows import filter_not_null, union_all

_NATIVE_LEVELS = 6
_LEAF_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "textValue": pa.string(),
        "numberValue": pa.float64(),
        "arrayLength": pa.int64(),
        "arrayJson": pa.string(),
    }
)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten structs into columns with dot-separated names. Arrays are not exploded."""

    def iter_leaf_columns(
        value: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_columns(
                    value[field.name], f"{name}.{field.name}", field.dataType
                )
        else:
            yield value.alias(name)

    return df.select(
        [
            c
            for f in df.schema
            for c in iter_leaf_columns(column(f.name), f.name, f.dataType)
        ]
    )


def flatten_json(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Flatten each JSON object in ``body`` into one row per non-object field, at any depth.

    ``path`` is the dot-separated field path. Scalars go in ``textValue`` or ``numberValue``,
    depending on ``kind``. Arrays are not exploded and populate ``arrayLength`` and ``arrayJson``.
    Spark flattens the first few levels natively. Deeper objects, and bodies that its parser
    rejects, fall back to a Python parser with no depth or length limit.
    """
    flattened_df = materialize(_flatten_native_levels(df, key_cols))
    leaves_df = flattened_df.filter(F.col("kind") != "object").drop("body")
    fallback_df = filter_not_null(flattened_df, "body").select(
        *key_cols, "path", "body"
    )
    if fallback_df.isEmpty():
        return leaves_df
    return union_all(
        leaves_df, fallback_df.mapInArrow(_flatten_remaining_levels, leaves_df.schema)
    )


def _flatten_native_levels(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    value = F.col("value")
    members = F.col("members")
    document = F.col("document")
    flattened_df = with_variant_document(df).select(
        *key_cols,
        F.lit(None).cast("string").alias("path"),
        F.when(document.isNull(), F.col("body")).alias("body"),
        F.lit(None).cast("variant").alias("value"),
        document.try_cast(OBJECT).alias("members"),
    )
    for _ in range(_NATIVE_LEVELS):
        flattened_df = (
            flattened_df.filter(members.isNull() | (F.size(members) > 0))
            .select(
                *key_cols,
                "path",
                "body",
                value,
                F.explode_outer(members).alias("name", "inner"),
            )
            .select(
                *key_cols,
                F.coalesce(F.concat("path", F.lit("."), "name"), "name", "path").alias(
                    "path"
                ),
                "body",
                F.coalesce("inner", value).alias("value"),
                F.col("inner").try_cast(OBJECT).alias("members"),
            )
        )
    kind = F.col("kind")
    return flattened_df.withColumn("kind", json_type(value)).select(
        *key_cols,
        "path",
        kind,
        F.when(kind.isin("string", "boolean"), value.cast("string")).alias("textValue"),
        F.when(kind == "number", value.try_cast("double")).alias("numberValue"),
        F.array_size(value.try_cast("array<variant>"))
        .cast("bigint")
        .alias("arrayLength"),
        F.when(kind == "array", value.cast("string")).alias("arrayJson"),
        F.when(kind == "object", value.cast("string"))
        .otherwise(F.col("body"))
        .alias("body"),
    )


def _flatten_remaining_levels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, (path, body) in enumerate(zip(batch["path"], batch["body"])):
            if leaves := list(_iter_leaves(path.as_py(), body.as_py())):
                key_batch = batch.drop_columns(["path", "body"]).take(
                    [row_index] * len(leaves)
                )
                leaf_batch = pa.RecordBatch.from_pylist(leaves, _LEAF_SCHEMA)
                names = key_batch.column_names + leaf_batch.column_names
                yield pa.record_batch(key_batch.columns + leaf_batch.columns, names)


def _iter_leaves(prefix: str | None, body: str) -> Iterator[dict]:
    try:
        document = decode_unbounded_json(body)
    except ValueError:
        return
    stack = [(prefix, document)] if isinstance(document, dict) else []
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            path = name if prefix is None else f"{prefix}.{name}"
            if isinstance(value, dict):
                stack.append((path, value))
            else:
                yield {
                    "path": path.encode(errors="replace"),
                    **_describe_value(value, body),
                }


def _describe_value(value: object, body: str) -> dict:
    if isinstance(value, list):
        return {
            "kind": "array",
            "arrayLength": len(value),
            "arrayJson": body[value.span],
        }
    if isinstance(value, bool):
        return {"kind": "boolean", "textValue": str(value).lower()}
    if isinstance(value, str):
        return {"kind": "string", "textValue": value.encode(errors="replace")}
    return (
        {"kind": "null"}
        if value is None
        else {"kind": "number", "numberValue": float(value)}
    )
