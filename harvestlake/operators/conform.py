"""Conform loosely typed DataFrames to a target schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from harvestlake.functions.times import parse_time


def column(name: str) -> Column:
    """Return a column by its literal name, quoted so that dots are not read as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.range(0).select(*(_typed_null(field) for field in schema)).limit(0)


def _typed_null(field: StructField) -> Column:
    return F.lit(None).cast(field.dataType).alias(field.name)


def check_cast(converted: Column, source: Column, name: str) -> Column:
    """Alias ``converted`` as ``name``, failing the job if a non-null ``source`` became null."""
    error_message = F.concat(
        F.lit(f"Bad value in column {name}: "), source.cast("string")
    )
    return F.coalesce(
        converted, F.when(source.isNotNull(), F.raise_error(error_message))
    ).alias(name)


def _cast_field(field: StructField, target_type: DataType) -> Column:
    source = column(field.name)
    if field.dataType == target_type:
        return source
    if (field.dataType, target_type) == (StringType(), TimestampNTZType()):
        return check_cast(parse_time(source), source, field.name)
    converted = source.try_cast(target_type)
    types = {field.dataType, target_type}
    if not types & {StringType(), NullType()}:
        # Spark would otherwise truncate 12.5 to 12 and coerce true to 1.
        is_lossless = (converted.try_cast(field.dataType) == source) & (
            BooleanType() not in types
        )
        converted = F.when(is_lossless, converted)
    return check_cast(converted, source, field.name)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``schema``.

    Missing columns become typed nulls. An undeclared column raises immediately, and a value that
    cannot be safely cast fails the job. Timestamp strings must use ``yyyy-MM-ddTHH:mm:ss``.
    """
    undeclared = [name for name in df.columns if name not in schema.names]
    if undeclared:
        raise ValueError(f"Undeclared columns: {undeclared}")
    source_fields = {field.name: field for field in df.schema}
    return df.select(
        *(
            (
                _cast_field(source_fields[f.name], f.dataType)
                if f.name in source_fields
                else _typed_null(f)
            )
            for f in schema
        )
    )


def append_to_template(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema`` by name, filling missing columns with nulls and keeping extra columns."""
    typed_df = df.select(
        *(
            (
                _cast_field(f, schema[f.name].dataType)
                if f.name in schema.names
                else column(f.name)
            )
            for f in df.schema
        )
    )
    return create_empty_df(df.sparkSession, schema).unionByName(
        typed_df, allowMissingColumns=True
    )
