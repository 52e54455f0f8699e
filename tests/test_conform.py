"""Tests for declaring schemas and conforming DataFrames to them."""

import pytest

from harvestlake.operators.conform import (
    append_to_template,
    conform_schema,
    create_empty_df,
)
from harvestlake.operators.flatten import flatten_structs
from harvestlake.schemas import schema_from_spec
from tests.support import assert_rows_equal, week

SCHEMA = schema_from_spec(
    {"code": "Int64", "name": "str", "seen": "datetime", "price": "float64"}
)
EXPECTED_DTYPES = [
    ("code", "bigint"),
    ("name", "string"),
    ("seen", "timestamp_ntz"),
    ("price", "double"),
]


def test_rejects_unknown_type():
    with pytest.raises(ValueError, match="money"):
        schema_from_spec({"price": "money"})


def test_empty_df_has_declared_types(spark):
    df = create_empty_df(spark, SCHEMA)
    assert df.dtypes == EXPECTED_DTYPES and df.isEmpty()


def test_conform_casts_reorders_and_adds_missing_columns(spark):
    rows = [("2023-01-05T00:00:00", "7", 12), (None, None, None)]
    raw_df = spark.createDataFrame(rows, "seen string, code string, name int")
    conformed_df = conform_schema(raw_df, SCHEMA)
    assert conformed_df.dtypes == EXPECTED_DTYPES
    assert_rows_equal(conformed_df, [(7, "12", week(0), None), (None,) * 4])


UNPARSABLE_STRINGS = [("code", "1,204"), ("seen", "2023-01-05"), ("price", "")]
LOSSY_CAST_CASES = [("code", 12.5), ("code", True), ("price", 2**53 + 1)]


def test_casts_integral_double_to_integer(spark):
    conformed_df = conform_schema(
        spark.sql("SELECT 12D AS code, NULL AS price"), SCHEMA
    )
    assert_rows_equal(conformed_df, [(12, None, None, None)])


@pytest.mark.parametrize("name, value", UNPARSABLE_STRINGS + LOSSY_CAST_CASES)
def test_invalid_or_lossy_cast_raises(spark, name, value):
    with pytest.raises(Exception, match=f"Bad value in column {name}"):
        conform_schema(spark.createDataFrame([(value,)], [name]), SCHEMA).collect()


def test_undeclared_column_is_rejected_by_conform_but_kept_by_append(spark):
    df = spark.createDataFrame([("7", "x"), ("7", "x")], ["code", "a.b"])
    with pytest.raises(ValueError, match="a.b"):
        conform_schema(df, SCHEMA)
    appended_df = append_to_template(df, SCHEMA)
    assert appended_df.dtypes == [*EXPECTED_DTYPES, ("a.b", "string")]
    assert_rows_equal(appended_df, [(7, None, None, None, "x")] * 2)


def test_flattens_structs_into_dotted_columns(spark):
    schema = "n int, response struct<id: string, data: array<int>, span: struct<`to.year`: int>>"
    flat_df = flatten_structs(
        spark.createDataFrame([(1, ("a", [1], (2,))), (2, None)], schema)
    )
    assert flat_df.columns == [
        "n",
        "response.id",
        "response.data",
        "response.span.to.year",
    ]
    assert_rows_equal(flat_df, [(1, "a", [1], 2), (2, None, None, None)])
