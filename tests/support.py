"""Helpers for building test tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from harvestlake.schemas import TABLE_SCHEMAS

FIRST_WEEK = datetime(2023, 1, 5)
POLL_TIME = datetime(2024, 11, 21, 9)


def week(offset):
    return FIRST_WEEK + timedelta(weeks=offset)


def record(commodity=101, country=10, when=0, shipped=1, year=2023, **overrides):
    """Build an export row; ``when`` is a week offset, a datetime or None."""
    return {
        "commodityCode": commodity,
        "countryCode": country,
        "weekEndingDate": week(when) if isinstance(when, int) else when,
        "weeklyExports": shipped,
        "marketYear": year,
        **overrides,
    }


def to_json(value):
    return json.dumps(value, default=datetime.isoformat)


def response(response_id, body, commodity=101, year=2023, status=200, **overrides):
    """Build a recorded API response; ``body`` is raw text or a list of weekly export quantities."""
    if isinstance(body, list):
        weeks = (
            {"weekEndingDate": week(i), "weeklyExports": n} for i, n in enumerate(body)
        )
        body = to_json([{"countryCode": 10, **fields} for fields in weeks])
    return {
        "responseId": response_id,
        "commodityCode": commodity,
        "marketYear": year,
        "polledAt": POLL_TIME,
        "fetchedAt": POLL_TIME + timedelta(minutes=response_id),
        "status": status,
        "body": body,
        **overrides,
    }


def create_arrow_table(table_name, rows):
    """Build the named input table as an Arrow table from dicts or tuples in column order."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    return connection


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring order and float rounding error."""
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df, connection, sql):
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def count_operator_output_rows(df, operator):
    """Run the query and count the rows output by scan or shuffle nodes named ``operator``."""

    def count_rows(node):
        name, metrics = node.nodeName(), node.metrics()
        if name == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_rows(node.plan())
        metric = "shuffleRecordsWritten" if name == "Exchange" else "numOutputRows"
        node_rows = metrics.apply(metric).value() if name.strip() == operator else 0
        return node_rows + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())


def measure_shuffle_bytes(df):
    """Run the query and return the total shuffle bytes written."""

    def sum_bytes(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_bytes(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_bytes(df._jdf.queryExecution().executedPlan())
