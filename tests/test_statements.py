"""Query results match their reference SQL statements, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from harvestlake.plans import queries as plans
from harvestlake.registry import discover_queries
from harvestlake.statements import load_statement
from tests.support import assert_matches_sql, connect_duckdb

QUERIES = discover_queries()
TIME_ZONE_KEY = "spark.sql.session.timeZone"


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since small queries leave most cores idle."""

    def compare(name):
        session = spark.newSession()
        session.conf.set(TIME_ZONE_KEY, spark.conf.get(TIME_ZONE_KEY))
        result = QUERIES[name](session, data_dir)
        assert_matches_sql(result, connect_duckdb(data_dir), load_statement(name))

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}


def _replace_table(connection, table, sql):
    connection.register(table, connection.sql(sql).to_arrow_table())


def test_incremental_mart_update_matches_full_rebuild(spark, data_dir):
    connection = connect_duckdb(data_dir)
    _replace_table(connection, "exports", load_statement("incremental_refresh"))
    updated_mart = plans.incremental_mart_update(spark, data_dir)
    assert_matches_sql(updated_mart, connection, load_statement("category_week"))
