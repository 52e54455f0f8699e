"""Source views stay up to date in both the current Spark session and new sessions."""

import uuid

from harvestlake.operators.records import parse_valid_responses
from harvestlake.operators.rows import count_rows
from harvestlake.plans import queries, warehouse
from harvestlake.sources.tables import Tables
from harvestlake.statements import load_statement
from harvestlake.storage.lake import Lake
from tests.support import (
    POLL_TIME,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    create_df,
    record,
    response,
    measure_shuffle_bytes,
    write_tables,
)


def unique_database_name():
    return f"test_{uuid.uuid4().hex}"


def test_views_reflect_every_write(spark, lake):
    database = unique_database_name()
    warehouse.publish_persistent_views(lake, database)
    warehouse.register_source_views(lake)
    store = Lake(spark, lake.root).exports

    def assert_weekly_exports(*quantities):
        persistent_view = spark.newSession().table(
            f"{database}.external_commodity_data"
        )
        assert persistent_view.dtypes == store.read().dtypes
        for view in (persistent_view, spark.table("external_commodity_data")):
            assert_rows_equal(view.select("weeklyExports"), [(n,) for n in quantities])

    def load_responses(*responses):
        store.replace_slices(
            parse_valid_responses(create_df(spark, "export_responses", responses))
        )

    assert_weekly_exports()
    store.replace(
        create_df(spark, "exports", [record(101), record(102, shipped=2), record(None)])
    )
    load_responses(response(1, [3, 4, 5]))
    assert_weekly_exports(1, 2, 3, 4, 5)
    load_responses()
    load_responses(response(2, [6]), response(3, [], commodity=102))
    assert_weekly_exports(1, 6)
    store.compact()
    store.table.vacuum(grace_seconds=0)
    assert_weekly_exports(1, 6)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    load_responses(response(4, [7]))
    assert store.read().count() == 2


def test_persistent_staging_view_matches_staging_model(spark, data_dir, lake):
    lake.adopt(
        Tables(spark, data_dir),
        "exports",
        "commodities",
        "countries",
        "regions",
        "units",
    )
    database = unique_database_name()
    for _ in range(2):
        warehouse.publish_persistent_views(lake, database)
    staging = spark.newSession().table(f"{database}.staging_exports")
    assert_matches_sql(
        staging, connect_duckdb(data_dir), load_statement("staging_exports")
    )


def test_view_totals_before_and_after_refresh(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        exports=[record(), record(), record(102, shipped=None)],
        commodities=[(101, "Corn"), (101, "Maize")],
        regions=[(1, "Asia")],
        lookup_payloads=[
            (1, POLL_TIME, "commodities", "[{}, {}]"),
            (2, POLL_TIME, "regions", "[1]"),
        ],
        release_catalog=[(101, 2023, None, None, POLL_TIME)],
        export_responses=[response(1, [5])],
    )
    unchanged = [
        ("country_ref", 0, 0, None),
        ("region_ref", 1, 1, None),
        ("unit_ref", 0, 0, None),
    ]
    phases = {
        "before": [
            ("commodity_data", 3, 2, 2),
            ("commodity_ref", 2, 2, None),
            *unchanged,
        ],
        "after": [
            ("commodity_data", 2, 2, 5),
            ("commodity_ref", 2, 1, None),
            *unchanged,
        ],
    }
    expected = [
        (p, f"external_{name}", *totals) for p in phases for name, *totals in phases[p]
    ]
    expected += [
        ("before", "staging_exports", 5, 3, 4),
        ("after", "staging_exports", 2, 2, 5),
    ]
    assert_rows_equal(queries.publish_lasting_names(spark, input_dir), expected)


def test_view_totals_do_not_shuffle_unique_rows(spark):
    df = spark.range(20_000).selectExpr("sha2(string(id % 19990), 512) AS name")
    totals = warehouse.compute_view_totals({"names": df})
    assert measure_shuffle_bytes(totals) < 20 * 20_000
    assert_rows_equal(totals, [("names", 20_000, 19_990, None)])


def test_distinct_count_is_exact_despite_hash_or_bit_collisions(spark):
    pairs = [
        (1, None),
        (None, 1),
        (None, None),
        (None, None),
        *((n % 90, 2) for n in range(100)),
    ]
    df = spark.createDataFrame(pairs, "a long, b long")
    assert_rows_equal(count_rows(df, df["b"], filter_words=1), [(104, 93, 201)])
