"""Test history, report and audit queries on small inputs against hand-computed results."""

from datetime import datetime, timedelta

import pytest

from harvestlake.registry import discover_queries
from tests.support import (
    POLL_TIME,
    assert_rows_equal,
    record,
    response,
    to_json,
    week,
    write_tables,
)

LOOKUPS = {
    "countries": [(10, "JAPAN", 1), (20, "KOREA", 1), (30, "PERU", 2)],
    "regions": [(1, "Asia")],
    "units": [(1, "Metric Tons"), (2, "Pounds"), (3, "Cartons"), (4, "Bales")],
    "categories": [
        (101, None, "Grain"),
        (102, None, "Grain"),
        (107, None, "Grain", "total"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def fetch_time(response_id):
    return POLL_TIME + timedelta(minutes=response_id)


def test_revision_diff(run):
    stored_rows = [record(when=n, shipped=5) for n in (0, 1, 1, 3)] + [record(102)]
    responses = [
        response(1, [5, 5, 8]),
        response(2, [], 102),
        response(3, [], 102, status=500),
    ]
    assert_rows_equal(
        run("revision_diff", exports=stored_rows, export_responses=responses),
        [
            (101, 2023, 10, week(1), "changed", 2, 1, 10, 5),
            (101, 2023, 10, week(2), "added", 0, 1, None, 8),
            (101, 2023, 10, week(3), "removed", 1, 0, 5, None),
        ],
    )


def test_record_history(run):
    responses = [response(1, [5]), response(2, [9], status=500), response(3, [5])]
    responses += [response(4, []), response(5, [5]), response(6, [None])]
    assert_rows_equal(
        run("record_history", export_responses=responses),
        [
            (101, 2023, 10, week(0), 1, 5, fetch_time(1), fetch_time(4)),
            (101, 2023, 10, week(0), 5, 5, fetch_time(5), fetch_time(6)),
            (101, 2023, 10, week(0), 6, None, fetch_time(6), None),
        ],
    )


def test_exports_as_of(run):
    cutoff = datetime(2024, 12, 6)
    responses = [
        response(1, [2]),
        response(2, [3], fetchedAt=cutoff),
        response(3, [4], status=500),
    ]
    responses += [
        response(4, [5], fetchedAt=cutoff + timedelta(seconds=1)),
        response(5, [], 102),
    ]
    stored_rows = [record(code) for code in (101, 102, 103, None)]
    snapshot_df = run("exports_as_of", exports=stored_rows, export_responses=responses)
    expected = [(101, 3, 2), (103, 1, None), (None, 1, None)]
    assert_rows_equal(
        snapshot_df.select("commodityCode", "weeklyExports", "responseId"), expected
    )


def test_commodity_history(run):
    names = ["Corn", 12, "Corn", "Maize", "Corn"]
    bodies = (to_json([{"commodityCode": 1, "commodityName": name}]) for name in names)
    payloads = [(n, week(n), "commodities", body) for n, body in enumerate(bodies)]
    assert_rows_equal(
        run("commodity_history", lookup_payloads=payloads).drop(
            "commodityCode", "unitId"
        ),
        [
            ("Corn", week(0), week(3)),
            ("Maize", week(3), week(4)),
            ("Corn", week(4), None),
        ],
    )


def test_export_pace(run):
    catalog = [(101, 2022, week(-52)), (101, 2023, week(0)), (101, 2023, week(1))]
    rows = [record(when=-51, shipped=8, year=2022)]
    rows += [record(when=w, shipped=n) for w, n in [(-1, 99), (0, 1), (2, 3)]]
    assert_rows_equal(
        run("export_pace", exports=rows, release_catalog=catalog).drop("commodityCode"),
        [(2022, 2, 8, None, None), (2023, 1, 1, None, None), (2023, 3, 4, 8, 0.5)],
    )


def test_market_year_summary(run):
    rows = [
        record(when=0, shipped=4, grossNewSales=9, outstandingSales=100),
        record(when=1, shipped=2, outstandingSales=30),
        record(country=20, when=1, shipped=0, outstandingSales=5),
        record(country=30, when=None, shipped=99),
    ]
    expected = [(101, 2023, 6, 9, None, week(1), 35, None, None, 1)]
    assert_rows_equal(run("market_year_summary", exports=rows), expected)


def test_destination_turnover(run):
    destinations = {2020: [1, 2], 2021: [2, 3], 2022: [1]}
    rows = [
        record(country=code, year=year)
        for year in destinations
        for code in destinations[year]
    ]
    turnover_df = run(
        "destination_turnover", exports=[*rows, record(country=1, shipped=0)]
    )
    expected = [
        (2020, 2, 0, 0, 0),
        (2021, 1, 1, 0, 1),
        (2022, 0, 0, 1, 2),
        (2023, 0, 0, 0, 1),
    ]
    assert_rows_equal(turnover_df.drop("commodityCode"), expected)


def test_seasonal_profile(run):
    rows = [
        record(when=w, shipped=n) for w, n in [(0, 1), (1, 1), (1, 1), (2, 9), (4, 20)]
    ]
    expected = [(101, 1, 3, 4.0, 2.0, 0.5), (101, 2, 1, 20.0, 20.0, 2.5)]
    assert_rows_equal(run("seasonal_profile", exports=rows), expected)


def test_shipment_outliers(run):
    quantities = [9] * 4 + [10] * 3 + [11] * 3 + [16, 17]
    rows = [record(when=w, shipped=n) for w, n in enumerate(quantities)]
    rows += [record(102, when=w, shipped=n) for w, n in enumerate(quantities[1:])]
    assert_rows_equal(
        run("shipment_outliers", exports=rows), [(101, 10, week(11), 17, 10.0, 1.0)]
    )


def test_sales_cancellations(run):
    sales = [(0, 10, 12), (1, 5, 1), (2, 5, 1), (2, 0, -2), (3, 50, None)]
    rows = [
        record(when=w, grossNewSales=gross, currentMYNetSales=net)
        for w, gross, net in sales
    ]
    expected = [(101, 10, 2023, 20, 10, 0.5, 2, week(1))]
    assert_rows_equal(run("sales_cancellations", exports=rows), expected)


def test_region_country_rollup(run):
    shipments = [
        (101, 10, 1),
        (101, 20, 2),
        (102, 20, 3),
        (101, 30, 1),
        (107, 10, 1),
        (101, 10, 4),
    ]
    rows = [
        record(code, country, shipped=10_000, unitId=unit)
        for code, country, unit in shipments
    ]
    assert_rows_equal(
        run("region_country_rollup", exports=rows, **LOOKUPS).drop("reportingYear"),
        [
            ("country", "Asia", "JAPAN", 10_000.0, 1),
            ("country", "Asia", "KOREA", 10_004.535924, 2),
            ("country", "No region Name", "PERU", 10_000.0, 1),
            ("region", "Asia", None, 20_004.535924, 2),
            ("region", "No region Name", None, 10_000.0, 1),
            ("world", None, None, 30_004.535924, 2),
        ],
    )


def test_country_year_growth(run):
    tons = {2020: 2, 2021: 3, 2023: 0, 2024: 5}
    rows = [
        record(when=datetime(year, 6, 1), shipped=n, unitId=1)
        for year, n in tons.items()
    ]
    assert_rows_equal(
        run("country_year_growth", exports=rows, **LOOKUPS).drop(
            "countryName", "category", "tons"
        ),
        [(2020, None, None), (2021, 2.0, 1.5), (2023, None, None), (2024, 0.0, None)],
    )


def test_dashboard_extracts(run):
    shipments = [(10, 0, 1, 1), (10, 1, 2, 1), (20, 1, 1, 1), (20, 1, 99, 3)]
    rows = [
        record(101, country, w, n, unitId=unit) for country, w, n, unit in shipments
    ]
    assert_rows_equal(
        run("dashboard_extracts", exports=rows, **LOOKUPS).drop("soldTons"),
        [
            ("category_week", "Grain", "2023-01-05", 1.0, 1.0),
            ("category_week", "Grain", "2023-01-12", 3.0, 1.0),
            ("category_year", "Grain", "2023", 4.0, 1.0),
            ("country_year", "JAPAN", "2023", 3.0, 0.75),
            ("country_year", "KOREA", "2023", 1.0, 0.25),
        ],
    )


def test_duplicate_record_keys(run):
    rows = [
        record(1),
        record(1),
        record(2),
        record(2, year=2024),
        record(3),
        record(3, shipped=2),
    ]
    duplicates_df = run(
        "duplicate_record_keys", exports=[*rows, record(4), record(None), record(None)]
    )
    expected = [
        (1, 2, 1, 1, "copy"),
        (2, 2, 2, 2, "year_overlap"),
        (3, 2, 2, 1, "conflict"),
    ]
    assert_rows_equal(duplicates_df.drop("countryCode", "weekEndingDate"), expected)


def test_accumulated_exports_audit(run):
    shipments = [(0, 2, 2), (0, 2, 2), (1, 3, None), (2, None, 6), (3, 1, 2)]
    rows = [
        record(when=w, shipped=n, accumulatedExports=cumulative)
        for w, n, cumulative in shipments
    ]
    assert_rows_equal(
        run("accumulated_exports_audit", exports=rows),
        [(101, 10, 2023, 3, 2, week(2), 4)],
    )


def test_sales_balance_audit(run):
    rows = [
        record(
            when=0,
            outstandingSales=10,
            accumulatedExports=1,
            currentMYTotalCommitment=12,
        ),
        record(when=1, shipped=3, outstandingSales=11, currentMYNetSales=5),
        record(when=3, shipped=3, outstandingSales=99, currentMYNetSales=5),
    ]
    assert_rows_equal(
        run("sales_balance_audit", exports=rows).drop(
            "commodityCode", "countryCode", "marketYear"
        ),
        [(week(0), "commitment", 12, 11), (week(1), "outstanding", 11, 12)],
    )


def test_missing_weeks(run):
    rows = [record(when=w) for w in (0, week(2) - timedelta(days=1), 2, 5)]
    assert_rows_equal(
        run("missing_weeks", exports=rows), [(101, 10, 2023, week(2), week(5), 2)]
    )
