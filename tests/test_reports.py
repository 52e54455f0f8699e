"""Report edge cases that randomly generated data rarely covers."""

from datetime import timedelta

import pytest

from harvestlake.analytics import destinations, time_series
from harvestlake.analytics.market_groups import commodity_market_groups
from harvestlake.learning.segments import segment_destinations
from tests.support import assert_rows_equal, create_df, record, settings, week

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_constant_series_has_zero_slope_and_null_fit_regardless_of_partitioning(spark):
    volumes = range(1, 60)
    rows = [record(n, when=w, shipped=n) for n in volumes for w in range(90)]
    with settings(spark, NO_COALESCE_CONF):
        trends = time_series.export_trends(create_df(spark, "exports", rows)).collect()
    assert sorted(trends) == [(n, 10, 90, 0.0, float(n), None) for n in volumes]


def test_correlation_is_null_for_constant_series(spark):
    rows = [record(1, when=w, shipped=7, grossNewSales=w) for w in range(4)]
    rows += [record(2, when=w, shipped=-w, grossNewSales=w) for w in range(4)]
    result = time_series.sales_shipment_lag(
        create_df(spark, "exports", rows), max_lag_weeks=2
    )
    expected = [(1, 0, 4, None), (1, 1, 3, None), (1, 2, 2, None)]
    assert_rows_equal(
        result, expected + [(2, 0, 4, -1.0), (2, 1, 3, -1.0), (2, 2, 2, None)]
    )


def test_moving_average_window_excludes_four_week_boundary(spark):
    just_before = week(4) - timedelta(microseconds=1)
    rows = [
        record(when=when, shipped=n)
        for when, n in [(0, 400), (just_before, 40), (4, 4)]
    ]
    result = time_series.weekly_moving_average(create_df(spark, "exports", rows))
    assert_rows_equal(
        result.select("shipped", "fourWeekAverage"),
        [(400, 100.0), (40, 110.0), (4, 11.0)],
    )


def test_concentration_threshold_includes_exactly_80_percent(spark):
    rows = [
        record(country=code, shipped=n) for code, n in [(3, 2), (2, 2), (1, 1), (4, -9)]
    ]
    result = destinations.destination_concentration(create_df(spark, "exports", rows))
    assert_rows_equal(result, [(101, 2023, 3, 2, 0.4, 0.36, 2)])


def test_market_groups_link_commodities_transitively_at_exactly_40_percent(spark):
    chain_flows = [(n, country, 2) for n in range(1, 41) for country in (n, n + 1)]
    minor_flows = [(n, 900, 1) for n in range(1, 41)] + [
        (77, country, 1) for country in (1, 2, 3)
    ]
    rows = [
        record(code, country, shipped=n)
        for code, country, n in chain_flows + minor_flows
    ]
    groups = commodity_market_groups(
        create_df(spark, "exports", [*rows, record(5, 1, year=2024)])
    )
    expected = [(2023, n, 1, 40) for n in range(1, 41)] + [
        (2023, 77, 77, 1),
        (2024, 5, 5, 1),
    ]
    assert_rows_equal(groups, expected)


@pytest.mark.parametrize("countries", [1, 7])
def test_identical_profiles_form_one_segment(spark, countries):
    exports = create_df(
        spark, "exports", [record(country=code) for code in range(countries)]
    )
    result = segment_destinations(
        exports, create_df(spark, "categories", [(101, None, "Grain")])
    )
    assert_rows_equal(result, [(code, 1, 0, 0.0) for code in range(countries)])


def test_segmentation_handles_high_cardinality_categories(spark):
    codes = range(10_001)
    exports = create_df(
        spark, "exports", [record(code, country=code % 2) for code in codes]
    )
    categories = create_df(
        spark, "categories", [(code, None, f"kind {code}") for code in codes]
    )
    result = segment_destinations(exports, categories)
    assert_rows_equal(result.drop("segment"), [(0, 5001, 0.0), (1, 5000, 0.0)])
