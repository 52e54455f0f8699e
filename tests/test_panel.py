"""The weekly panel and its quarantine table."""

from datetime import timedelta

from pyspark.sql import DataFrameWriter

from harvestlake.plans.panel import get_panel_quarantine_table, publish_weekly_panel
from harvestlake.sources.tables import Tables
from harvestlake.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    create_df,
    record,
    count_operator_output_rows,
    week,
)


def test_panel_merges_market_years_fills_gaps_and_quarantines_rejected_rows(
    spark, lake
):
    rows = [
        record(when=week(0) - timedelta(days=6), shipped=90),
        record(when=week(0) + timedelta(hours=23), shipped=1),
        *[record(when=1, shipped=2, outstandingSales=50)] * 2,
        record(when=1, shipped=3, year=2024, grossNewSales=8),
        record(when=4, shipped=None, year=2024),
        record(country=None, shipped=70),
    ]
    panel = publish_weekly_panel(lake, create_df(spark, "exports", rows))
    weekly_metrics = [
        (1, 1, 0, None),
        (2, 5, 8, 50),
        (0, 0, 0, 50),
        (0, 0, 0, 50),
        (1, 0, 0, 50),
    ]
    assert_rows_equal(
        panel,
        [(101, 10, week(n), *metrics) for n, metrics in enumerate(weekly_metrics)],
    )
    quarantined = (
        get_panel_quarantine_table(lake).read().select("weeklyExports", "reason")
    )
    assert_rows_equal(
        quarantined, [(90, "repeated_week"), (2, "repeated_week"), (70, "missing_key")]
    )


def test_skew_handling_does_not_change_panel_or_quarantine(spark, data_dir, lake):
    exports = Tables(spark, data_dir)["exports"]
    publish_weekly_panel(lake, exports)
    quarantined = get_panel_quarantine_table(lake).read().collect()
    panel = publish_weekly_panel(lake, exports, max_rows=50)
    assert_matches_sql(
        panel, connect_duckdb(data_dir), load_statement("clean_weekly_panel")
    )
    assert_rows_equal(get_panel_quarantine_table(lake).read(), quarantined)


def test_building_quarantine_does_not_shuffle_valid_records(spark, lake, monkeypatch):
    shuffle_row_counts = []
    original_save = DataFrameWriter.save

    def spy_save(writer, path):
        shuffle_row_counts.append(count_operator_output_rows(writer._df, "Exchange"))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    rows = [
        record(code, when=week_index)
        for code in range(20)
        for week_index in (0, *range(50))
    ]
    publish_weekly_panel(lake, create_df(spark, "exports", rows))
    assert sum(shuffle_row_counts) <= len(rows)
