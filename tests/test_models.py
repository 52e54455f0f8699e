"""Warehouse models checked against hand-calculated results for a small dataset."""

import logging
from collections import Counter

import pytest

from harvestlake.plans import models, queries, warehouse
from harvestlake.sources.tables import Tables
from tests.support import assert_rows_equal, record, week, write_tables

# commodity, country, week, unit, gross new sales, outstanding sales, weekly exports
EXPORTS = [
    (101, 10, -1, 1, 10, 100, 5),
    (101, 10, 0, 1, 20, 90, 7),
    (101, 10, 1, None, 30, 80, 9),
    (107, 10, 0, 1, 20, 90, 7),
    (201, 10, 0, 2, 1000, 2000, 10000),
    (301, 20, 0, 3, 4, None, 2),
    (401, 30, 0, 4, 6, 1, 3),
    (501, 10, 0, 1, 8, 8, 8),
    (101, 20, 0, 77, 1, 1, 1),
    (999, 10, 0, None, 2, 2, 2),
    (None, 10, 0, 1, 3, 3, 3),
]
BEEF = (0.4535924, 0.9071848, 4.535924)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        exports=[
            record(
                *key,
                shipped,
                unitId=unit,
                grossNewSales=new_sales,
                outstandingSales=outstanding
            )
            for *key, unit, new_sales, outstanding, shipped in EXPORTS
        ],
        units=[(1, "Metric Tons"), (2, "Pounds"), (3, "Pieces"), (4, "Cartons")],
        regions=[(1, "Asia")],
        countries=[(10, "JAPAN", 1), (20, "CHILE", 9)],
        commodities=[
            (101, "Red Wheat", 1),
            (107, "All Wheat", 1),
            (201, "Beef", 2),
            (501, "Rice", 1),
        ],
        categories=[
            (101, None, "Grain"),
            (107, None, "Grain", "x"),
            (201, None, "Meat"),
            (301, None, "Hides"),
            (401, None, "Eggs"),
            (999, None, "Other"),
        ],
    )


def test_staging_uses_default_labels_for_unmatched_lookups(spark, folder):
    staging = queries.staging_exports(spark, folder)
    assert spark.table("staging_exports").count() == len(EXPORTS)
    labels = staging.filter("countryCode > 10 OR unitId IS NULL").select(
        "commodityName", "countryName", "regionId", "regionName", "unitId", "unitName"
    )
    assert_rows_equal(
        labels,
        [
            ("Red Wheat", "JAPAN", 1, "Asia", None, "metric tons"),
            ("Red Wheat", "CHILE", None, "No region Name", 77, "no unit name"),
            ("No Commodity Name", "CHILE", None, "No region Name", 3, "pieces"),
            (
                "No Commodity Name",
                "No Country Name",
                None,
                "No region Name",
                4,
                "cartons",
            ),
            ("No Commodity Name", "JAPAN", 1, "Asia", None, "no unit name"),
        ],
    )


def test_category_week_keeps_all_units(spark, folder):
    assert_rows_equal(
        queries.category_week(spark, folder),
        [
            ("Grain", week(-1), "metric tons", 10.0, 100.0, 5.0),
            ("Grain", week(0), "metric tons", 20.0, 90.0, 7.0),
            ("Grain", week(0), "no unit name", 1.0, 1.0, 1.0),
            ("Grain", week(1), "metric tons", 30.0, 80.0, 9.0),
            ("Meat", week(0), "Metric Tons", *BEEF),
            ("Hides", week(0), "pieces", 4.0, None, 2.0),
            ("Eggs", week(0), "cartons", 6.0, 1.0, 3.0),
            ("Other", week(0), "no unit name", 2.0, 2.0, 2.0),
        ],
    )


def test_category_year_keeps_weight_units(spark, folder):
    assert_rows_equal(
        queries.category_year(spark, folder),
        [
            ("Grain", 2022, "metric tons", 10.0, 100.0, 5.0),
            ("Grain", 2023, "metric tons", 50.0, 170.0, 16.0),
            ("Meat", 2023, "metric tons", *BEEF),
            ("Eggs", 2023, "cartons", 6.0, 1.0, 3.0),
        ],
    )


def test_country_year_does_not_regroup_converted_pounds(spark, folder):
    assert_rows_equal(
        queries.country_year(spark, folder),
        [
            ("JAPAN", 2022, "metric tons", 10.0, 100.0, 5.0),
            ("JAPAN", 2023, "metric tons", 50.0, 170.0, 16.0),
            ("JAPAN", 2023, "metric tons", *BEEF),
            ("No Country Name", 2023, "cartons", 6.0, 1.0, 3.0),
        ],
    )


def test_rebuild_warns_on_null_keys_overwrites_and_applies_pound_factor(
    spark, folder, lake, caplog
):
    tables = Tables(spark, folder)
    sources = tables["exports"], tables.lookups(), tables["categories"]
    with caplog.at_level(logging.WARNING):
        warehouse.rebuild_models(lake, *sources)
    assert "1 staging rows have no commodityCode" in caplog.text
    published = warehouse.rebuild_models(lake, *sources, pound_factor=0.5)
    counts = warehouse.compute_control_totals(published).select("model", "rowCount")
    assert_rows_equal(
        counts,
        zip(["staging_exports", "fact_exports", *models.MARTS], [11, 9, 8, 4, 4]),
    )
    meat = spark.sql("SELECT yearlyExports FROM category_year WHERE category = 'Meat'")
    assert_rows_equal(meat, [(5000.0,)])


def test_rebuild_handles_sums_exceeding_int64(spark, tmp_path):
    exports = [record(country=country, shipped=2**62, unitId=1) for country in range(4)]
    input_dir = write_tables(
        tmp_path, exports=exports, units=[(1, "Tons")], categories=[(101,)]
    )
    assert_rows_equal(
        queries.rebuild_models(spark, input_dir).select("shipped"), [(2.0**64,)] * 5
    )


def test_single_lane_yearly_total_can_exceed_int64(spark, tmp_path):
    exports = [record(when=n, shipped=2**62, unitId=1) for n in range(2)]
    input_dir = write_tables(
        tmp_path, exports=exports, units=[(1, "Tons")], categories=[(101,)]
    )
    assert queries.country_year(spark, input_dir).first().yearlyExports == 2.0**63


def test_unreadable_source_fails_rebuild_before_any_write(spark, tmp_path, lake):
    tables = Tables(spark, write_tables(tmp_path / "input"))
    # Deliberately corrupt the file to simulate an unreadable source.
    (tmp_path / "input" / "units.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Exception, match="units.parquet"):
        warehouse.rebuild_models(
            lake, tables["exports"], tables.lookups(), tables["categories"]
        )
    assert not (tmp_path / "lake").exists()


def test_rebuild_in_test_mode_uses_row_limited_staging(spark, data_root):
    totals = queries.rebuild_models(spark, data_root / "sf0.001", test_run=True)
    counts = dict(totals.select("model", "rowCount").collect())
    assert counts["staging_exports"] == 100 and 0 < counts["fact_exports"] <= 200


def test_staging_test_run_is_limited_to_100_rows(spark, data_dir):
    all_rows = Counter(queries.staging_exports(spark, data_dir).collect())
    limited_rows = Counter(queries.staging_test_run(spark, data_dir).collect())
    assert limited_rows.total() == min(100, all_rows.total())
    assert not limited_rows - all_rows
