"""Mart rebuilds: fact table scan count and correctness of the shared pre-aggregation."""

from itertools import product

from pyspark.sql import DataFrameWriter

from harvestlake.plans import models, warehouse
from harvestlake.sources.tables import Tables
from tests.support import assert_rows_equal, get_executed_plan, settings, week


def test_marts_share_single_fact_table_scan(spark, data_root, lake, monkeypatch):
    plans = []

    def with_plan_capture(write):
        def capture_plan_and_write(writer, *args):
            plans.append(get_executed_plan(writer._df))
            write(writer, *args)

        return capture_plan_and_write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    tables = Tables(spark, data_root / "sf0.001")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        warehouse.rebuild_models(
            lake, tables["exports"], tables.lookups(), tables["categories"]
        )
    assert "".join(plans).count("/fact_exports/") == 1


def test_preaggregation_preserves_marts_with_nulls_duplicates_or_empty_input(
    spark, tmp_path
):
    dates = [None, *(week(week_index).isoformat() for week_index in (-1, 0, 1))]
    keys = product(
        ["Wheat", None], ["Peru", None], dates, ["pounds", "bales", None], [None, "x"]
    )
    rows = [(*key, i, i % 3 or None, None) for i, key in enumerate(keys)]
    string_cols = (
        "category countryName weekendingDate unitName categoryTotalMarker".split()
    )
    numeric_cols = "weeklyExports grossNewSales outstandingSales".split()
    schema = ", ".join(
        [f"{name} string" for name in string_cols]
        + [f"{name} long" for name in numeric_cols]
    )
    full_df = spark.createDataFrame(rows * 2, schema)
    full_df = full_df.withColumn(
        "weekendingDate", full_df.weekendingDate.cast("timestamp_ntz")
    )
    for fact_df in (full_df, full_df.limit(0)):
        preaggregated = models.preaggregate_facts(fact_df, str(tmp_path))
        for name, build_mart in models.MARTS.items():
            assert_rows_equal(
                build_mart(preaggregated[name]), build_mart(fact_df).collect()
            )
