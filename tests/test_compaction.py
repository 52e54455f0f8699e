"""Tests for range partitioning during compaction."""

from tests.support import assert_rows_equal, create_df, record, settings


def test_large_store_compacts_into_more_ranges_than_shuffle_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("harvestlake.storage.tables.MAX_RANGE_ROWS", 100)
    exports_df = create_df(spark, "exports", [record(code) for code in range(1000)])
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        lake.exports.replace(exports_df)
        lake.exports.compact()
    assert len(lake.exports.read().inputFiles()) == 11
    assert_rows_equal(lake.exports.read(), exports_df.collect())
