"""Scan, shuffle and write costs of merging revised records."""

from harvestlake.operators.ranges import build_range_filter
from harvestlake.plans import revisions
from harvestlake.storage.tables import KeyedTable
from tests.support import (
    assert_rows_equal,
    create_df,
    record,
    response,
    count_operator_output_rows,
)


def test_merge_shuffles_once_and_writes_only_newer_records(spark, lake, saved_plans):
    revisions.initialize_latest_records(
        lake, create_df(spark, "exports", [record(), record(when=1)])
    )
    for _ in range(2):
        revisions.merge_latest_records(
            lake, create_df(spark, "export_responses", [response(1, [5])])
        )
    init_plan, merge_plan, _ = saved_plans.values()
    assert (
        init_plan.count("Exchange")
        == merge_plan.split("Union")[0].count("Exchange")
        == 1
    )
    table = revisions.latest_records(lake)
    assert_rows_equal(
        table.written(table.versions()[1:]).select("weeklyExports", "version"), [(5, 2)]
    )


def test_rows_older_than_all_responses_are_not_scanned_or_shuffled(
    spark, lake, monkeypatch
):
    def capture_row_counts(table, df, rebalance):
        counts.extend(
            count_operator_output_rows(df.select("*"), operator)
            for operator in ("Scan parquet", "Exchange")
        )

    counts = []
    stored = [record(when=week_index) for week_index in range(200)]
    revisions.initialize_latest_records(lake, create_df(spark, "exports", stored))
    monkeypatch.setattr(KeyedTable, "upsert", capture_row_counts)
    revisions.merge_latest_records(
        lake, create_df(spark, "export_responses", [response(1, [5])])
    )
    assert max(counts) < 10


def test_merge_respects_precedence_for_late_duplicate_null_id_and_missing_responses(
    spark, lake
):
    def merge_and_read(*responses):
        revisions.merge_latest_records(
            lake, create_df(spark, "export_responses", responses)
        )
        return (
            revisions.latest_records(lake).read().select("weeklyExports", "responseId")
        )

    stored = [
        record(when=week_index, shipped=5) for week_index in (0, 1, 2, 2, 3, None)
    ]
    revisions.initialize_latest_records(lake, create_df(spark, "exports", stored))
    assert_rows_equal(merge_and_read(), [(5, None)] * 4)
    null_id_response = response(0, [9, 4, 4, 6], responseId=None)
    assert_rows_equal(
        merge_and_read(null_id_response, response(7, [1])),
        [(1, 7), (5, None), (5, None), (6, None)],
    )
    late_responses = [
        response(3, [2, 2]),
        response(3, [2, 2]),
        response(8, []),
        response(9, [8], None),
    ]
    assert_rows_equal(
        merge_and_read(*late_responses), [(1, 7), (2, 3), (5, None), (6, None)]
    )
    assert_rows_equal(
        merge_and_read(response(7, [0])), [(1, 7), (2, 3), (5, None), (6, None)]
    )


def test_scattered_keys_produce_one_range_per_year(spark):
    keys = [(code, year) for code in range(0, 5000, 10) for year in (2022, 2024)]
    range_filter = build_range_filter(create_df(spark, "release_state", keys))
    assert str(range_filter).count("commodityCode") == 4
    out_of_range_keys = [(50, 2023), (5000, 2024)]
    assert create_df(spark, "release_state", keys + out_of_range_keys).filter(
        range_filter
    ).count() == len(keys)
