"""Keyed table reads when the set of updated keys is too large to broadcast."""

from itertools import product

import pytest

from harvestlake.operators.ranges import (
    compute_bounding_boxes,
    build_range_filter,
    build_complement_filters,
)
from harvestlake.operators.records import parse_valid_responses
from harvestlake.operators.rows import union_all
from harvestlake.schemas import SLICE
from tests.support import (
    assert_rows_equal,
    create_df,
    record,
    response,
    count_operator_output_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def replace_slices(lake, *responses):
    lake.exports.replace_slices(
        parse_valid_responses(create_df(lake.spark, "export_responses", responses))
    )


def test_stored_rows_are_scanned_once_and_latest_update_is_not_shuffled(spark, lake):
    keys = product((1, 2), range(50), (2022, 2023))
    lake.exports.replace(
        create_df(spark, "exports", [record(c, when=n, year=y) for c, n, y in keys])
    )
    replace_slices(lake, response(1, [5] * 20, 1), response(2, [6] * 20, 2))
    with settings(spark, NO_BROADCAST_CONF):
        # The update is scanned twice: once for its keys and once for its rows.
        assert (
            count_operator_output_rows(lake.exports.read(), "Scan parquet")
            == 200 + 2 * 40
        )
        assert count_operator_output_rows(lake.exports.read(), "Exchange") < 100 + 40


def test_multiple_updates_preserve_null_keys_duplicates_and_empty_slices(spark, lake):
    unchanged = [
        (None, 2023, 1),
        (None, 2021, 2),
        (7, None, 3),
        (5, 2023, 4),
        (5, 2023, 4),
    ]
    stored = [*unchanged, (1, 2023, 0), (9, 2023, 0), (None, 2022, 0)]
    rows = [record(code, year=year, shipped=shipped) for code, year, shipped in stored]
    lake.exports.replace(create_df(spark, "exports", rows))
    replace_slices(
        lake, response(1, [5], 1), response(2, [6], 9), response(3, [7], None, 2022)
    )
    replace_slices(lake, response(4, [8, 8], 1), response(5, [], 9))
    expected = [*unchanged, (None, 2022, 7), (1, 2023, 8), (1, 2023, 8)]
    for conf in ({}, NO_BROADCAST_CONF):
        with settings(spark, conf):
            assert_rows_equal(
                lake.exports.read().select(*SLICE, "weeklyExports"), expected
            )


@pytest.mark.parametrize(
    "bands", [{"marketYear": 2, "commodityCode": 3}, {"commodityCode": 3}]
)
@pytest.mark.parametrize(
    "keys",
    [
        [],
        [(None, None)],
        [(1, 1), (2, 3), (5, 2), (8, 2), (8, 6), (None, 2), (4, None)],
    ],
)
def test_range_and_complement_filters_match_each_row_exactly_once(spark, keys, bands):
    grid = list(product([None, *range(10)], [None, *range(8)]))
    boxes = compute_bounding_boxes(create_df(spark, "release_state", keys), bands)
    conditions = [build_range_filter(boxes), *build_complement_filters(boxes, bands)]
    df = create_df(spark, "release_state", grid).select(*SLICE)
    assert_rows_equal(union_all(*map(df.where, conditions)), grid)
