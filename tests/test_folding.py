"""Tests for partial compaction, which rewrites only the partitions that have updates."""

import uuid
from pathlib import Path

import pytest

from harvestlake.operators.records import parse_valid_responses
from harvestlake.plans import warehouse
from harvestlake.schemas import UNITS
from tests.support import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    record,
    response,
    count_operator_output_rows,
)

CLOSED_YEAR = [(2021, 101, 1), (2021, 102, 1)]


@pytest.fixture
def store(spark, lake):
    records = [
        record(code, year=year) for code in (101, 102) for year in (2021, 2022, 2023)
    ]
    lake.exports.replace(create_df(spark, "exports", records))
    return lake.exports


def load(store, *responses):
    store.replace_slices(
        parse_valid_responses(
            create_df(store.table.spark, "export_responses", responses)
        )
    )


def shipped(df):
    return df.select("marketYear", "commodityCode", "weeklyExports")


def get_partition_layout(table):
    """Return the scope and partition values of each live version."""

    def get_partition_values(version):
        partition_dirs = Path(
            table.path, version.scope, f"version={version.number}"
        ).glob("*=*")
        return sorted(path.name.partition("=")[2] for path in partition_dirs)

    return [
        (version.scope, *get_partition_values(version))
        for version in table.live_versions()
    ]


def test_rewrites_only_updated_partitions_and_reads_each_row_once(store):
    load(store, response(1, [5, 6]))
    load(store, response(2, [7]))
    for _ in range(2):
        store.fold_updates()
    assert get_partition_layout(store.table) == [
        ("full", "2021", "2022", "2023"),
        ("folded", "2023"),
    ]
    assert len(store.table.versions()) == 4
    expected = [
        *CLOSED_YEAR,
        (2022, 101, 1),
        (2022, 102, 1),
        (2023, 101, 7),
        (2023, 102, 1),
    ]
    assert_rows_equal(shipped(store.read()), expected)
    assert "Join" not in get_executed_plan(store.read())
    assert count_operator_output_rows(store.read(), "Scan parquet") == len(expected)
    assert store.read(as_of=2).count() == 7


def test_repeated_compaction_preserves_earlier_updates_in_reads_and_views(
    spark, lake, store
):
    database = f"test_{uuid.uuid4().hex}"
    warehouse.publish_persistent_views(lake, database)
    load(store, response(1, []), response(2, [], commodity=102))
    store.fold_updates()
    load(store, response(3, [8], year=2022))
    for _ in range(2):
        for df in (store.read(), spark.table(f"{database}.external_commodity_data")):
            assert_rows_equal(
                shipped(df), [*CLOSED_YEAR, (2022, 101, 8), (2022, 102, 1)]
            )
        store.fold_updates()
        store.table.vacuum(grace_seconds=0)
    assert get_partition_layout(store.table)[1:] == [("folded", "2022", "2023")]
    assert store.table.versions() == store.table.live_versions()
    assert_rows_equal(
        store.loaded_responses(), [(101, 2023, 1), (102, 2023, 2), (101, 2022, 3)]
    )


def test_full_version_is_superseded_only_after_all_partitions_are_updated(lake, store):
    def get_superseded_scopes():
        return [Path(version_dir).parent.name for version_dir in lake.superseded()]

    load(store)
    store.fold_updates()
    assert get_superseded_scopes() == ["changes"] and store.read().count() == 6
    load(store, *(response(year, [2], year=year) for year in (2021, 2022, 2023)))
    store.fold_updates()
    assert get_partition_layout(store.table) == [("compacted", "2021", "2022", "2023")]
    assert get_superseded_scopes() == ["full", "changes", "folded", "changes"]


def test_updates_are_replayable_until_replaced_rows_are_vacuumed(store):
    load(store, response(1, [5]))
    store.fold_updates()
    store.table.vacuum(grace_seconds=0)
    load(store, response(2, [6]))
    store.fold_updates()
    assert [store.table.can_replay(version) for version in (1, 2, 4)] == [
        False,
        True,
        True,
    ]
    store.table.vacuum(grace_seconds=0)
    assert [store.table.can_replay(version) for version in (1, 2, 4)] == [
        False,
        False,
        True,
    ]


def test_small_partitions_are_compacted_regardless_of_table_size(spark, lake):
    partition_options = {"partition_by": ["unitId"], "key_bands": {"unitId": 1}}
    table = lake.keyed("units", UNITS, ["unitId"], compact_after=2, **partition_options)
    large_df = spark.range(5000).selectExpr(
        "1L AS unitId", "md5(string(id)) AS unitNames"
    )
    table.replace(
        large_df.union(create_df(spark, "units", [(None, "old"), (-2, "old")]))
    )
    for name in ("newer", "newest"):
        table.upsert(create_df(spark, "units", [(None, name), (-2, name)]))
    assert [version.scope for version in table.live_versions()] == ["full", "folded"]
    assert_rows_equal(
        table.read(), [*large_df.collect(), (None, "newest"), (-2, "newest")]
    )
