"""Incremental loads into one lake across multiple runs, including failed and interrupted runs."""

from datetime import datetime

import pytest

from harvestlake.operators.records import parse_valid_responses
from harvestlake.operators.releases import advance_state, get_changed_slices
from harvestlake.plans import lists, payloads, queries, refresh, revisions
from harvestlake.plans.weekly_mart import WeeklyMart
from harvestlake.sources.export_service import RecordedService
from harvestlake.sources.tables import Tables
from harvestlake.storage.export_store import ExportStore
from harvestlake.storage.lake import Lake
from harvestlake.storage.tables import SnapshotTable
from tests.support import (
    assert_rows_equal,
    create_df,
    record,
    response,
    to_json,
    week,
    write_tables,
)

EARLY = datetime(2024, 11, 14)
LATE = datetime(2024, 11, 21)
UNCHANGED, REVISED, EMPTIED, BROKEN, SILENT, NEW, UNLISTED = range(1, 8)
STORED_CODES = [UNCHANGED, REVISED, EMPTIED, BROKEN, SILENT, UNLISTED]
RELEASES = {UNCHANGED: EARLY} | dict.fromkeys(
    [REVISED, EMPTIED, BROKEN, SILENT, NEW], LATE
)
EXPECTED_REFRESHED_ROWS = [
    (code, 1) for code in (UNCHANGED, BROKEN, SILENT, UNLISTED, None)
]
EXPECTED_REFRESHED_ROWS += [(REVISED, 20), (REVISED, None), (NEW, 60)]
EXPECTED_RELEASE_STATE = dict.fromkeys(STORED_CODES, EARLY) | dict.fromkeys(
    [REVISED, EMPTIED, NEW], LATE
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    catalog = [
        {"commodityCode": code, "marketYear": 2023, "releaseTimeStamp": timestamp}
        for code, timestamp in RELEASES.items()
    ]
    responses = [
        (UNCHANGED, [9]),
        (REVISED, [9]),
        (REVISED, [20, None]),
        (EMPTIED, []),
        (NEW, [60]),
    ]
    # The last response body is intentionally truncated.
    responses += [(BROKEN, [9]), (BROKEN, '[{"unitId"')]
    week_by_code = {REVISED: 1, EMPTIED: 2}
    input_dir = write_tables(
        tmp_path_factory.mktemp("runs"),
        exports=[
            record(code, when=week_by_code.get(code, 0))
            for code in [*STORED_CODES, None]
        ],
        release_state=[(code, 2023, EARLY) for code in STORED_CODES],
        release_catalog=catalog,
        export_responses=[
            response(n, body, code) for n, (code, body) in enumerate(responses)
        ],
        lookup_payloads=[(1, LATE, "datareleasedates", to_json(catalog))],
        categories=[(code, None, "Grain") for code in range(1, 8)],
    )
    return Tables(spark, input_dir)


@pytest.fixture
def lake(lake, tables):
    lake.adopt(tables, "exports", "release_state")
    return lake


def run_refresh(lake, tables):
    return refresh.refresh_slices(
        lake, RecordedService(tables), tables["release_catalog"]
    )


def assert_refreshed(lake):
    assert_rows_equal(
        lake.exports.read().select("commodityCode", "weeklyExports"),
        EXPECTED_REFRESHED_ROWS,
    )
    assert_rows_equal(
        lake.release_state.read().drop("marketYear"), EXPECTED_RELEASE_STATE.items()
    )


def test_detects_changed_slices_and_advances_state(spark):
    # commodity code: (catalog timestamps, state timestamps, needs refresh, expected saved timestamp)
    cases = {
        1: ([], [EARLY], False, EARLY),
        2: ([EARLY], [], True, EARLY),
        3: ([LATE], [EARLY], True, LATE),
        4: ([EARLY], [LATE], True, EARLY),
        5: ([None], [EARLY], False, EARLY),
        6: ([EARLY, LATE, None], [LATE, LATE], False, LATE),
        7: ([None], [], False, None),
        8: ([EARLY], [None], True, EARLY),
    }
    catalog, state = (
        create_df(
            spark,
            "release_state",
            [(k, 2023, t) for k in cases for t in cases[k][index]],
        )
        for index in (0, 1)
    )
    changed = get_changed_slices(catalog, state).select("commodityCode")
    assert_rows_equal(changed, [(code,) for code, case in cases.items() if case[2]])
    assert_rows_equal(
        advance_state(catalog, state), [(k, 2023, case[3]) for k, case in cases.items()]
    )


def test_missing_state_marks_all_released_slices_as_changed(spark, tmp_path):
    catalog = create_df(spark, "release_catalog", [(1, 2023, None, None, LATE)])
    catalog.write.parquet(f"{tmp_path}/release_catalog.parquet")
    path = "exports/commodityCode/1/allCountries/marketYear/2023"
    assert_rows_equal(
        queries.plan_changed_slices(spark, tmp_path), [(1, 2023, LATE, None, path)]
    )


def test_refresh_is_idempotent_and_retries_only_failed_slices(lake, tables):
    failures = [(BROKEN, "not_an_array"), (SILENT, "no_answer")]
    loaded = [(code, None) for code in (REVISED, EMPTIED, NEW)]
    for expected in (failures + loaded, failures):
        assert_rows_equal(
            run_refresh(lake, tables).select("commodityCode", "fault"), expected
        )
        assert_refreshed(lake)


@pytest.mark.parametrize(
    "table", ["release_catalog", "exports", "release_state", "category_week"]
)
def test_refresh_recovers_from_interrupted_write(lake, tables, monkeypatch, table):
    original_write = SnapshotTable._write

    def interrupt_table_write(self, *args):
        if self.path == lake.path(table):
            raise InterruptedError
        original_write(self, *args)

    service = RecordedService(tables)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "_write", interrupt_table_write)
        refresh.refresh_all(lake, service, tables["categories"])
    if table != "category_week":
        assert_rows_equal(lake.release_state.read(), tables["release_state"].collect())

    restarted_lake = Lake(lake.spark, lake.root)
    mart = refresh.refresh_all(restarted_lake, service, tables["categories"])[
        "category_week"
    ]
    assert_refreshed(restarted_lake)
    assert_rows_equal(
        mart.select("weekendingDate", "weeklyExports"),
        [(week(0), 84.0), (week(1), None)],
    )


def test_backfill_ignores_and_preserves_release_state(lake, tables):
    refresh.backfill_commodity(
        lake, RecordedService(tables), tables["release_catalog"], UNCHANGED
    )
    expected = [(code, 9 if code == UNCHANGED else 1) for code in [*STORED_CODES, None]]
    assert_rows_equal(
        lake.exports.read().select("commodityCode", "weeklyExports"), expected
    )
    assert len(lake.release_state.versions()) == 1


def test_weekly_mart_stays_in_sync_with_export_store(lake, tables):
    mart = WeeklyMart(lake, "mart", tables.lookups(), tables["categories"])

    def update_and_assert_totals(*expected):
        mart.update(lake.exports)
        assert_rows_equal(
            mart.read().select("weekendingDate", "weeklyExports"), expected
        )

    update_and_assert_totals((week(0), 4.0), (week(1), 1.0), (week(2), 1.0))
    run_refresh(lake, tables)
    update_and_assert_totals((week(0), 84.0), (week(1), None))
    update_and_assert_totals((week(0), 84.0), (week(1), None))
    assert [version.scope for version in mart.table.versions()] == ["full", "changes"]
    for code in (REVISED, UNCHANGED):
        refresh.backfill_commodity(
            lake, RecordedService(tables), tables["release_catalog"], code
        )
    update_and_assert_totals((week(0), 92.0), (week(1), None))
    lake.exports.compact()
    update_and_assert_totals((week(0), 92.0), (week(1), None))


@pytest.mark.parametrize("compact", [ExportStore.compact, ExportStore.fold_updates])
def test_mart_updates_incrementally_after_compaction_unless_history_is_vacuumed(
    spark, lake, tables, compact
):
    mart = WeeklyMart(lake, "mart", tables.lookups(), tables["categories"])
    mart.update(lake.exports)

    def revise_and_compact(shipped):
        responses = create_df(
            spark, "export_responses", [response(shipped, [shipped], UNCHANGED)]
        )
        lake.exports.replace_slices(parse_valid_responses(responses))
        compact(lake.exports)

    def update_and_assert_write(scope, *expected):
        mart.update(lake.exports)
        latest = mart.table.versions()[-1]
        assert latest.scope == scope
        assert_rows_equal(
            mart.table.written([latest]).select("weekendingDate", "weeklyExports"),
            expected,
        )

    revise_and_compact(11)
    update_and_assert_write("changes", (week(0), 14))
    lake.exports.table.vacuum(grace_seconds=0)
    revise_and_compact(21)
    update_and_assert_write("changes", (week(0), 24))
    revise_and_compact(31)
    lake.exports.table.vacuum(grace_seconds=0)
    update_and_assert_write("full", (week(0), 34), (week(1), 1), (week(2), 1))


def test_valid_latest_poll_is_parsed_once_and_older_polls_are_skipped(
    spark, lake, monkeypatch
):
    parsed_counts = []
    original_validate = lists.validate_list

    def count_and_validate(poll, endpoint):
        parsed_counts.append(poll.count())
        return original_validate(poll, endpoint)

    monkeypatch.setattr(lists, "validate_list", count_and_validate)
    polls = [(n, week(n), "regions", f'[{{"regionId": {n}}}]') for n in range(9)]
    lists.refresh_lists(lake, create_df(spark, "lookup_payloads", polls))
    assert parsed_counts == [1]
    assert_rows_equal(lake.lookups().regions, [(8, None)])


def test_lookup_table_is_preserved_when_no_poll_is_valid(spark, lake):
    def refresh_regions(*polls):
        rows = [
            (n, timestamp, "regions", body) for n, (timestamp, body) in enumerate(polls)
        ]
        lists.refresh_lists(lake, create_df(spark, "lookup_payloads", rows))
        return lake.lookups().regions

    body1 = '[{"regionId": 1}]'
    body2 = '[{"regionId": "2"}]'
    assert_rows_equal(
        refresh_regions((EARLY, body1), (EARLY, body2), (LATE, body1), (LATE, "[")),
        [(1, None), (2, None)],
    )
    report = lists.poll_report(lake).read().drop("endpoint")
    assert_rows_equal(report, [(EARLY, 2, 0, None), (LATE, 2, 1, "not_an_array")])
    assert_rows_equal(refresh_regions((LATE, None)), [(1, None), (2, None)])
    assert_rows_equal(refresh_regions((LATE, "[]")), [])


def test_rearchiving_replaces_matching_entry_and_preserves_others(spark, lake):
    polls = create_df(
        spark, "lookup_payloads", [(1, EARLY, "ports", "[0]"), (2, LATE, "ports", "[]")]
    )
    edge_case_body = '[ {"a": 1.50, "a": null}, "é\\n" ]'
    for responses in (
        [response(1, "[1]"), response(2, "[2]", 102)],
        [response(3, edge_case_body)],
    ):
        payloads.archive_payloads(
            lake, polls, create_df(spark, "export_responses", responses)
        )
    assert_rows_equal(
        payloads.read_archived_slice(lake, 101, 2023), [(edge_case_body,)]
    )
    assert_rows_equal(payloads.read_archived_slice(lake, 102, 2023), [("[2]",)])
    assert_rows_equal(payloads.read_archived_list(lake, "ports"), [("[]",)])


def test_merge_is_order_independent_and_idempotent(spark, lake):
    stored = [
        record(when=n, shipped=shipped) for n, shipped in [(0, 1), (2, 3), (2, 4)]
    ]
    responses = [response(1, [10, 11]), response(2, [None])]
    for ordered_responses in (responses, [*reversed(responses), responses[0]]):
        revisions.initialize_latest_records(lake, create_df(spark, "exports", stored))
        for response_row in ordered_responses:
            revisions.merge_latest_records(
                lake, create_df(spark, "export_responses", [response_row])
            )
        merged = (
            revisions.latest_records(lake).read().select("weeklyExports", "responseId")
        )
        assert_rows_equal(merged, [(None, 2), (11, 1), (4, None)])
