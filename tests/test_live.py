"""Live polling: retries, the raw response log and its downstream jobs. No network is used."""

import pytest

from harvestlake.plans import queries, refresh
from harvestlake.registry import discover_queries
from harvestlake.sources.export_service import LiveService
from harvestlake.sources.http import ApiClient
from harvestlake.storage.lake import Lake
from tests.support import (
    POLL_TIME,
    assert_rows_equal,
    create_df,
    response,
    to_json,
    week,
    write_tables,
)

VALID_BODY = response(0, [7])["body"]
# Deliberately truncated to simulate an incomplete response.
TRUNCATED_BODY = VALID_BODY[:20]


def flaky_client(**options):
    """Return a client that gets a 503, a truncated body, then a valid body.

    Responses for commodity 2 are always truncated.
    """
    valid_body = VALID_BODY
    truncated_body = TRUNCATED_BODY

    def transport(url, headers, row):
        complete_body = valid_body if "exports/" in url else "[]"
        responses = [
            (503, "[]"),
            (200, truncated_body),
            (200, complete_body),
            (None, None),
        ]
        return [responses[1 if "/2/" in url else row["earlierCalls"]]]

    return ApiClient(
        "https://exports.invalid", transport=transport, pause_seconds=0, **options
    )


def test_retries_invalid_responses_and_logs_every_attempt(spark, lake):
    service = LiveService(lake, flaky_client(connections=1, calls_per_wave=1))
    pending_slices = create_df(spark, "release_state", [(1, 2023), (2, 2023)])
    report = refresh.load_slices(lake, service, pending_slices)
    assert_rows_equal(
        report.select("commodityCode", "calls", "fault"),
        [(1, 3, None), (2, 4, "not_an_array")],
    )
    assert_rows_equal(
        lake.exports.read().select("commodityCode", "weeklyExports"), [(1, 7)]
    )

    logged = lake.logged_responses.read().orderBy("responseId").collect()
    assert [row.body for row in logged] == ["[]", TRUNCATED_BODY, VALID_BODY] + [
        TRUNCATED_BODY
    ] * 4
    assert len({row.responseId for row in logged}) == 7
    assert discover_queries()["payload_violations"](spark, lake.root).count() == 5
    assert (
        discover_queries()["record_history"](spark, lake.root).first().weeklyExports
        == 7
    )


def test_rejected_lookup_body_does_not_invalidate_retry(spark, lake):
    requests = spark.sql(
        "SELECT 'regions' AS requestPath, CAST(NULL AS TIMESTAMP_NTZ) polledAt"
    )
    LiveService(lake, flaky_client()).poll_lists(requests)
    logged = lake.logged_lists.read().orderBy("polledAt").collect()
    assert [row.body for row in logged] == [None, TRUNCATED_BODY, "[]"]
    assert len({row.polledAt for row in logged}) == 3


def test_parsing_parallelism_is_not_limited_by_connection_count(spark, tmp_path):
    partition_counts = []

    def validate(raw_df):
        partition_counts.append(raw_df.rdd.getNumPartitions())
        return raw_df.selectExpr("*", "string(NULL) AS fault")

    requests = spark.range(40).selectExpr("string(id) AS requestPath")
    flaky_client(connections=1).call_until_sound(requests, validate, str(tmp_path))
    assert partition_counts == [spark.sparkContext.defaultParallelism]


@pytest.fixture
def recorded(tmp_path):
    release = {"marketYear": 2023, "releaseTimeStamp": week(0)}
    catalog = [{"commodityCode": code, **release} for code in (1, 2)]
    return write_tables(
        tmp_path / "input",
        lookup_payloads=[(1, POLL_TIME, "datareleasedates", to_json(catalog))],
        export_responses=[
            response(5, TRUNCATED_BODY, 1),
            response(6, [3, 4], 1, status=206),
        ],
    )


def test_poll_logging_is_idempotent(spark, recorded, lake):
    first_run = queries.keep_raw_answers(spark, recorded, lake.root).collect()
    assert len(first_run) == 3
    assert_rows_equal(queries.keep_raw_answers(spark, recorded, lake.root), first_run)


def test_second_refresh_requests_only_failed_slices(spark, recorded, tmp_path):
    root = str(tmp_path / "lake")
    loaded = (1, 2023, 2, True, 6, 2, 7, week(0))
    failed = (2, 2023, 4, False, None, 0, None, None)
    assert_rows_equal(
        queries.live_service_refresh(spark, recorded, lake_root=root), [loaded, failed]
    )
    assert Lake(spark, root).logged_lists.read().count() == 1
    assert_rows_equal(
        queries.live_service_refresh(spark, recorded, lake_root=root), [failed]
    )
