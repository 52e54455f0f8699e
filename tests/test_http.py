"""Offline tests for the HTTP client. All API keys and URLs are fake."""

import urllib.error
import urllib.request
from itertools import islice

from harvestlake.sources.energy_service import (
    create_energy_client,
    fetch_routes,
    selected_fields,
)
from harvestlake.sources.http import ApiClient, UrlTransport, replay
from tests.support import assert_rows_equal


def echo_transport():
    """Return a stub transport that echoes the request URL and headers."""
    return lambda url, headers, row: [(200, f"{url} {sorted(headers.items())}")]


def test_retries_stop_on_success_max_attempts_or_exhausted_responses(spark):
    responses_by_path = {
        "at once": [(200, "a"), (200, "b")],
        "last chance": [(500, "x"), (None, None), (429, "x"), (304, "c")],
        "too late": [(500, "x")] * 3 + [(503, "x"), (200, "d")],
        "silent": [(None, None)],
    }
    schema = "requestPath string, replies array<struct<status: int, body: string>>"
    requests_df = spark.createDataFrame(list(responses_by_path.items()), schema)
    assert_rows_equal(
        ApiClient("recorded://test", transport=replay).fetch(
            requests_df, consumed=["replies"]
        ),
        [
            ("at once", 1, True, 200, "a"),
            ("last chance", 4, True, 304, "c"),
            ("too late", 4, False, 503, None),
            ("silent", 1, False, None, None),
        ],
    )


def test_api_key_is_read_from_executor_env_and_excluded_from_results(
    spark, monkeypatch
):
    monkeypatch.setitem(spark.sparkContext.environment, "EXPORT_API_KEY", "made-up-key")
    requests_df = spark.createDataFrame([("regions",)], "requestPath string")
    responses_df = ApiClient(
        "https://exports.invalid/", transport=echo_transport()
    ).fetch(requests_df)
    headers = [("API_KEY", "made-up-key"), ("Accept", "application/json")]
    assert responses_df.first().body == f"https://exports.invalid/regions {headers}"
    assert "made-up-key" not in str(responses_df.drop("body").collect())


def test_energy_client_sends_api_key_in_query_string(spark, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, "ENERGY_API_KEY", "made&up")
    rows = [("power", None), ("gas", ["price", None, "stocks", "price"])]
    requests_df = spark.createDataFrame(
        rows, "route string, requestedFields array<string>"
    )
    client = create_energy_client("https://energy.invalid", transport=echo_transport())
    assert {
        row.body.split()[0] for row in fetch_routes(requests_df, client).collect()
    } == {
        "https://energy.invalid/v2/power/?api_key=made%26up",
        "https://energy.invalid/v2/gas/data?data[]=price&data[]=stocks&api_key=made%26up",
    }


def test_parses_fetched_energy_responses(spark):
    body = '{"response": {"data": [{"period": "2023-12", "price": "2.5"}]}}'
    client = create_energy_client(
        "https://energy.invalid", transport=lambda *args: [(200, body)]
    )
    requests_df = spark.sql(
        "SELECT 1L AS responseId, 'gas' AS route, array('price') requestedFields"
    )
    values_df = selected_fields(fetch_routes(requests_df, client))
    assert_rows_equal(
        values_df, [(1, 0, "price", "v2/gas/data?data[]=price", "2023-12", None, 2.5)]
    )


def test_transport_converts_errors_to_responses_with_exponential_backoff(monkeypatch):
    rate_limit_error = urllib.error.HTTPError("", 429, "", {}, None)
    errors = [rate_limit_error, TimeoutError(), urllib.error.URLError("")]
    delays, requests = [], []

    def failing_urlopen(request, timeout):
        requests.append(request)
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    monkeypatch.setattr("time.sleep", delays.append)
    responses = UrlTransport()(
        "https://exports.invalid/regions", {"API_KEY": "made-up-key"}, {}
    )
    assert list(islice(responses, 3)) == [(429, None), (None, None), (None, None)]
    assert delays == [1, 2]
    assert (
        not requests[0].headers
        and "made-up-key" in requests[0].unredirected_hdrs.values()
    )
