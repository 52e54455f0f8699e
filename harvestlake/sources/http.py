"""Execute a DataFrame of HTTP requests in parallel on the executors, with retries."""

from __future__ import annotations

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.operators.skew import spread
from harvestlake.schemas import declare_schema
from harvestlake.session import configure

# (status, body); the status is None if no response was received.
Reply = tuple[int | None, str | None]
# Maps a URL, headers and request row to lazy responses. Each iteration makes one more attempt.
Transport = Callable[[str, Mapping[str, str], Mapping], Iterable[Reply]]

_OUTCOME_SCHEMA = pa.schema(
    {
        "calls": pa.int64(),
        "succeeded": pa.bool_(),
        "status": pa.int32(),
        "body": pa.string(),
    }
)
_MAX_BODIES_IN_MEMORY = 32


@dataclass(frozen=True)
class UrlTransport:
    """Transport for ``http(s)://`` services or a ``file://`` mirror, with exponential backoff."""

    timeout_seconds: float = 60.0
    first_pause_seconds: float = 1.0

    def __call__(
        self, url: str, headers: Mapping[str, str], row: Mapping
    ) -> Iterator[Reply]:
        for attempt in count():
            yield self._get(url, headers)
            time.sleep(self.first_pause_seconds * 2**attempt)

    def _get(self, url: str, headers: Mapping[str, str]) -> Reply:
        request = urllib.request.Request(url)
        for name, value in headers.items():
            # A redirect must not leak the API key to another host.
            request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status or 200, response.read().decode("utf-8-sig")
        except urllib.error.HTTPError as error:
            return error.code, _read_error_body(error)
        except (OSError, http.client.HTTPException, UnicodeError):
            return None, None


def _read_error_body(error: urllib.error.HTTPError) -> str | None:
    try:
        return error.read().decode(errors="replace") or None
    except (OSError, http.client.HTTPException):
        return None


@dataclass(frozen=True)
class ApiClient:
    """Client for a JSON API.

    The API key is read on the executors from the environment variable ``key_variable``, so it never
    appears in a query plan, log or table. It is sent in the ``API_KEY`` header, or as the query
    parameter ``key_parameter`` if set. ``connections`` limits the number of concurrent requests.
    """

    base_url: str
    key_variable: str = "EXPORT_API_KEY"
    key_parameter: str | None = None
    retries: int = 3
    connections: int | None = 8
    transport: Transport = UrlTransport()
    calls_per_wave: int = 10_000
    pause_seconds: float = 1.0

    def fetch(self, requests: DataFrame, consumed: Iterable[str] = ()) -> DataFrame:
        """Request each row's ``requestPath`` until the status is below 400 or retries run out.

        Adds ``calls``, ``succeeded``, the last ``status`` and, on success, ``body``. Failed
        requests are returned as rows too. Columns in ``consumed`` are passed to the transport and
        then dropped. Every action on the result calls the API again, so materialize it first.
        """
        results_df = self._outcomes(requests, consumed, self.retries + 1)
        return results_df.withColumn("body", F.when(F.col("succeeded"), F.col("body")))

    def call_until_sound(
        self,
        requests: DataFrame,
        validate: Callable[[DataFrame], DataFrame],
        staging_dir: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Request each ``requestPath`` until ``validate`` reports no ``fault`` or retries run out.

        Returns raw and validated DataFrames of all attempts, staged under ``staging_dir``. Each
        attempt has its request's columns, a ``requestId`` that increases in request order, the
        number of ``calls`` so far, ``fetchedAt``, ``status`` and, in the raw DataFrame, ``body``.

        Each pass makes one attempt per pending request. Bodies are written to files first and then
        parsed on all cores, so ``connections`` limits request concurrency but not parsing.
        """
        with_id_df = requests.withColumn("requestId", F.monotonically_increasing_id())
        pending_df = materialize(with_id_df, staging_dir)
        raw_dfs = []
        validated_dfs = []
        while True:
            raw_dfs.append(
                self._land(
                    pending_df, len(raw_dfs), f"{staging_dir}/{uuid.uuid4().hex}"
                )
            )
            validated_dfs.append(
                materialize(validate(spread(raw_dfs[-1])), staging_dir)
            )
            failed_df = filter_not_null(validated_dfs[-1], "fault").select("requestId")
            if len(raw_dfs) > self.retries or failed_df.isEmpty():
                return union_all(*raw_dfs), union_all(*validated_dfs)
            pending_df = materialize(
                pending_df.join(failed_df, "requestId", "semi"), staging_dir
            )
            time.sleep(self.pause_seconds * 2 ** (len(raw_dfs) - 1))

    def _land(
        self, requests: DataFrame, prior_calls: int, output_dir: str
    ) -> DataFrame:
        """Send each request once and write responses in batches, so a lost task resends few."""
        num_batches = (
            max(-(-requests.count() // self.calls_per_wave), 1)
            if self.connections
            else 1
        )
        attempt_df = requests.withColumn("earlierCalls", F.lit(prior_calls))
        metadata = {
            "calls": F.lit(prior_calls + 1).cast("bigint"),
            "fetchedAt": F.localtimestamp(),
        }
        for i in range(num_batches):
            batch_df = attempt_df.filter(
                F.pmod(F.xxhash64("requestId"), F.lit(num_batches)) == i
            )
            results_df = self._outcomes(
                batch_df, ["replies", "earlierCalls"], most_calls=1
            )
            responses_df = results_df.drop("succeeded").withColumns(metadata)
            responses_df.write.mode("append").parquet(output_dir)
        return requests.sparkSession.read.schema(responses_df.schema).parquet(
            output_dir
        )

    def _outcomes(
        self, requests: DataFrame, consumed: Iterable[str], most_calls: int
    ) -> DataFrame:
        configure(requests.sparkSession)
        base_schema = requests.drop(*consumed).schema
        base_columns = base_schema.names

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_BODIES_IN_MEMORY):
                    chunk = batch.slice(start, _MAX_BODIES_IN_MEMORY)
                    results = zip(
                        *(self._call(row, most_calls) for row in chunk.to_pylist())
                    )
                    output = chunk.select(base_columns)
                    for field, values in zip(_OUTCOME_SCHEMA, results):
                        output = output.append_column(
                            field, pa.array(values, field.type)
                        )
                    yield output

        schema = declare_schema(
            base_schema, calls="int", succeeded="bool", status="int32", body="str"
        )
        if self.connections:
            requests = requests.repartition(self.connections)
        return requests.mapInArrow(fetch_partition, schema)

    def _call(
        self, row: Mapping, most_calls: int
    ) -> tuple[int, bool, int | None, str | None]:
        responses = islice(
            self.transport(*self._address(row["requestPath"]), row), most_calls
        )
        attempts, status, body = 0, None, None
        for attempts, (status, body) in enumerate(responses, start=1):
            if status is not None and status < 400:
                return attempts, True, status, body
        return attempts, False, status, body

    def _address(self, path: str) -> tuple[str, dict[str, str]]:
        url = f"{self.base_url.rstrip('/')}/{path}"
        api_key = os.environ.get(self.key_variable, "")
        headers = {"Accept": "application/json"}
        if self.key_parameter is None:
            return url, {**headers, "API_KEY": api_key}
        separator = "&" if "?" in path else "?"
        return (
            url + separator + urllib.parse.urlencode({self.key_parameter: api_key}),
            headers,
        )


def replay(url: str, headers: Mapping[str, str], row: Mapping) -> Iterator[Reply]:
    """Transport that replays each response recorded in the request row's ``replies`` once."""
    remaining = (row["replies"] or [])[row.get("earlierCalls", 0) :]
    return ((response["status"], response["body"]) for response in remaining)
