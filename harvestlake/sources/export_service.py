"""Live and recorded implementations of the export service. Every load job can run against either."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.functions.request_paths import LIST_ENDPOINTS, slice_path
from harvestlake.operators.records import validate_list_payloads, validate_responses
from harvestlake.operators.rows import (
    get_latest_response_ids,
    filter_responses_by_id,
    get_top_n_per_group,
)
from harvestlake.schemas import SLICE
from harvestlake.sources.http import ApiClient, replay
from harvestlake.sources.tables import Tables
from harvestlake.storage.lake import Lake

_REPLAY_CLIENT = ApiClient(
    "recorded://exports", connections=None, transport=replay, pause_seconds=0
)


class ExportService(Protocol):
    """Source interface used by the load jobs."""

    def lists(self) -> DataFrame:
        """Return the lookup and catalog payloads with ``endpoint``, ``polledAt`` and ``body``."""

    def slices(self, slice_keys: DataFrame, staging_dir: str) -> DataFrame:
        """Return at most one validated response per requested slice, staged in ``staging_dir``.

        Columns include the slice key, ``responseId``, ``calls``, ``status``, ``records`` and
        ``fault``.
        """


@dataclass(frozen=True)
class RecordedService:
    """Export service backed by the ``lookup_payloads`` and ``export_responses`` tables.

    Returns the latest recorded response for each slice, even if it is invalid.
    """

    tables: Tables

    def lists(self) -> DataFrame:
        return self.tables.for_parsing("lookup_payloads")

    def slices(self, slice_keys: DataFrame, staging_dir: str) -> DataFrame:
        latest_ids = get_latest_response_ids(self.tables["export_responses"], SLICE)
        requested_ids = latest_ids.join(slice_keys, list(SLICE), "semi")
        responses = filter_responses_by_id(
            self.tables.for_parsing("export_responses"), requested_ids, staging_dir
        )
        attempt_count = F.lit(1).cast("bigint").alias("calls")
        raw = responses.select(*SLICE, "responseId", attempt_count, "status", "body")
        return materialize(validate_responses(raw), staging_dir)


class LiveService:
    """Calls the live API, retries failed or invalid responses, and logs all responses to the lake."""

    def __init__(self, lake: Lake, client: ApiClient) -> None:
        self.lake, self.client = lake, client

    def lists(self) -> DataFrame:
        path = F.explode(F.lit([*LIST_ENDPOINTS])).alias("requestPath")
        null_polled_at = F.lit(None).cast("timestamp_ntz").alias("polledAt")
        return self.poll_lists(self.lake.spark.range(1).select(path, null_polled_at))

    def slices(self, slice_keys: DataFrame, staging_dir: str) -> DataFrame:
        now = F.localtimestamp().alias("polledAt")
        return self.poll_slices(slice_keys.select(*SLICE, now), staging_dir)

    def poll_lists(self, requests: DataFrame) -> DataFrame:
        """Fetch the list endpoint at each ``requestPath``, then log and return the payloads.

        If ``polledAt`` is null, each attempt counts as a separate poll, so a rejected payload does
        not invalidate a successful retry. Failed attempts get a null body so that error pages are
        not parsed as list data.
        """
        log = self.lake.logged_lists
        success_body = F.when(F.col("status") < 400, F.col("body"))
        with staging_area(self.lake.spark) as staging_dir:
            attempts, _ = self.client.call_until_sound(
                requests.withColumn("endpoint", F.col("requestPath")),
                lambda raw: validate_list_payloads(
                    raw.withColumn("body", success_body)
                ),
                staging_dir,
            )
            log_entries = attempts.filter(
                F.col("status").isNotNull() | (F.col("calls") == 1)
            ).select(
                (F.monotonically_increasing_id() + log.next_id()).alias("payloadId"),
                F.coalesce("polledAt", "fetchedAt").alias("polledAt"),
                "endpoint",
                success_body.alias("body"),
            )
            payloads = materialize(log_entries)
        log.add(payloads)
        return payloads

    def poll_slices(self, requests: DataFrame, staging_dir: str) -> DataFrame:
        """Fetch each slice per ``polledAt``, log all attempts, and return each request's last one."""
        log = self.lake.logged_responses
        max_attempts = self.client.retries + 1
        sorted_requests = requests.withColumn("requestPath", slice_path()).orderBy(
            "polledAt", *SLICE
        )
        attempts, validated = self.client.call_until_sound(
            sorted_requests,
            lambda raw: validate_responses(raw, F.col("status") < 400),
            staging_dir,
        )
        response_id = F.col("requestId") * max_attempts + F.col("calls") + log.next_id()
        log.add(attempts.withColumn("responseId", response_id))
        final_attempts = validated.filter(
            F.col("fault").isNull() | (F.col("calls") == max_attempts)
        )
        return final_attempts.withColumn("responseId", response_id)


class ReplayService(LiveService):
    """Replays recorded responses through the live service's client and logging logic."""

    def __init__(self, lake: Lake, tables: Tables) -> None:
        super().__init__(lake, _REPLAY_CLIENT)
        self.tables = tables

    def lists(self) -> DataFrame:
        """Replay the latest valid poll of each list endpoint, with one request per payload."""
        payloads = self.tables.for_parsing("lookup_payloads")
        polls = validate_list_payloads(payloads).groupBy("endpoint", "polledAt")
        valid_polls = polls.agg(F.count("fault").alias("faults")).filter("faults = 0")
        latest = valid_polls.groupBy("endpoint").agg(
            F.max("polledAt").alias("polledAt")
        )
        return self._replay_lists(payloads.join(latest, latest.columns, "semi"))

    def slices(self, slice_keys: DataFrame, staging_dir: str) -> DataFrame:
        """Replay each slice's latest poll. Attempts beyond those recorded get no response."""
        recorded = get_recorded_requests(self.latest_polls(), self.client.retries)
        requests = slice_keys.select(*SLICE).join(recorded, list(SLICE), "left")
        polled_at = F.coalesce("polledAt", F.localtimestamp())
        return self.poll_slices(requests.withColumn("polledAt", polled_at), staging_dir)

    def replay_all_polls(self) -> None:
        """Replay every recorded request to populate the response logs."""
        payloads = self.tables["lookup_payloads"]
        self._replay_lists(payloads.filter(F.col("endpoint").isin([*LIST_ENDPOINTS])))
        requests = get_recorded_requests(
            self.tables["export_responses"], self.client.retries
        )
        with staging_area(self.lake.spark) as staging_dir:
            self.poll_slices(requests, staging_dir)

    def latest_polls(self) -> DataFrame:
        """Return the recorded responses from each slice's latest poll."""
        responses = self.tables["export_responses"]
        latest = responses.groupBy(*SLICE).agg(F.max("polledAt").alias("polledAt"))
        return responses.join(latest, latest.columns, "semi")

    def recorded_ids(self) -> DataFrame:
        """Map each slice and attempt number (``calls``) to its recorded ``responseId``."""
        attempts = get_top_n_per_group(
            self.latest_polls(), SLICE, ["responseId"], self.client.retries + 1
        )
        return attempts.select(*SLICE, F.col("place").alias("calls"), "responseId")

    def _replay_lists(self, payloads: DataFrame) -> DataFrame:
        responses = F.array(F.struct(F.lit(200).alias("status"), "body")).alias(
            "replies"
        )
        path = F.col("endpoint").alias("requestPath")
        return self.poll_lists(payloads.select(path, "polledAt", responses))


def get_recorded_requests(responses: DataFrame, retries: int) -> DataFrame:
    """Return one row per slice and poll, with its responses collected in order as ``replies``.

    Only the first ``retries + 1`` responses are kept, since the client cannot consume more.
    """
    request_keys = [*SLICE, "polledAt"]
    sorted_responses = F.array_sort(
        F.collect_list(F.struct("responseId", "status", "body"))
    )
    within_retry_limit = get_top_n_per_group(
        responses, request_keys, ["responseId"], retries + 1
    )
    return within_retry_limit.groupBy(*request_keys).agg(
        sorted_responses.alias("replies")
    )


def replay_requests(responses: DataFrame, retries: int = 3) -> DataFrame:
    """Replay every recorded request through the client to evaluate a retry limit."""
    requests = get_recorded_requests(responses, retries).withColumn(
        "requestPath", slice_path()
    )
    return replace(_REPLAY_CLIENT, retries=retries).fetch(
        requests, consumed=["replies"]
    )
