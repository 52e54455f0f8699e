"""Streaming jobs that consume catalog polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.request_paths import CATALOG_ENDPOINT
from harvestlake.functions.times import DAY_MICROS, SECOND_MICROS, epoch_micros
from harvestlake.operators.records import filter_valid_rows, succeeded, validate_list
from harvestlake.operators.releases import PREVIOUS_RELEASE_TIME_COL, RELEASE_TIME_COL
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.operators.skew import spread
from harvestlake.schemas import SLICE
from harvestlake.storage.lake import Lake
from harvestlake.streaming.jobs import StreamJob, recompute_affected_slices


def extract_polled_releases(payloads_df: DataFrame) -> DataFrame:
    """Extract each slice's release times, with ``polledAt``, from valid catalog payloads."""
    valid_df = filter_valid_rows(validate_list(spread(payloads_df), CATALOG_ENDPOINT))
    records_df = filter_not_null(
        valid_df.select("polledAt", F.inline("records")), *SLICE, RELEASE_TIME_COL
    )
    return records_df.select(*SLICE, "polledAt", RELEASE_TIME_COL)


def changes_between_polls(releases: DataFrame) -> DataFrame:
    """Return the polls where a slice's release changed, labeled 'new', 'revised' or 'rolled_back'."""
    current_release = F.col(RELEASE_TIME_COL)
    previous_release = F.col(PREVIOUS_RELEASE_TIME_COL)
    change_type = (
        F.when(previous_release.isNull(), "new")
        .when(current_release > previous_release, "revised")
        .when(current_release < previous_release, "rolled_back")
    )
    polls_df = releases.groupBy(*SLICE, "polledAt").agg(
        F.max(current_release).alias(RELEASE_TIME_COL)
    )
    poll_window = Window.partitionBy(*SLICE).orderBy("polledAt")
    lagged_df = polls_df.withColumn(
        PREVIOUS_RELEASE_TIME_COL, F.lag(current_release).over(poll_window)
    )
    return filter_not_null(
        lagged_df.withColumn("changeType", change_type), "changeType"
    )


def release_changes(lake: Lake, payloads_df: DataFrame) -> StreamJob:
    """Build a job that tracks release changes. Late-arriving polls correct earlier results."""
    releases_df = extract_polled_releases(payloads_df)
    return recompute_affected_slices(
        lake, "release_changes", releases_df, changes_between_polls
    )


def first_fetches(events: DataFrame) -> DataFrame:
    """For each release event (``isRelease``), find the first fetch of its slice within 24 hours.

    To avoid joining releases to fetches, both are sorted in one window per slice and day, with
    each release exploded into its own day and the next. Release times fall on whole seconds, so
    only the first fetch in each second is needed, which bounds the window partition size.
    """
    is_release = F.col("isRelease")
    event_time = F.col("time")
    grouped_by_second = events.groupBy(
        *SLICE, is_release, F.floor(epoch_micros("time") / SECOND_MICROS)
    )
    event_date = event_time.cast("date")
    day_buckets = F.when(
        is_release, F.array(event_date, F.date_add(event_date, 1))
    ).otherwise(F.array(event_date))
    latest_first_window = Window.partitionBy(*SLICE, "day").orderBy(event_time.desc())
    delay_micros = epoch_micros("nextCall") - epoch_micros("time")
    is_within_24h = delay_micros <= DAY_MICROS
    return (
        grouped_by_second.agg(F.min(event_time).alias("time"))
        .withColumn("day", F.explode(day_buckets))
        .withColumn(
            "nextCall", F.min(F.when(~is_release, event_time)).over(latest_first_window)
        )
        .filter(is_release)
        .groupBy(*SLICE, event_time.alias(RELEASE_TIME_COL))
        .agg(
            F.min(F.when(is_within_24h, F.col("nextCall"))).alias("firstFetchedAt"),
            F.min(F.when(is_within_24h, F.floor(delay_micros / SECOND_MICROS))).alias(
                "delaySeconds"
            ),
        )
    )


def release_to_fetch(
    lake: Lake, payloads_df: DataFrame, responses_df: DataFrame
) -> StreamJob:
    """Build a job that tracks release-to-fetch latency. A fetch may arrive before its release."""

    def to_events(df: DataFrame, time_col: str, is_release: bool) -> DataFrame:
        return df.select(
            *SLICE, F.col(time_col).alias("time"), F.lit(is_release).alias("isRelease")
        )

    events_df = union_all(
        to_events(extract_polled_releases(payloads_df), RELEASE_TIME_COL, True),
        to_events(succeeded(responses_df), "fetchedAt", False),
    )
    return recompute_affected_slices(lake, "release_fetches", events_df, first_fetches)
