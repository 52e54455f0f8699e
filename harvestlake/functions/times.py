"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
DAY_MICROS = 86_400 * SECOND_MICROS
WEEK_MICROS = 7 * DAY_MICROS

# Regex for the yyyy-MM-ddTHH:mm:ss format.
ISO_SECONDS = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, returning null for other formats and invalid timestamps."""
    return F.when(text.rlike(rf"\A{ISO_SECONDS}\z"), text.try_cast("timestamp_ntz"))


def reporting_year(timestamp_col: Column | str) -> Column:
    """Return the calendar year of a week-ending date, which may differ from its market year."""
    return F.year(timestamp_col).cast("bigint").alias("reportingYear")


def in_year(timestamp_col: str, year: int) -> Column:
    """Build a calendar-year filter as a range predicate that can be pushed down to the scan."""
    start, end = (
        F.lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
    )
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)


def epoch_micros(timestamp_col: str) -> Column:
    """Return wall-clock microseconds since the epoch, for window ranges unaffected by DST."""
    elapsed = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * SECOND_MICROS).cast("bigint")


def hour_start(timestamp_col: str) -> Column:
    """Truncate to the hour without ``date_trunc``, which converts through the session time zone."""
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp_col))
