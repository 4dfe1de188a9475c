"""Arithmetic on timezone-naive UTC timestamps.

Spark's `date_trunc`, `unix_micros` and `timestamp_diff` convert through the session time zone, which shifts
values that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal in UTC."""
    return F.lit(as_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def days(num_days: Column | int) -> Column:
    """Return an interval of `num_days` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def periods_between(start: Column, end: Column, period_seconds: int) -> Column:
    """Return the number of periods from `start` to `end`, rounded toward negative infinity."""
    return F.floor(F.floor(seconds_between(start, end)).cast("bigint") / period_seconds)


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate `timestamp` to whole seconds."""
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("second"), timestamp) % 1
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def extract_date(text: Column, pattern: str) -> Column:
    """Extract a date using the (year, month, day) capture groups of `pattern`. Return null if missing or invalid."""
    return F.concat_ws(
        "-", *(F.regexp_extract(text, pattern, group) for group in (1, 2, 3))
    ).try_cast("date")
