"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Maximum number of seconds that converts to milliseconds without overflowing a bigint.
_MAX_SECONDS = (2**63 - 1) // 1000


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact for every bigint."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing `timestamp`, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `period`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`."""
    return floor_div(micros_between(start, end), to_micros(unit))


def needs_clock_fallback(first_crawled: Column) -> Column:
    """Return whether the crawler's epoch seconds are unset or not convertible to milliseconds."""
    return ~first_crawled.between(1, _MAX_SECONDS)


def event_time(first_crawled: Column, clock_ms: int | None = None) -> Column:
    """Convert the crawler's epoch seconds to milliseconds, falling back to `clock_ms` if invalid.

    The unit is not inferred: a value that is already in milliseconds is multiplied too. Without
    `clock_ms`, the fallback is the processing time of the query or micro-batch.
    """
    fallback_ms = (
        F.unix_millis(F.current_timestamp()) if clock_ms is None else F.lit(clock_ms)
    )
    return F.when(needs_clock_fallback(first_crawled), fallback_ms).otherwise(
        F.try_multiply(first_crawled, F.lit(1000))
    )
