"""Event-time arithmetic on the UTC epoch.

Everything is computed on epoch microseconds, so neither the session's time zone nor a daylight
saving change can move a window boundary or a deadline.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    window,
)

ZERO = timedelta(0)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length ``width`` that contains ``ts``."""
    return floor_div(unix_micros(ts), to_micros(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket`."""
    return timestamp_micros(bucket_index * to_micros(width))


def window_end(ts: Column | str, size: timedelta = HOUR) -> Column:
    """Return the exclusive end of the tumbling window that contains ``ts``."""
    return time_bucket_start(time_bucket(ts, size) + 1, size)


def tumbling_window(size: timedelta) -> Column:
    """Return the tumbling ``window`` of ``ts`` as a grouping key that a watermark can expire."""
    return window("ts", to_interval_string(size))


def epoch_seconds(ts: Column | str) -> Column:
    """Convert ``ts`` to epoch seconds, rounding down."""
    return time_bucket(ts, SECOND)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return pmod(time_bucket(ts, HOUR), lit(24)).cast("int")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of UTC midnight at the start of ``day``."""
    return time_bucket_start(unix_date(day).cast("bigint"), DAY)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by an exact duration, which may be negative."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal, or null for ``None``."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` in UTC, truncated to tenths of a second, like ``2024-03-04 01:00:05.0``."""
    tenths = pmod(time_bucket(ts, SECOND / 10), lit(864_000))
    return format_string(
        "%s %02d:%02d:%02d.%d",
        utc_day(ts).cast("string"),
        floor_div(tenths, 36_000),
        floor_div(tenths, 600) % 60,
        floor_div(tenths, 10) % 60,
        tenths % 10,
    )
