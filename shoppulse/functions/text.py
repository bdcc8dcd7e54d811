"""Strict parsers for log line fields.

All parsers ignore leading and trailing padding and return null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    convert_timezone,
    lit,
    timestamp_seconds,
    when,
)

# Every character up to and including the space, U+0000 to U+0020.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_INTEGER_PATTERN = r"\A[\x00- ]*+[+-]?[0-9]++[\x00- ]*+\z"
_LOG_TIMESTAMP_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

# Valid event times have ten digits in epoch seconds. This range also rejects epoch milliseconds.
EARLIEST_EPOCH_SECOND = 1_000_000_000
LATEST_EPOCH_SECOND = 9_999_999_999


def trimmed(field: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(field, lit(_TRIM_CHARS))


def parse_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits in ``data_type``."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def epoch_time(field: Column) -> Column:
    """Parse integer epoch seconds into a timestamp within the valid event-time range."""
    return _to_valid_timestamp(parse_integer(field))


def parse_log_timestamp(field: Column, timezone: str = "UTC") -> Column:
    """Strictly parse a valid, in-range ``dd/MM/yyyy:HH:mm:ss`` timestamp in ``timezone``."""
    text = trimmed(field)
    day, month, year, time_of_day = (
        text.substr(*span) for span in ((1, 2), (4, 2), (7, 4), (12, 8))
    )
    iso_text = concat_ws("T", concat_ws("-", year, month, day), time_of_day)
    ts_ntz = iso_text.try_cast("timestamp_ntz")
    if timezone != "UTC":
        ts_ntz = convert_timezone(lit(timezone), lit("UTC"), ts_ntz)
    seconds = (ts_ntz - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
    return _to_valid_timestamp(seconds, text.rlike(_LOG_TIMESTAMP_PATTERN))


def _to_valid_timestamp(
    seconds: Column, is_well_formed: Column | bool = True
) -> Column:
    is_in_range = seconds.between(EARLIEST_EPOCH_SECOND, LATEST_EPOCH_SECOND)
    return when(is_in_range & is_well_formed, timestamp_seconds(seconds))
