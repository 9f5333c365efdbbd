"""Timestamp parsing, formatting and bucketing, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.common import as_column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def parse_event_time(text: Column | str = "timestamp") -> Column:
    """Parse a full ISO-8601 timestamp with a UTC offset, returning null for any other input.

    The format is validated first because Spark's cast also accepts a bare date, or a timestamp
    without an offset, and fills in the missing parts with defaults.
    """
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_ZONE_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss[.ffffff]`` as a UTC timestamp, returning null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a UTC string accepted by :func:`parse_utc_timestamp`."""
    return _to_utc_ntz(timestamp).cast("string")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO-8601 string accepted by :func:`parse_event_time`."""
    return concat(
        replace(format_utc_timestamp(timestamp), lit(" "), lit("T")), lit("+00:00")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros`` since the Unix epoch."""
    return timestamp_micros(
        floor_div(unix_micros(timestamp), interval_micros) * interval_micros
    )
