"""Arithmetic on ``timestamp_ntz`` columns that hold UTC times.

These functions are independent of the session time zone. Casts to ``timestamp``, ``date_trunc`` and
``timestampdiff`` depend on it and give incorrect results around daylight saving transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, timestamp_micros

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"

# 2,000 Gregorian years: five cycles of 146,097 days, so month, day and time stay the same.
_EVENT_CLOCK_OFFSET_MICROS = 5 * 146_097 * 24 * MICROS_PER_HOUR


def time_literal(value: datetime | None) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if value is None:
        return expr("CAST(NULL AS timestamp_ntz)")
    return expr(f"timestamp_ntz '{value.isoformat(' ')}'")


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return expr(f"({end} - {start}) DIV INTERVAL '0.000001' SECOND")


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return micros_between(start, end) / 1e6


def time_bucket(time_col: str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``time_col``."""
    micros = micros_between(_EPOCH, time_col) + _EVENT_CLOCK_OFFSET_MICROS
    return call_function("div", micros, lit(bucket_micros))


def to_event_clock(time_col: str) -> Column:
    """Convert ``time_col`` to a ``timestamp`` for watermarking, shifted forward by 2,000 years.

    Watermarks do not support ``timestamp_ntz``. They are also initialized to 1970, so without the
    offset a record from a clock that was reset to 1970 would be late even in the first batch.
    """
    return timestamp_micros(
        micros_between(_EPOCH, time_col) + _EVENT_CLOCK_OFFSET_MICROS
    )


def from_event_clock(time_col: str) -> Column:
    """Convert a timestamp from ``to_event_clock`` back to the original ``timestamp_ntz``."""
    micros = f"unix_micros({time_col}) - {_EVENT_CLOCK_OFFSET_MICROS}"
    return expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")
