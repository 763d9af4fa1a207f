"""UTC time arithmetic. Uses epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(dt: datetime | date) -> int:
    """Convert to epoch microseconds, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_utc(dt: datetime | date) -> datetime:
    """Convert a date or datetime to a timezone-aware UTC datetime."""
    return from_micros(to_micros(dt))


def timestamp_literal(dt: datetime | date) -> Column:
    """Return a timestamp literal for a date or datetime."""
    return timestamp_micros(lit(to_micros(dt)))


def period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period containing ``micros``; negative before the epoch."""
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its minute, hour or other fixed-length period."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def minute_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the minute, aliased as ``minute_start``."""
    return period_start(timestamp, MINUTE).alias("minute_start")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(unix_micros(timestamp), DAY).cast("int"))


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)
