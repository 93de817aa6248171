"""Timestamps, durations and period arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from stockpulse.functions.text import strip_edges

# ISO-8601 local date-time: 'YYYY-MM-DD', a space or 'T', 'HH:MM:SS' and an
# optional fraction of a second.
ISO_LOCAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

MICROS_PER_MINUTE = 60_000_000.0


def lenient_timestamp(c: Column | str, source_type=None) -> Column:
    """A zone-less timestamp; text that is not an ISO local date-time, or names an
    impossible instant, gives null instead of an error."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(source_type, TimestampNTZType):
        return col
    if isinstance(source_type, (TimestampType, DateType)):
        return col.cast("timestamp_ntz")
    text = strip_edges(col)
    return F.when(text.rlike(ISO_LOCAL_TIMESTAMP), text.try_cast("timestamp_ntz"))


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """Signed whole microseconds from start to end; null if either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def micros_to_minutes(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col / F.lit(MICROS_PER_MINUTE)


def local_time(c: Column | str, zone: str = "America/Sao_Paulo") -> Column:
    """An instant as wall-clock time in ``zone``.  A value without a zone is taken as the session's wall clock."""
    col = F.col(c) if isinstance(c, str) else c
    return F.convert_timezone(None, F.lit(zone), col.cast("timestamp_ntz"))


def local_minute(c: Column | str, zone: str = "America/Sao_Paulo") -> Column:
    """``local_time`` truncated to the minute; identifies a refresh."""
    return F.date_trunc("minute", local_time(c, zone)).cast("timestamp_ntz")


def previous_period(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """The period of equal length that ends the day before ``start``."""
    check_period(start, end)
    length = (end - start).days + 1
    return start - dt.timedelta(days=length), start - dt.timedelta(days=1)


def month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    first = day.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def recent_window(today: dt.date) -> tuple[dt.date, dt.date]:
    """The history page's default period: a week back through today, never before the 1st."""
    return max(today.replace(day=1), today - dt.timedelta(days=7)), today


def check_period(start: dt.date, end: dt.date) -> None:
    """Reject an inverted period; a caller passing start > end made a mistake."""
    if start > end:
        raise ValueError(f"period start {start} is after its end {end}")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
