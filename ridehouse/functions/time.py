"""Date and time expressions that do not depend on the session time zone.

Event times arrive as epoch seconds (UTC).  The warehouse stores Moscow wall
clock as ``TIMESTAMP_NTZ``; Moscow has kept a fixed UTC+3 offset since 2014,
so the conversion is plain arithmetic and gives the same answer whatever the
session zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Moscow wall clock offset from UTC, in seconds (UTC+3).
MOSCOW_OFFSET_SECONDS = 3 * 3600

# Upper bound of an open history version.
OPEN_END = dt.date(9999, 12, 31)


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``yyyy-MM-dd`` text or a date and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def open_end() -> Column:
    """The open end of a history version as a literal."""
    return F.lit(OPEN_END)


def moscow_time(epoch_seconds: Column) -> Column:
    """Epoch seconds to Moscow wall clock as TIMESTAMP_NTZ (NULL stays NULL)."""
    shifted = epoch_seconds + F.lit(MOSCOW_OFFSET_SECONDS)
    return F.timestamp_add("SECOND", shifted, _epoch_ntz())


def moscow_day(epoch_seconds: Column) -> Column:
    """Moscow calendar date of an epoch second, by integer arithmetic."""
    days = F.floor((epoch_seconds + F.lit(MOSCOW_OFFSET_SECONDS)) / F.lit(86400))
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (NTZ timestamps), NULL if either is NULL."""
    return F.timestamp_diff("SECOND", start, end)


def midnight_text(day: Column) -> Column:
    """``yyyy-MM-ddT00:00:00`` for a date column."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T00:00:00"))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def seconds_since_epoch(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to an NTZ timestamp."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), ts)


def at_second(seconds: Column) -> Column:
    """The NTZ timestamp so many seconds after 1970-01-01 00:00."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def hours_since_epoch(ts: Column) -> Column:
    """Whole hours from 1970-01-01 00:00 to an NTZ timestamp."""
    return F.timestamp_diff("HOUR", _epoch_ntz(), ts)


def minutes_since_epoch(ts: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to an NTZ timestamp."""
    return F.timestamp_diff("MINUTE", _epoch_ntz(), ts)


def hour_floor(ts: Column) -> Column:
    """An NTZ timestamp truncated to the hour, staying NTZ."""
    return F.timestamp_add("HOUR", hours_since_epoch(ts), _epoch_ntz())
