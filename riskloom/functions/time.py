"""Time expressions computed from epoch values, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
SECONDS_PER_DAY = 86_400
# Timestamps hold microseconds in 64 bits.
MAX_MILLIS = (2**63 - 1) // 1000


def as_timestamp(value) -> dt.datetime:
    """Normalise a parameter (ISO text, date or datetime) to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return as_timestamp(value).date()
    return value


def ts_lit(value) -> Column:
    """A timestamp literal for an instant, whatever the session time zone."""
    micros = int(as_timestamp(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def representable_millis(millis: Column) -> Column:
    """``millis`` as a long, or NULL beyond what a timestamp can hold, such as nanoseconds sent as milliseconds."""
    m = millis.cast("long")
    return F.when(m.between(-MAX_MILLIS, MAX_MILLIS), m)


def millis_to_seconds_ts(millis: Column) -> Column:
    """The instant ``millis`` after the epoch, truncated toward zero to whole seconds; NULL if no timestamp can hold it."""
    m = representable_millis(millis)
    return F.timestamp_seconds(((m - m % 1000) / 1000).cast("long"))


def millis_to_utc_date(millis: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds instant; NULL if no timestamp can hold it."""
    return F.date_from_unix_date(F.floor(representable_millis(millis) / F.lit(SECONDS_PER_DAY * 1000)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def floor_to(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
