"""Time expressions: ISO 8601 instants, fixed-width buckets, hour offsets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

# An ISO 8601 date-time with optional seconds and fraction, and a zone that is
# 'Z' or an hour:minute offset.  Anything else is not a usable instant.
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_iso_instant(text: Column) -> Column:
    """The instant an ISO 8601 text with a zone denotes, to the microsecond; NULL for any other text."""
    with_seconds = F.regexp_replace(text, r"T(\d{2}:\d{2})([Z+-])", "T$1:00$2")
    return F.when(text.rlike(ISO_INSTANT_REGEX), with_seconds.try_cast("timestamp"))


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since 1970-01-01 UTC."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def ten_minute_bucket(ts: Column) -> Column:
    """Start of the 10-minute bucket of a timestamp (10:09:59 -> 10:00)."""
    return floor_to_seconds(ts, 600)


def hours_between(start: Column, end: Column) -> Column:
    """Signed hours from ``start`` to ``end`` as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def to_utc_datetime(value: str | _dt.datetime) -> _dt.datetime:
    """A timezone-aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def to_micros(value: str | _dt.datetime) -> int:
    """Microseconds since 1970-01-01 UTC of a UTC instant."""
    delta = to_utc_datetime(value) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def timestamp_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def to_interval_micros(value: str | _dt.timedelta | int | float) -> int:
    """Microseconds of a duration: a timedelta, a number of hours or '6 hours'-style text."""
    if isinstance(value, _dt.timedelta):
        return (value.days * 86_400 + value.seconds) * MICROS_PER_SECOND + value.microseconds
    if isinstance(value, (int, float)):
        return int(round(value * MICROS_PER_HOUR))
    amount, unit = value.split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}[unit]
    return int(round(float(amount) * seconds * MICROS_PER_SECOND))


def shift(ts: Column, micros: int | Column) -> Column:
    """``ts`` moved by a signed number of microseconds."""
    amount = F.lit(micros) if isinstance(micros, int) else micros
    return F.timestamp_micros(F.unix_micros(ts) + amount)
