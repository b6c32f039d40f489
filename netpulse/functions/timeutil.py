"""Time helpers that never depend on the session time zone.

Timestamps are compared, truncated and turned into dates through epoch
microseconds, so results are the same whatever zone a session runs in.
Report clocks (``as_of``) become literals, which Catalyst folds into the
scan's pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Wire time text: yyyy-MM-dd, a space or T, HH:mm:ss, an optional fraction of
# up to six digits, an optional Z.
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc_datetime(value: datetime | date | str | None) -> datetime:
    """Normalise a clock argument to an aware UTC datetime; None is now."""
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1]
        value = datetime.fromisoformat(text)
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: datetime | date | str | None) -> int:
    dt = to_utc_datetime(value)
    delta = dt - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value: datetime | date | str | None) -> Column:
    """A timestamp literal for a UTC clock value."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def lookback_bounds(as_of, lookback: timedelta) -> tuple[Column, Column]:
    """(timestamp lower bound, date lower bound) for ``ts >= as_of - lookback``.

    The date bound lets a date-partitioned table prune partitions; it is
    implied by the timestamp bound, so it never changes a result.
    """
    lo = to_utc_datetime(as_of) - lookback
    return ts_literal(lo), F.lit(lo.date())


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    u = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_to(ts: Column | str, unit_micros: int) -> Column:
    """Truncate a timestamp to whole UTC units (minute, hour, ...)."""
    u = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(unit_micros)))


def hour_of(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def minute_of(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def parse_wire_time(text: Column | str) -> Column:
    """Parse wire time text as UTC; anything off the pattern is NULL, never an error."""
    s = F.col(text) if isinstance(text, str) else text
    # An explicit Z makes the cast read the text as UTC in any session zone.
    normalised = F.concat(F.rtrim(s, F.lit("Z")), F.lit("Z"))
    return F.when(s.rlike(WIRE_TIME_PATTERN), normalised.try_cast("timestamp"))


def _fraction_text(u: Column) -> Column:
    frac = F.pmod(u, F.lit(1_000_000))
    return F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))


def format_utc(ts: Column | str, sep: str = " ") -> Column:
    """Text yyyy-MM-dd HH:mm:ss[.ffffff] in UTC, the fraction omitted when zero.

    ``sep`` is the date/time separator (a space for sniff times, ``T`` for ISO).
    The session must be in UTC (job functions ensure it).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    u = F.unix_micros(c)
    pattern = "yyyy-MM-dd'T'HH:mm:ss" if sep == "T" else "yyyy-MM-dd HH:mm:ss"
    return F.concat(F.date_format(c, pattern), _fraction_text(u))
