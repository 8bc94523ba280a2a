"""Calendar fields of UTC instants.

They are computed from epoch microseconds, so they are the same whatever
the session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulso import config

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def as_instant(value) -> _dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text.

    Naive values are taken as UTC, never as local time.
    """
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if not isinstance(value, _dt.datetime):
        raise TypeError(f"expected a datetime or ISO text, got {value!r}")
    if value.tzinfo is None:
        return value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def instant_lit(value) -> Column:
    """Timestamp literal of a UTC instant."""
    return F.lit(as_instant(value)).cast("timestamp")


def _floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division of a bigint, exact for negative values too.

    The dividend is first made a multiple of the divisor, so the quotient is
    a whole number and the double division is exact at epoch magnitudes.
    """
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """UTC calendar date."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour 0-23 as bigint."""
    return _floor_div(F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)), _MICROS_PER_HOUR)


def weekday_name(date: Column) -> Column:
    """English weekday name of a date ('Monday')."""
    return F.date_format(date, "EEEE")


def utc_minute(ts: Column) -> Column:
    """The instant truncated to its UTC minute."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_MINUTE)))


def day_part(hour: Column, bands=config.DAY_PARTS, other: str = config.DAY_PART_OTHER) -> Column:
    """Label of the part of the day an hour falls in."""
    out = None
    for first, last, label in bands:
        cond = hour.between(first, last)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(other) if out is None else out.otherwise(F.lit(other))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero (negative when
    start is later)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    whole = _floor_div(F.abs(diff), _MICROS_PER_MINUTE)
    return F.when(diff >= 0, whole).otherwise(-whole)
