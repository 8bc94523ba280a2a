"""Safe casts and exact decimal arithmetic.

Every cast yields null instead of failing, so one dirty value never stops a
job under ANSI mode. Decimal helpers narrow their operands before
multiplying or dividing: Spark otherwise cuts a ``decimal(38,9)`` product or
quotient to scale 6 and rounds twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulso.config import MONEY

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# YYYY-MM-DD, optionally followed by ' ' or 'T', HH:MM:SS, a fraction of up
# to six digits and a 'Z' or +-HH:MM offset.
_TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def text_to_long(col: Column) -> Column:
    """Long from text that is an optional sign and ASCII digits only."""
    return F.when(col.rlike(_INTEGER_TEXT), col.try_cast("bigint"))


def text_to_money(col: Column) -> Column:
    """decimal(38,9) from text of an optional sign, digits and an optional
    '.' with digits; anything else (comma, space, exponent, NaN) is null."""
    return F.when(col.rlike(_DECIMAL_TEXT), col.try_cast(MONEY))


def text_to_timestamp(col: Column) -> Column:
    """UTC instant from ISO-like text; no offset means UTC, a bare date is
    midnight UTC, and any other form (or an impossible date) is null.

    The offset is always made explicit, so the session time zone plays no part.
    """
    date = F.regexp_extract(col, _TIMESTAMP_TEXT, 1)
    time = F.regexp_extract(col, _TIMESTAMP_TEXT, 2)
    frac = F.regexp_extract(col, _TIMESTAMP_TEXT, 3)
    zone = F.regexp_extract(col, _TIMESTAMP_TEXT, 4)
    iso = F.concat(
        date, F.lit("T"),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        frac,
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(col.rlike(_TIMESTAMP_TEXT), iso.try_cast("timestamp"))


def double_to_money(col: Column) -> Column:
    """decimal(38,9) of a double, rounded half away from zero; NaN and
    infinities are null."""
    return col.try_cast(MONEY)


def money(col: Column) -> Column:
    """Cast to the money type."""
    return col.cast(MONEY)


def money_times_units(price: Column, units: Column) -> Column:
    """Exact price x units at scale 9.

    ``decimal(24,9) * decimal(13,0)`` keeps scale 9; for wider values the whole
    and the fractional part of the price are multiplied apart. Null from 10^28 on.
    """
    narrow = price.try_cast("decimal(24,9)") * units.try_cast("decimal(13,0)")
    wide = units.cast("decimal(20,0)")
    whole = F.try_multiply(F.floor(price), wide).try_cast("decimal(28,0)")
    return F.coalesce(narrow, (whole + F.pmod(price, F.lit(1).cast("decimal(1,0)")) * wide).try_cast(MONEY)).cast(MONEY)


def money_minus(a: Column, b: Column) -> Column:
    """Exact a - b at scale 9 (Spark would keep only scale 8 for two
    decimal(38,9) operands)."""
    narrow = a.try_cast("decimal(37,9)") - b.try_cast("decimal(37,9)")
    return F.coalesce(narrow, F.try_subtract(a, b).try_cast(MONEY))  # equal types, or coalesce drops a digit


def round_money(col: Column, places: int = 2) -> Column:
    """Round half away from zero and keep the money type."""
    return F.round(col, places).cast(MONEY)


def _rounded_ratio(part: Column, whole: Column, power: int, places: int) -> Column:
    """part x 10^power / whole rounded to ``places``, half away from zero.

    The quotient is a whole-number division and its remainder decides the
    rounding, so no digit is lost at any size. Null when ``whole`` is 0, the
    scaled part needs more than 38 digits or the quotient more than 64 bits.
    """
    digits = power + places + 1
    scaled = part.try_cast(f"decimal({38 - digits},9)") * F.lit(10 ** (power + places)).cast(f"decimal({digits},0)")
    divisor = F.nullif(whole.try_cast("decimal(36,9)"), F.lit(0))
    half_up = F.when(2 * F.abs(scaled % divisor) >= F.abs(divisor), F.signum(scaled) * F.signum(divisor)).otherwise(0)
    fits = F.abs(scaled).cast("double") < 9.2e18 * F.abs(divisor).cast("double")
    whole_units = F.when(fits, F.call_function("div", scaled, divisor) + half_up.cast("bigint"))
    return (whole_units.cast("decimal(20,0)") * F.lit(f"{10 ** -places:.{places}f}").cast(f"decimal({places + 1},{places})")).cast(MONEY)


def mean_money(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded to ``places``, half away from zero."""
    return _rounded_ratio(total, count, 0, places)


def percent_of(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole rounded to ``places``, half away from zero; null
    when whole is 0."""
    return _rounded_ratio(part, whole, 2, places)
