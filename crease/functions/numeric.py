"""Exact arithmetic helpers.

Rates and averages are reported rounded half up (away from zero) to a fixed
number of places.  Rounding a floating-point quotient can land on the wrong
side of a half, so these helpers round the exact rational value with integer
arithmetic and only then turn it into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exact for long operands."""
    return F.call_function("div", a, b)


def hundredths_ratio(num: Column, den: Column, scale: int = 1, places: int = 2) -> Column:
    """scale * num / den rounded half up to `places`, as a scaled long.

    The result is the rounded value times 10**places, so 12.35 comes back as
    1235.  NULL when den is NULL or 0 or num is NULL.
    """
    factor = 10**places
    n = num.cast("long")
    d = den.cast("long")
    mag = _int_div(F.abs(n) * F.lit(2 * scale * factor) + d, d * F.lit(2))
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when((d.isNotNull()) & (d != 0) & n.isNotNull(), signed)


def half_up_ratio(num: Column, den: Column, scale: int = 1, places: int = 2) -> Column:
    """scale * num / den rounded half up to `places`, as a double."""
    return (hundredths_ratio(num, den, scale, places) / F.lit(float(10**places))).cast("double")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    # pmod keeps the floor right for instants before 1970 as well.
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
