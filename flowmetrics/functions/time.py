"""Column functions for durations, rounding and calendar labels.

Durations are exact microsecond differences. Rounding is half to even on the
exact quotient, so 4.125 days at 2 decimals gives 4.12.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value: datetime) -> Column:
    """A timestamp literal for a zone-aware instant."""
    if value.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    return F.lit(value).cast("timestamp")


def micros_between(end, start) -> Column:
    """end − start in microseconds, as a long."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def _rounded_quotient(micros: Column, unit: int, decimals: int | None) -> Column:
    if decimals is None:
        return micros / float(unit)
    step = unit / 10**decimals
    return F.rint(micros / float(step)) / float(10**decimals)


def days_between(end, start, decimals: int | None = None) -> Column:
    """end − start in days, rounded half to even when ``decimals`` is given."""
    return _rounded_quotient(micros_between(end, start), MICROS_PER_DAY, decimals)


def hours_between(end, start, decimals: int | None = None) -> Column:
    """end − start in hours, rounded half to even when ``decimals`` is given."""
    return _rounded_quotient(micros_between(end, start), MICROS_PER_HOUR, decimals)


def day_units(end, start, decimals: int) -> Column:
    """end − start in whole units of 10**-decimals days, half to even, as a long.

    Summing units and dividing once gives exact sums of rounded intervals.
    """
    step = MICROS_PER_DAY / 10**decimals
    return F.rint(micros_between(end, start) / float(step)).cast("long")


def round_half_even(x, decimals: int) -> Column:
    """NumPy-style rounding: scale, round half to even, unscale."""
    scale = float(10**decimals)
    return F.rint(_col(x) * scale) / scale


def utc_date(ts) -> Column:
    """Calendar date of an instant; the session zone is UTC."""
    return F.to_date(_col(ts))


def month_label(ts) -> Column:
    """'YYYY-MM' of an instant."""
    return F.date_format(_col(ts), "yyyy-MM")


def sunday_week(ts) -> Column:
    """Two-digit week of the year with weeks starting on Sunday, '00' to '53'.

    Days before the year's first Sunday are week '00'.
    """
    c = _col(ts)
    week = F.floor((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / 7)
    return F.lpad(week.cast("string"), 2, "0")


def year_label(ts) -> Column:
    return F.date_format(_col(ts), "yyyy")


def month_of_year(ts) -> Column:
    return F.date_format(_col(ts), "MM")
