"""UTC calendar helpers that do not depend on the session time zone.

Days are UTC calendar days whatever ``spark.sql.session.timeZone`` says:
the helpers work on microseconds since the epoch, which are zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division of a long by a positive constant, without doubles."""
    exact = value - F.pmod(value, F.lit(divisor))
    return F.call_function("div", exact, F.lit(divisor))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of an instant, as a long."""
    within_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return _floor_div(within_day, MICROS_PER_HOUR).cast("long")


def day_start_ts(d: Column | str, plus_days: int = 0) -> Column:
    """Midnight UTC at the start of date ``d`` (plus ``plus_days``) as an instant."""
    days = F.unix_date(_col(d)).cast("long") + F.lit(plus_days)
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def week_start(d: Column | str) -> Column:
    """Monday on or before date ``d``."""
    return F.trunc(_col(d), "week")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday: 1 = Monday ... 7 = Sunday, as a long."""
    return (F.weekday(_col(d)) + F.lit(1)).cast("long")
