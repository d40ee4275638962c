"""Rounding, percentages and null-safe flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x: Column | str, n: int) -> Column:
    """Round half to even at ``n`` decimals the way NumPy does.

    The double is scaled by 10**n, rounded to the nearest integer with ties to
    even (``rint``) and scaled back.  Spark's ``round`` rounds half up on the
    decimal representation and ``bround`` rounds the decimal representation,
    and both disagree with this on values such as interpolated medians.
    """
    scale = float(10**n)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` as a double, null on a zero divisor.

    Division comes first and the product second, which fixes the floating
    point result; ``try_divide`` turns a zero or null divisor into null
    instead of an error or infinity.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * F.lit(
        100.0
    )


def flag(condition: Column) -> Column:
    """A boolean that is false, never null, when the comparison has a null operand."""
    return F.coalesce(condition, F.lit(False))


def sum0(x: Column | str) -> Column:
    """Sum that ignores nulls and is 0 when every value is null."""
    return F.coalesce(F.sum(_col(x)), F.lit(0).cast("long"))
