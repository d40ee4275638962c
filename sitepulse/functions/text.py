"""Text formatting for scorecards and incident narratives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_day(d: Column | str) -> Column:
    """'Jun 7': English month abbreviation and day without a leading zero."""
    return F.date_format(_col(d), "MMM d")


def one_decimal(x: Column | str) -> Column:
    """A double with one decimal, rounding the exact binary value (99.35 gives '99.3').

    ``format_number`` rounds the binary value like Python's ``:.1f``;
    ``format_string('%.1f')`` would not.  Its thousands separators are removed.
    """
    return F.regexp_replace(F.format_number(_col(x).cast("double"), 1), ",", "")


def thousands(x: Column | str) -> Column:
    """An integer with comma thousands separators: '409,442'."""
    return F.format_number(_col(x).cast("long"), 0)


def english_list(items: Column | str) -> Column:
    """Array of strings as 'a', 'a and b' or 'a, b and c'; '' when empty."""
    a = _col(items)
    n = F.size(a)
    head = F.concat_ws(", ", F.slice(a, 1, F.greatest(n - 1, F.lit(1))))
    return (
        F.when(n <= 0, F.lit(""))
        .when(n == 1, F.element_at(a, 1))
        .otherwise(F.concat(head, F.lit(" and "), F.element_at(a, -1)))
    )
