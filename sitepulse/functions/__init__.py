"""Column expressions shared by the operators.

All helpers return built-in Spark expressions, so they run inside
whole-stage codegen with no Python in the row path.
"""

from sitepulse.functions.numeric import flag, pct, rnd, sum0
from sitepulse.functions.text import english_list, month_day, one_decimal, thousands
from sitepulse.functions.time import (
    day_start_ts,
    hours_between,
    iso_weekday,
    utc_date,
    utc_hour,
    week_start,
)

__all__ = [
    "day_start_ts",
    "english_list",
    "flag",
    "hours_between",
    "iso_weekday",
    "month_day",
    "one_decimal",
    "pct",
    "rnd",
    "sum0",
    "thousands",
    "utc_date",
    "utc_hour",
    "week_start",
]
