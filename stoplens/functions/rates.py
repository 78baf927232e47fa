"""Exact rounded percentages and averages, and minutes read from duration labels.

Rates are rounded half up to two decimals with integer arithmetic: in doubles
`round(23 / 160 * 100, 2)` gives 14.37, while the exact value 14.375 rounds to
14.38.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplens.functions.common import as_column, int_div

# Leading whole number of a duration label after optional spaces and one '+'.
DURATION_MINUTES_PATTERN = r"^ *[+]?([0-9]+)"


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to 2 decimals; NULL when whole is 0.

    Computed as ((20000 * part + whole) div (2 * whole)) / 100 on BIGINT, which
    is exact for any non-negative counts below about 4.6e14.
    """
    part = as_column(part).cast("long")
    whole = as_column(whole).cast("long")
    hundredths = int_div(part * F.lit(20000) + whole, whole * F.lit(2))
    return F.when(whole > 0, hundredths / F.lit(100.0))


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """total / count rounded half up to 2 decimals exactly; NULL when count is 0.

    `total` is summed as DECIMAL(38,0) so that large stray values cannot
    overflow; a total of 17 digits or more is divided as a double, which has
    no room for more digits anyway.
    """
    total = as_column(total).cast("decimal(38,0)")
    count = as_column(count).cast("decimal(38,0)")
    hundredths = int_div(total * F.lit(200) + count, count * F.lit(2))
    exact = total < F.lit("1" + "0" * 16).cast("decimal(38,0)")
    return F.when((count > 0) & exact, hundredths.cast("double") / F.lit(100.0)).when(
        count > 0, total.cast("double") / count.cast("double")
    )


def duration_minutes(label: Column | str = "stop_duration") -> Column:
    """Minutes of a duration label: its leading whole number, else 0.

    `0-15 min` is 0, `16-30 min` is 16, `30+ min` is 30, ` 16-30 min` is 16 and
    `Unknown` is 0. NULL stays NULL. The value is DECIMAL(38,0) so that long
    digit runs cannot overflow a sum.
    """
    label = as_column(label)
    digits = F.regexp_extract(label, DURATION_MINUTES_PATTERN, 1)
    minutes = F.coalesce(digits.try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    return F.when(label.isNotNull(), minutes)
