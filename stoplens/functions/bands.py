"""Bucketing of ages and clock times into the bands the reports group by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplens.functions.common import as_column

# Inclusive driver-age bands; any other age (under 16 included) is the last band.
AGE_BANDS = [("16-25", 16, 25), ("26-35", 26, 35), ("36-45", 36, 45), ("46-55", 46, 55), ("56-65", 56, 65)]
AGE_BAND_OTHER = "66+"

# Parts of the day by hour (inclusive ranges); hours outside them are night.
DAY_PARTS = [
    ("Morning (05:00-11:59)", 5, 11),
    ("Afternoon (12:00-16:59)", 12, 16),
    ("Evening (17:00-20:59)", 17, 20),
]
NIGHT_PART = "Night (21:00-04:59)"

# Night against day: hours 21-23 and 0-4 are night.
NIGHT_PERIOD = "Night (21:00-04:59)"
DAY_PERIOD = "Day (05:00-20:59)"


def stop_hour(stop_time: Column | str = "stop_time") -> Column:
    """Hour of an `HH:mm:ss` clock text, read from its first two characters.

    Uses the text rather than the combined timestamp, so a stop with a time but
    no date still has an hour.
    """
    return F.substring(as_column(stop_time), 1, 2).try_cast("int")


def age_group(age: Column | str = "driver_age", under_16_label: str | None = None) -> Column:
    """Age band label; NULL for a NULL age.

    Ages that fall in no band, drivers under 16 included, get `66+` unless
    `under_16_label` names a separate band for the young.
    """
    age = as_column(age)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if under_16_label is not None:
        expr = expr.when(age < AGE_BANDS[0][1], F.lit(under_16_label))
    return F.when(age.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(AGE_BAND_OTHER)))


def time_of_day(hour: Column | str) -> Column:
    """Part of the day for an hour 0-23; anything else, NULL included, is night."""
    hour = as_column(hour)
    expr = None
    for label, low, high in DAY_PARTS:
        cond = hour.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NIGHT_PART))


def time_period(hour: Column | str) -> Column:
    """Night for hours 21-23 and 0-4, day otherwise (a NULL hour is day)."""
    hour = as_column(hour)
    night = hour.between(21, 23) | hour.between(0, 4)
    return F.when(night, F.lit(NIGHT_PERIOD)).otherwise(F.lit(DAY_PERIOD))
