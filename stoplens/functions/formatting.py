"""Human-readable renderings used in prediction summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplens.functions.common import as_column

# A canonical `HH:mm[:ss]` clock time with hour 00-23.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?\z"


def spoken_date(date: Column | str) -> Column:
    """`March 05, 2020` for a DATE."""
    return F.date_format(as_column(date), "MMMM dd, yyyy")


def spoken_time(time: Column | str) -> Column:
    """`12:07 AM` for a clock time `00:07:00`; NULL when the text is not a clock time.

    Built from the text itself, so it does not depend on the session time zone.
    """
    time = as_column(time)
    hour = F.regexp_extract(time, CLOCK_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(time, CLOCK_PATTERN, 2)
    hour12 = ((hour + F.lit(11)) % F.lit(12)) + F.lit(1)
    half = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    text = F.concat(F.lpad(hour12.cast("string"), 2, "0"), F.lit(":"), minute, F.lit(" "), half)
    return F.when(time.rlike(CLOCK_PATTERN), text)


def flag_phrase(flag: Column | str, yes: str, no: str) -> Column:
    """`yes` when the form flag is exactly `1`, else `no`."""
    return F.when(F.coalesce(as_column(flag) == F.lit("1"), F.lit(False)), F.lit(yes)).otherwise(F.lit(no))
