"""Reading raw stop-log text as dates, clock times, ages and flags.

Every parser returns NULL for text it cannot read and never raises, so one bad
field cannot stop a load. The matching `*_is_readable` predicates let a caller
quarantine the values that were rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplens.functions.common import as_column
from stoplens.schema import FALSE_WORDS, TRUE_WORDS

# Accepted date layouts, tried in this order: ISO, then US month/day/year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Clock time H:mm or H:mm:ss with minutes and seconds 00-59; the hour is checked separately.
TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?\z"

# A decimal number with optional sign and outer spaces: `41`, ` 41`, `27.5`, `-1`, `.5`.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\z"


def parse_date(text: Column | str) -> Column:
    """Date written `yyyy-MM-dd`, else `M/d/yyyy`; NULL for other text or impossible dates.

    Year 0000 is not a calendar year and gives NULL.
    """
    text = as_column(text)
    iso = F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    us = F.when(text.rlike(US_DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))
    date = F.coalesce(iso, us)
    return F.when(F.year(date) >= 1, date)


def parse_time(text: Column | str) -> Column:
    """Clock time `H:mm` or `H:mm:ss` (hour 0-23) rewritten as `HH:mm:ss`; else NULL."""
    text = as_column(text)
    hour = F.regexp_extract(text, TIME_PATTERN, 1)
    minute = F.regexp_extract(text, TIME_PATTERN, 2)
    second = F.regexp_extract(text, TIME_PATTERN, 4)
    valid = text.rlike(TIME_PATTERN) & (hour.try_cast("int") <= 23)
    rendered = F.concat_ws(
        ":",
        F.lpad(hour.try_cast("int").cast("string"), 2, "0"),
        minute,
        F.when(second == "", F.lit("00")).otherwise(second),
    )
    return F.when(valid, rendered)


def is_decimal_text(text: Column | str) -> Column:
    """True for a decimal number with optional sign and outer spaces."""
    return F.coalesce(as_column(text).rlike(DECIMAL_PATTERN), F.lit(False))


def truncated_int(text: Column | str) -> Column:
    """A decimal number truncated toward zero as INT; NULL if unreadable or out of INT range."""
    text = as_column(text)
    sign = F.regexp_extract(text, r"^ *([+-]?)", 1)
    digits = F.regexp_extract(text, r"^ *[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(is_decimal_text(text), whole.try_cast("int"))


def decimal_value(text: Column | str) -> Column:
    """A decimal number as DOUBLE when it also fits INT after truncation; else NULL."""
    text = as_column(text)
    return F.when(truncated_int(text).isNotNull(), F.trim(text).try_cast("double"))


def parse_flag(text: Column | str) -> Column:
    """true for true/t/yes/y/1, false for false/f/no/n/0, ignoring case and outer spaces; else NULL."""
    word = F.lower(F.trim(as_column(text)))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def combine_timestamp(date: Column | str, time: Column | str) -> Column:
    """Date and `HH:mm:ss` time joined into a TIMESTAMP_NTZ; NULL when either is NULL."""
    joined = F.concat(as_column(date).cast("string"), F.lit(" "), as_column(time))
    return joined.try_cast("timestamp_ntz")
