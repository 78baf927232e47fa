"""Column expressions: bands, exact rates, text tests, parsers and renderings.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from stoplens.functions.bands import age_group, stop_hour, time_of_day, time_period
from stoplens.functions.formatting import flag_phrase, spoken_date, spoken_time
from stoplens.functions.parsing import (
    combine_timestamp,
    decimal_value,
    is_decimal_text,
    parse_date,
    parse_flag,
    parse_time,
    truncated_int,
)
from stoplens.functions.rates import duration_minutes, percentage, rounded_mean
from stoplens.functions.text import (
    plate_key,
    contains_ignore_case,
    equals_ignore_case,
    is_arrest,
    is_missing,
    is_true,
    mentions_arrest,
    mentions_warning,
    present_or_null,
)

__all__ = [
    "plate_key",
    "age_group",
    "combine_timestamp",
    "contains_ignore_case",
    "decimal_value",
    "duration_minutes",
    "equals_ignore_case",
    "flag_phrase",
    "is_arrest",
    "is_decimal_text",
    "is_missing",
    "is_true",
    "mentions_arrest",
    "mentions_warning",
    "parse_date",
    "parse_flag",
    "parse_time",
    "percentage",
    "present_or_null",
    "rounded_mean",
    "spoken_date",
    "spoken_time",
    "stop_hour",
    "time_of_day",
    "time_period",
    "truncated_int",
]
