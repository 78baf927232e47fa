"""Text predicates used to classify outcomes and raw values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplens.functions.common import as_column
from stoplens.schema import MISSING_TOKENS, NO_PLATE


def equals_ignore_case(col: Column | str, text: str) -> Column:
    """Whole-value match ignoring case; NULL input gives false."""
    return F.coalesce(F.lower(as_column(col)) == F.lit(text.lower()), F.lit(False))


def contains_ignore_case(col: Column | str, text: str) -> Column:
    """Substring match ignoring case; NULL input gives false."""
    return F.coalesce(F.lower(as_column(col)).contains(text.lower()), F.lit(False))


def is_missing(col: Column | str, tokens: list[str] | None = None) -> Column:
    """True when a raw text value is NULL or exactly one of the missing-value tokens."""
    col = as_column(col)
    tokens = MISSING_TOKENS if tokens is None else tokens
    return col.isNull() | col.isin(tokens)


def present_or_null(col: Column | str, tokens: list[str] | None = None) -> Column:
    """The raw text, or NULL when it is a missing-value token."""
    col = as_column(col)
    return F.when(~is_missing(col, tokens), col)


def is_arrest(outcome: Column | str = "stop_outcome") -> Column:
    """Outcome that reports count as an arrest: equal to `arrest`, ignoring case.

    `Arrest Passenger` is not one.
    """
    return equals_ignore_case(outcome, "arrest")


def mentions_arrest(outcome: Column | str = "stop_outcome") -> Column:
    """Outcome that the headline count treats as an arrest: contains `arrest`."""
    return contains_ignore_case(outcome, "arrest")


def mentions_warning(outcome: Column | str = "stop_outcome") -> Column:
    """Outcome that the headline count treats as a warning: contains `warning`."""
    return contains_ignore_case(outcome, "warning")


def is_true(flag: Column | str) -> Column:
    """A boolean flag that is true; NULL counts as false."""
    return F.coalesce(as_column(flag), F.lit(False))


def plate_key(plate: Column | str) -> Column:
    """What all spellings of a plate share: no spaces and no case. NULL for the placeholder and for blank plates."""
    key = F.lower(F.replace(as_column(plate), F.lit(" "), F.lit("")))
    return F.when(~key.isin("", NO_PLATE.lower()), key)
