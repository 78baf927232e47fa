"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def int_div(numerator: Column, denominator: Column) -> Column:
    """SQL integral division (`div`), exact for integers and decimals."""
    return F.call_function("div", numerator, denominator)
