"""Data-quality profiles of the raw stop log: missing values and unreadable fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import is_missing, parse_date, parse_flag, parse_time, truncated_int
from stoplens.operators.measures import count_where


def raw_missing_profile(raw: DataFrame, exclude: tuple[str, ...] = ("source_row",)) -> DataFrame:
    """Per raw column: rows missing, rows present, and whether the column is entirely empty.

    Missing means NULL or exactly one of the missing-value tokens; text of only
    spaces is present. One aggregation over all columns, then an unpivot.
    """
    cols = [c for c in raw.columns if c not in exclude]
    wide = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[count_where(is_missing(F.col(c).cast("string"))).alias(c) for c in cols],
    )
    long = wide.unpivot("_rows", cols, "column_name", "missing_rows")
    present = (F.col("_rows") - F.col("missing_rows")).cast("long")
    return long.select(
        "column_name",
        F.col("missing_rows").cast("long").alias("missing_rows"),
        present.alias("present_rows"),
        (present == 0).alias("all_missing"),
    )


def reject_rules() -> dict[str, Column]:
    """Per checked raw column, the condition under which a present value is rejected."""
    return {
        "stop_date": parse_date("stop_date").isNull(),
        "stop_time": parse_time("stop_time").isNull(),
        "driver_age": truncated_int("driver_age").isNull(),
        "search_conducted": parse_flag("search_conducted").isNull(),
        "drugs_related_stop": parse_flag("drugs_related_stop").isNull(),
    }


def stop_log_rejects(raw: DataFrame, row_number: str = "source_row") -> DataFrame:
    """One row per (row, column) whose present value cannot be read; missing values are not rejects.

    A single pass: each row emits an array holding one entry per failed field,
    which is then exploded, so the work stays in the scan's stage. Works on the
    raw log and equally on one whose missing-value tokens are already NULL.
    """
    entries = []
    for name, rejected in reject_rules().items():
        value = F.col(name).cast("string")
        failed = ~is_missing(value) & rejected
        entries.append(F.when(failed, F.struct(F.lit(name).alias("column_name"), value.alias("raw_value"))))
    exploded = raw.select(
        F.col(row_number).cast("long").alias("source_row"),
        F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_reject"),
    )
    return exploded.select("source_row", "_reject.column_name", "_reject.raw_value")
