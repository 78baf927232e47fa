"""Unifying spelling variants in the ledger and merging stops that were recorded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplens.runtime import fresh_dir, path_exists
from stoplens.schema import LEDGER_COLUMNS, STOP_COLUMNS

# Text columns whose spelling variants are unified.
SPELLED_COLUMNS = [
    "country_name",
    "driver_gender",
    "driver_race",
    "violation",
    "search_type",
    "stop_outcome",
    "stop_duration",
    "vehicle_number",
]


def _common_form(column: Column, value: Column) -> Column:
    """What all spellings of a value share: no case and no outer spaces, in plates no spaces at all."""
    plate = F.replace(value, F.lit(" "), F.lit(""))
    return F.lower(F.when(column == "vehicle_number", plate).otherwise(F.trim(value)))


def respellings(stops: DataFrame) -> DataFrame:
    """Values to replace, one row each: `column_name`, `value` and the `spelling` to use instead.

    The most frequent spelling wins, ties go to the smallest. Values that already have
    it aren't listed, so the result is small next to the number of plates.
    """
    values = stops.select(*SPELLED_COLUMNS).unpivot([], SPELLED_COLUMNS, "column_name", "value")
    counts = values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    alike = Window.partitionBy("column_name", _common_form(F.col("column_name"), F.col("value")))
    best = F.first("value").over(alike.orderBy(F.col("_n").desc(), "value"))
    return counts.select("column_name", "value", best.alias("spelling")).where("value <> spelling")


def consolidate_ledger(stops: DataFrame) -> DataFrame:
    """One row per stop with unified spellings: the smallest `id`, the stop columns and `times_recorded`.

    `M` and `F` count as spellings of `male` and `female`. Rows are one stop when all
    columns but `id` are equal, NULLs included. The replacements are stored apart for each
    text column. Spark then knows their size, and shuffles the stops to look them up only
    in a column that has many. Columns without any are left as they are.
    """
    gender = F.lower(F.trim("driver_gender"))
    named = F.when(gender == "m", "male").when(gender == "f", "female").otherwise(F.col("driver_gender"))
    stops = stops.select(*LEDGER_COLUMNS).withColumn("driver_gender", named)
    spark = stops.sparkSession
    replaced = fresh_dir(spark, "respellings")
    respellings(stops).write.partitionBy("column_name").parquet(replaced)
    for name in SPELLED_COLUMNS:
        of_column = f"{replaced}/column_name={name}"
        if not path_exists(spark, of_column):
            continue
        spellings = spark.read.schema("value string, spelling string").parquet(of_column).withColumnRenamed("value", name)
        stops = stops.join(spellings, name, "left").withColumn(name, F.coalesce("spelling", name)).drop("spelling")
    merged = stops.groupBy(*STOP_COLUMNS).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("times_recorded"))
    return merged.select(*LEDGER_COLUMNS, "times_recorded")
