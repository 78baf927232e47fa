"""Reading the stop tables from a folder of Parquet files.

A table folder holds one `<name>.parquet` per table. Reads are lazy: filters
and column choices of later steps reach the Parquet scan, so a report that
needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER = "stop_ledger"
STOP_LOG = "stop_log"
STOP_FEED = "stop_feed"
REQUESTS = "outcome_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table `name` inside `tables_dir`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table `name` from `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ledger of stops."""
    return read_table(spark, tables_dir, LEDGER)


def read_stop_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw stop log, every field text."""
    return read_table(spark, tables_dir, STOP_LOG)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction requests, one per form submission."""
    return read_table(spark, tables_dir, REQUESTS)
