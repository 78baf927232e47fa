"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stoplens.runtime import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back, so that later steps never compute it again."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str, usual: str) -> Iterator[None]:
    """Within this block a Spark setting has another value."""
    before = spark.conf.get(name, usual)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block Spark deletes the shuffle files of a query when it ends, rather than at some later time.

    For operators whose steps together would take several times the input's room on disk.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false")


def small_batches(spark: SparkSession, rows: int = 500) -> AbstractContextManager[None]:
    """Within this block Python gets few rows at a time.

    A batch is held several times over, by Spark and by Python, in every task that
    runs. With long texts that adds up to much of an executor's memory.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows), "10000")


def byte_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; a null text is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def lower_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for explicit repartitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
