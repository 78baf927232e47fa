"""Every event of a feed once: the events seen so far, kept so that later batches can leave them out.

Each micro-batch stores its new events. Their keys are merged step by step: eight
batches into one range, eight such ranges into a larger one, and so on. A batch
therefore reads a few ranges only, however many batches came before it, and Parquet
statistics leave out all sending days but its own.

A range is written to a folder of its own and counts once it is complete, so work
that was broken off is repeated and what it left is never read. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from stoplens.runtime import finished_folders

# Ranges of batches merged into one.
MERGED = 8

# A resent event is an exact copy, so both are equal.
KEY = ["event_id", "sent_at"]


def ranges_before(number: int) -> list[tuple[int, int]]:
    """First and last batch of the fewest ranges that together hold all batches before `number`."""
    ranges, first = [], 0
    while first < number:
        size = 1
        while first % (MERGED * size) == 0 and first + MERGED * size <= number:
            size *= MERGED
        ranges.append((first, first + size - 1))
        first += size
    return ranges


def _finished(spark: SparkSession, path: str, first: int, last: int) -> str | None:
    """The folder of a range, if it is complete."""
    return min(finished_folders(spark, f"{path}/{first}-{last}/*"), default=None)


def _write(events: DataFrame, path: str, first: int, last: int) -> str:
    folder = f"{path}/{first}-{last}/{uuid.uuid4().hex}"
    events.write.parquet(folder)
    return folder


def _range_folder(spark: SparkSession, path: str, first: int, last: int, kept: Sequence[StructField] = ()) -> str:
    """The folder of a range of batches, merged from its parts if that hasn't been done."""
    found = _finished(spark, path, first, last)
    if found:
        return found
    if first == last:
        raise FileNotFoundError(f"the events of batch {first} are missing under {path}")
    size = (last - first + 1) // MERGED
    parts = [_range_folder(spark, path, start, start + size - 1, kept) for start in range(first, last + 1, size)]
    return _write(_keys(spark, parts, kept).repartitionByRange("sent_day", "event_id").sortWithinPartitions("sent_day"), path, first, last)


def _keys(spark: SparkSession, folders: list[str], kept: Sequence[StructField]) -> DataFrame:
    keys = [StructField("event_id", LongType()), StructField("sent_at", TimestampType()), StructField("sent_day", LongType())]
    return spark.read.schema(StructType([*keys, *kept])).parquet(*folders)


def earlier_events(spark: SparkSession, path: str, number: int, kept: Sequence[StructField] = ()) -> DataFrame:
    """Keys and the columns `kept` of all events stored under `path` by batches before `number`, which isn't the first."""
    return _keys(spark, [_range_folder(spark, path, *part, kept) for part in ranges_before(number)], kept)


def new_events(batch: DataFrame, number: int, path: str, kept: Sequence[StructField] = ()) -> DataFrame:
    """The events of `batch` that no batch before `number` had, each once, as stored under `path`.

    Besides its own columns an event has its `sent_day`, and `task` and `slot`, its
    place in the table. A batch that is run again gets the events of its first run.
    Only keys and the columns `kept` remain of events in merged ranges.
    """
    spark = batch.sparkSession
    folder = _finished(spark, path, number, number)
    if folder is None:
        dated = batch.withColumn("sent_day", F.expr("unix_seconds(sent_at) div 86400"))
        events = dated.dropDuplicates(KEY)
        if number:
            days = [row.sent_day for row in dated.select("sent_day").distinct().collect()]
            seen = earlier_events(spark, path, number, kept).select(*KEY, "sent_day")
            events = events.join(seen.where(F.col("sent_day").isin(days)), KEY, "left_anti")
        placed = events.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("slot"))
        folder = _write(placed, path, number, number)
    return spark.read.parquet(folder)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The highest batch with stored events under `path`."""
    return max((int(folder.split("/")[-2].partition("-")[2]) for folder in finished_folders(spark, f"{path}/*/*")), default=None)


def stored_events(spark: SparkSession, path: str, number: int) -> DataFrame:
    """The new events of batch `number`, as `new_events` gave them."""
    return spark.read.parquet(_range_folder(spark, path, number, number))
