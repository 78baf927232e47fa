"""Appending stops from the live feed to the ledger table, each event exactly once.

Rows are only ever added to the table. A micro-batch first stores the events that no
earlier one had, then notes which ledger ids they get, and last inserts them. If it is
broken off, its next run finds the same events and ids, and inserts the ids that the
table lacks. Reports read the table as any other, feed stops included.

New ids continue after the table's largest id without gaps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stoplens.runtime import finished_folders
from stoplens.sources.files import number_rows
from stoplens.streaming.events import last_batch, new_events, stored_events


def _note(spark: SparkSession, folder: str) -> tuple[int, ...] | None:
    """The numbers noted in `folder`, if any."""
    found = min(finished_folders(spark, f"{folder}/*"), default=None)
    return found and tuple(spark.read.parquet(found).first())


def _write_note(spark: SparkSession, folder: str, *numbers: int) -> None:
    columns = ", ".join(f"n{i} long" for i in range(len(numbers)))
    spark.createDataFrame([numbers], columns).coalesce(1).write.parquet(f"{folder}/{uuid.uuid4().hex}")


def _insert(spark: SparkSession, events: DataFrame, number: int, table: str, state_path: str, next_id: int) -> None:
    """Insert the stored `events` of batch `number`, or what an earlier run of it left out."""
    spark.catalog.refreshTable(table)  # other sessions may have added rows
    ledger = spark.table(table)
    noted = _note(spark, f"{state_path}/ids/{number}")
    if noted is None:
        before = _note(spark, f"{state_path}/ids/{number - 1}") if number else None
        first = max(next_id, before[1] if before else 0)
        _write_note(spark, f"{state_path}/ids/{number}", first, first + events.count())
    else:
        first = noted[0]
    rows = number_rows(events, "id", ["task"], first)
    if noted is not None:
        rows = rows.join(ledger.where(F.col("id").between(first, noted[1] - 1)).select("id"), "id", "left_anti")
    rows.select(*(F.col(f.name).cast(f.dataType) for f in ledger.schema)).write.insertInto(table)


def _first_batch(spark: SparkSession, generation: int, table: str, state_path: str, next_id: int) -> int:
    """The number of a feed generation's first batch; batches of all generations are numbered on."""
    noted = _note(spark, f"{state_path}/generations/{generation}")
    if noted:
        return noted[0]
    last = last_batch(spark, f"{state_path}/events")
    if last is None:
        first = 0
    else:
        # The old feed can't send its last batch again, so that is finished now.
        _insert(spark, stored_events(spark, f"{state_path}/events", last), last, table, state_path, next_id)
        first = last + 1
    _write_note(spark, f"{state_path}/generations/{generation}", first)
    return first


def start_feed_to_ledger(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    state_path: str,
    generation: int = 0,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending the distinct events of `feed` to the ledger table `table`, with all state under `state_path`.

    The table has columns of the feed and `id`; `event_id` may be among them. A
    replaced feed needs a higher `generation`: events it shares with earlier ones are
    not appended again. Only one feed at a time may add rows to the table. Sessions
    that have read the table before see new rows after `REFRESH TABLE`.
    """
    spark.catalog.refreshTable(table)
    next_id = (spark.table(table).agg(F.max("id")).first()[0] or 0) + 1
    first = _first_batch(spark, generation, table, state_path, next_id)

    def append(batch: DataFrame, number: int) -> None:
        events = new_events(batch, first + number, f"{state_path}/events")
        _insert(batch.sparkSession, events, first + number, table, state_path, next_id)

    writer = feed.writeStream.foreachBatch(append).option("checkpointLocation", f"{state_path}/checkpoints/{generation}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
