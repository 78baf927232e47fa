"""Showing check posts a vehicle's record in the ledger as each of its stops arrives on the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stoplens.functions import is_arrest
from stoplens.operators.measures import count_where, present
from stoplens.sources.keyed import find_by_key, keep_by_key
from stoplens.streaming.events import new_events

LOOKUP_SCHEMA = (
    "event_id long, vehicle_number string, ledger_stops long, ledger_arrests long, "
    "ledger_searches long, ledger_drug_stops long, last_stop_date date"
)


def vehicle_records(ledger: DataFrame) -> DataFrame:
    """Per plate: its stops, arrests, searches and drug-related stops, and the date of the last stop."""
    return present(ledger, ["vehicle_number"]).groupBy("vehicle_number").agg(
        F.count(F.lit(1)).alias("ledger_stops"),
        count_where(is_arrest()).alias("ledger_arrests"),
        count_where(F.col("search_conducted")).alias("ledger_searches"),
        count_where(F.col("drugs_related_stop")).alias("ledger_drug_stops"),
        F.max("stop_date").alias("last_stop_date"),
    )


def look_up(events: DataFrame, records: DataFrame) -> DataFrame:
    """Each event with its plate's record; counts of 0 if the ledger doesn't have the plate.

    Only the records of the plates in `events` take part in the outer join, so Spark
    can broadcast them when the events are few, however large the ledger is.
    """
    wanted = records.join(events.select("vehicle_number").distinct(), "vehicle_number", "left_semi")
    found = events.select("event_id", "vehicle_number").join(wanted, "vehicle_number", "left")
    counts = [c for c in records.columns if c.startswith("ledger_")]
    return found.fillna(0, counts).select("event_id", "vehicle_number", *counts, "last_stop_date")


def start_vehicle_lookup(
    spark: SparkSession,
    feed: DataFrame,
    ledger: DataFrame,
    state_path: str,
    records_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write each distinct event of `feed` with its vehicle's record, with all state under `state_path`.

    The records are taken from `ledger` when there are none under `records_path` yet, and
    kept there by plate, so that a micro-batch reads those of its own vehicles only. It
    writes its rows to a folder of its own and replaces what a failed attempt of it left,
    so a restart neither loses nor repeats events.
    """
    taken = vehicle_records(ledger)
    keep_by_key(taken, F.col("vehicle_number"), records_path)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        events = new_events(batch, batch_id, f"{state_path}/events")
        records = find_by_key(batch.sparkSession, records_path, events.select("vehicle_number"), taken.schema)
        look_up(events, records).write.mode("overwrite").parquet(f"{state_path}/result/batch_id={batch_id}")

    writer = feed.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{state_path}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_lookups(spark: SparkSession, state_path: str) -> DataFrame:
    """Every event delivered so far with its vehicle's record."""
    return spark.read.schema(f"{LOOKUP_SCHEMA}, batch_id long").parquet(f"{state_path}/result").drop("batch_id")
