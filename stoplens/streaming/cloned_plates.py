"""Alerts for plates that were stopped in two countries within hours, a sign that a plate was cloned.

Each micro-batch is compared with itself and with the events before it. The events'
plates, countries and times are kept with their keys, so that only those near the
batch's own times are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stoplens.functions import plate_key
from stoplens.schema import LEDGER_SCHEMA
from stoplens.streaming.events import earlier_events, new_events

KEPT = [f for f in LEDGER_SCHEMA if f.name in ("vehicle_number", "country_name", "timestamp")]

ALERT_SCHEMA = (
    "earlier_event_id long, later_event_id long, vehicle_number string, earlier_country string, "
    "later_country string, earlier_time timestamp_ntz, later_time timestamp_ntz"
)


def _clock(time: str) -> Column:
    """Seconds on the clock since 1970, without changes between winter and summer."""
    days = F.date_diff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), F.col(time))


def _traced(events: DataFrame) -> DataFrame:
    """Events with a plate, a country and a time."""
    columns = ["event_id", *(f.name for f in KEPT)]
    keys = {"plate": plate_key("vehicle_number"), "country": F.lower(F.trim("country_name")), "second": _clock("timestamp")}
    return events.select(*columns).withColumns(keys).where("plate IS NOT NULL AND country IS NOT NULL AND timestamp IS NOT NULL")


def pairs(events: DataFrame, others: DataFrame, hours: float, once: bool = False) -> DataFrame:
    """An alert for every event and other event with the same plate, different countries and times at most `hours` apart.

    With `once`, both tables are the same and a pair counts once. Events are dealt by
    plate and span of time, so that a plate with very many stops is split.
    """
    span = max(1, int(hours * 3600))
    slot = F.floor(F.col("second") / span)
    a = _traced(events).withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1))).alias("a")
    b = _traced(others).withColumn("slot", slot).alias("b")

    def order(side: str) -> Column:
        return F.struct(F.col(f"{side}.timestamp"), F.col(f"{side}.event_id"))

    near = F.abs(F.col("a.second") - F.col("b.second")) <= hours * 3600
    met = a.join(b, (F.col("a.plate") == F.col("b.plate")) & (F.col("a.slot") == F.col("b.slot")) & (F.col("a.country") != F.col("b.country")) & near)
    first = order("a") < order("b")
    met = met.where(first) if once else met

    def side(name: str, later: bool) -> Column:
        return F.when(first != F.lit(later), F.col(f"a.{name}")).otherwise(F.col(f"b.{name}"))

    return met.select(
        side("event_id", False).alias("earlier_event_id"), side("event_id", True).alias("later_event_id"),
        side("vehicle_number", True).alias("vehicle_number"),
        side("country_name", False).alias("earlier_country"), side("country_name", True).alias("later_country"),
        side("timestamp", False).alias("earlier_time"), side("timestamp", True).alias("later_time"),
    )


def start_cloned_plate_alerts(
    feed: DataFrame, state_path: str, hours: float = 6, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Write an alert as soon as the second event of a pair has arrived, with all state under `state_path`.

    Every micro-batch writes its alerts to a folder of its own and replaces what a
    failed attempt left, so a restart neither loses nor repeats one.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        events = new_events(batch, batch_id, f"{state_path}/events", KEPT)
        alerts = pairs(events, events, hours, once=True)
        first, last = (str(t) for t in events.agg(F.min("timestamp"), F.max("timestamp")).first())
        if batch_id and first != "None":
            reach = F.make_dt_interval(hours=F.lit(int(hours) + 1))
            near = F.col("timestamp").between(*(F.lit(t).cast("timestamp_ntz") + r for t, r in ((first, -reach), (last, reach))))
            before = earlier_events(batch.sparkSession, f"{state_path}/events", batch_id, KEPT).where(near)
            alerts = alerts.unionAll(pairs(events, before, hours))
        alerts.write.mode("overwrite").parquet(f"{state_path}/alerts/batch_id={batch_id}")

    writer = feed.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{state_path}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """All alerts delivered so far."""
    return spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(f"{state_path}/alerts").drop("batch_id")
