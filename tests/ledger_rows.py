"""Building small ledgers and request tables inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stoplens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

REQUEST_SCHEMA = (
    "request_id long, submitted_at timestamp, stop_date date, stop_time string, county_name string, "
    "driver_gender string, driver_age int, driver_race string, search_conducted string, "
    "drugs_related_stop string, stop_duration string, vehicle_number string"
)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A ledger with the given rows; unspecified columns are NULL and ids count from 1."""
    full = []
    for i, row in enumerate(rows, start=1):
        values = {c: None for c in LEDGER_COLUMNS}
        values["id"] = i
        values.update(row)
        full.append(tuple(values[c] for c in LEDGER_COLUMNS))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def requests(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in REQUEST_SCHEMA.split(", ")]
    full = []
    for i, row in enumerate(rows, start=1):
        values = {c: None for c in cols}
        values["request_id"] = i
        values["submitted_at"] = dt.datetime(2025, 1, 1)
        values.update(row)
        full.append(tuple(values[c] for c in cols))
    return spark.createDataFrame(full, REQUEST_SCHEMA)
