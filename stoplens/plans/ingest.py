"""Loading a raw stop log into the ledger table, with unreadable values quarantined."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplens.operators.cleaning import clean_normalized, collect_raw_stats, normalized_raw, observe_raw_stats
from stoplens.operators.profiling import stop_log_rejects
from stoplens.runtime import fresh_dir
from stoplens.schema import LEDGER_COLUMNS, LEDGER_DATABASE, LEDGER_TABLE, STOP_COLUMNS
from stoplens.sources.catalog import replace_ledger_table
from stoplens.sources.files import number_rows, read_stop_csv


@dataclass(frozen=True)
class IngestResult:
    """Where a load put its outputs."""

    ledger_table: str
    quarantine_path: str | None


def ingest_stop_log(
    spark: SparkSession,
    raw: DataFrame,
    database: str = LEDGER_DATABASE,
    table: str = LEDGER_TABLE,
    database_location: str | None = None,
    quarantine_path: str | None = None,
    row_number: str = "source_row",
) -> IngestResult:
    """Clean `raw` into the ledger and replace the ledger table with it.

    Values that cannot be read (dates, times, ages, flags) still load, as NULL
    or the imputed age; when `quarantine_path` is given they are also written
    there, to a new folder apart from the ledger, so that a data owner can fix
    them. Rejects never stop the load. A rerun replaces the ledger rather than appending.

    The raw log is read twice: once to gather the column statistics (which
    columns are empty, the median age), and once to load. When a quarantine is
    written, the statistics are observed during that write instead of in a
    pass of their own.
    """
    normalized = normalized_raw(raw, row_number)
    if quarantine_path is None:
        stats = collect_raw_stats(normalized)
    else:
        observed, observed_stats = observe_raw_stats(normalized)
        stop_log_rejects(observed, row_number).write.parquet(quarantine_path)
        stats = observed_stats()
    stops = clean_normalized(normalized, stats, row_number)
    name = replace_ledger_table(spark, stops, database, table, database_location)
    return IngestResult(ledger_table=name, quarantine_path=quarantine_path)


def ingest_stop_csv(
    spark: SparkSession,
    path: str,
    database: str = LEDGER_DATABASE,
    table: str = LEDGER_TABLE,
    database_location: str | None = None,
    quarantine_path: str | None = None,
    multi_line: bool = True,
) -> IngestResult:
    """Load CSV stop-log exports (a file or a folder of files) into the ledger table.

    Columns are read by header name as text; rows are numbered in file order
    (files by path), which gives the ledger ids and the `VEH<row>` plates. The text
    is parsed once, into a Parquet copy in the shared folder that later steps read.
    """
    rows = read_stop_csv(spark, path, multi_line)
    if not multi_line:
        copy = fresh_dir(spark, "stop-csv")
        rows.write.parquet(copy)
        rows = spark.read.parquet(copy)
    raw = number_rows(rows, "source_row")
    return ingest_stop_log(spark, raw, database, table, database_location, quarantine_path, "source_row")


def append_events(spark: SparkSession, events: DataFrame, ledger_table: str) -> None:
    """Append each distinct event of a stop feed to the ledger table, numbered after its present rows."""
    copy = fresh_dir(spark, "feed-stops")
    distinct = events.dropDuplicates(["event_id"]).select(*STOP_COLUMNS)
    slot = F.monotonically_increasing_id()
    distinct.select("*", F.spark_partition_id().alias("task"), slot.alias("slot")).write.parquet(copy)
    last = spark.table(ledger_table).agg(F.max("id")).first()[0] or 0
    numbered = number_rows(spark.read.parquet(copy), "id", ["task"], last + 1)
    numbered.select(*LEDGER_COLUMNS).write.insertInto(ledger_table)
