"""The ledger as a catalog table, and ad hoc SQL over it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stoplens.runtime import finished_folders
from stoplens.schema import LEDGER_COLUMNS, LEDGER_DATABASE, LEDGER_SCHEMA, LEDGER_TABLE


def _ddl(extra: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*LEDGER_SCHEMA, *extra])


def _create_database(spark: SparkSession, database: str, location: str | None) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))


def replace_ledger_table(
    spark: SparkSession,
    stops: DataFrame,
    database: str = LEDGER_DATABASE,
    table: str = LEDGER_TABLE,
    database_location: str | None = None,
    extra_columns: Sequence[str] = (),
) -> str:
    """Create the database if absent and load every row into a new ledger table in place of the old one.

    The table has the ledger's columns, then `extra_columns` of `stops`.

    The rows go to a table of another name first, which then takes the old one's
    place. A load that fails while it reads or writes leaves the old ledger as it was,
    and `stops` may itself be read from it. Running it again never appends. Returns
    the qualified table name.
    """
    _create_database(spark, database, database_location)
    name, loading = f"`{database}`.`{table}`", f"`{database}`.`{table}_{uuid.uuid4().hex}`"
    spark.sql(f"CREATE TABLE {loading} ({_ddl(stops.select(*extra_columns).schema)}) USING parquet")
    try:
        stops.select(*LEDGER_COLUMNS, *extra_columns).write.insertInto(loading, overwrite=True)
    except Exception:
        spark.sql(f"DROP TABLE {loading}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {loading} RENAME TO {name}")
    return f"{database}.{table}"


def open_ledger_table(
    spark: SparkSession,
    folder: str,
    stops: DataFrame,
    table: str,
    database: str = LEDGER_DATABASE,
    database_location: str | None = None,
    extra_columns: Sequence[str] = (),
) -> str:
    """The ledger table that is kept under `folder`, filled with `stops` when there is none yet.

    Later applications find all rows again, those inserted since included, also where
    the catalog itself forgets its tables. Returns the qualified table name.
    """
    kept = min(finished_folders(spark, f"{folder}/*"), default=None)
    if kept is None:
        kept = f"{folder}/{uuid.uuid4().hex}"
        stops.select(*LEDGER_COLUMNS, *extra_columns).write.parquet(kept)
    _create_database(spark, database, database_location)
    name = f"`{database}`.`{table}`"
    # Spark leaves the files of a table alone that was created with a location.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(stops.select(*extra_columns).schema)}) USING parquet LOCATION '{kept}'")
    return f"{database}.{table}"


def register_ledger(stops: DataFrame, view: str = LEDGER_TABLE) -> None:
    """Expose the ledger to SQL under its table name."""
    stops.createOrReplaceTempView(view)


def ledger_sql(spark: SparkSession, stops: DataFrame, query: str, view: str = LEDGER_TABLE) -> DataFrame:
    """Run caller-supplied Spark SQL against the ledger, registered as `view`."""
    register_ledger(stops, view)
    return spark.sql(query)
