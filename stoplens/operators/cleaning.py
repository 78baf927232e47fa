"""Turning a raw stop log (every field text) into the typed ledger.

The cleaner never drops, merges or reorders rows. Its steps, in order:

1. read the required raw columns by name (extra columns are ignored);
2. turn every missing-value token into NULL;
3. gather column statistics (in a pass of their own or observed during another):
   which columns are entirely empty, and the exact median readable age;
4. replace entirely empty columns by NULL (required ones are restored, not dropped);
5. parse dates, clock times, ages and flags; fill the defaults; combine the
   timestamp; give plate-less stops a `VEH<row>` plate; number the rows.

Only the handful of statistics from step 3 reach the Spark driver; everything
else is a single projection that Spark runs inside the scan's stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stoplens.functions import (
    combine_timestamp,
    decimal_value,
    parse_date,
    parse_flag,
    parse_time,
    present_or_null,
    truncated_int,
)
from stoplens.operators.measures import exact_median
from stoplens.schema import (
    FALLBACK_PLATE_PREFIX,
    FILL_DEFAULTS,
    LEDGER_SCHEMA,
    RAW_REQUIRED_COLUMNS,
)


@dataclass(frozen=True)
class RawStats:
    """Statistics of a raw stop log needed before its rows can be cleaned."""

    rows: int
    present_counts: dict[str, int]
    median_age: float | None

    @property
    def empty_columns(self) -> list[str]:
        return [c for c, n in self.present_counts.items() if n == 0]


def require_columns(raw: DataFrame, required: list[str] | None = None) -> None:
    """Raise if the raw header lacks a column the ledger needs."""
    required = RAW_REQUIRED_COLUMNS if required is None else required
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise ValueError(f"raw stop log lacks required columns: {missing}")


def normalize_missing(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace missing-value tokens by NULL in the given text columns (all required ones by default)."""
    cols = RAW_REQUIRED_COLUMNS if cols is None else cols
    return raw.withColumns({c: present_or_null(F.col(c).cast("string")) for c in cols})


def _stat_aggregates(cols: list[str]) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(c) for c in cols],
    ]


def _stats_from(row, cols: list[str], normalized: DataFrame) -> RawStats:
    median = exact_median(normalized, decimal_value("driver_age"), 0, 200)
    return RawStats(rows=row["_rows"], present_counts={c: row[c] for c in cols}, median_age=median)


def collect_raw_stats(normalized: DataFrame, cols: list[str] | None = None) -> RawStats:
    """Present-value counts per column and the exact median readable age.

    The median takes a pass of its own, over the ages alone.
    """
    cols = RAW_REQUIRED_COLUMNS if cols is None else cols
    return _stats_from(normalized.agg(*_stat_aggregates(cols)).first(), cols, normalized)


def observe_raw_stats(normalized: DataFrame, cols: list[str] | None = None) -> tuple[DataFrame, Callable[[], RawStats]]:
    """`normalized` with the raw statistics gathered as a side effect of whatever action runs on it.

    Returns the observed DataFrame and a function that gives the statistics
    once an action on it has finished. This lets another pass over the raw
    rows (such as writing the quarantine) also produce the statistics, saving
    a scan.
    """
    cols = RAW_REQUIRED_COLUMNS if cols is None else cols
    observation = Observation("raw_stop_log_stats")
    observed = normalized.observe(observation, *_stat_aggregates(cols))
    return observed, lambda: _stats_from(observation.get, cols, normalized)


def drop_empty_columns(normalized: DataFrame, stats: RawStats, restore: list[str] | None = None) -> DataFrame:
    """Drop entirely empty columns; required ones come back as typed NULL columns.

    Restoring them as literals lets Spark prune them from the scan.
    """
    restore = RAW_REQUIRED_COLUMNS if restore is None else restore
    empty = [c for c in stats.empty_columns if c in normalized.columns]
    out = normalized.drop(*empty)
    return out.withColumns({c: F.lit(None).cast("string") for c in empty if c in restore})


def typed_stops(normalized: DataFrame, median_age: float | None, row_number: str = "source_row") -> DataFrame:
    """Parse, fill and number the normalized raw rows into the ledger's 15 typed columns.

    `row_number` is the 0-based position of the row in the source file: the
    ledger id is that plus one, and a missing plate becomes `VEH<row>`.
    """
    fill_age = None if median_age is None else int(median_age)
    stop_date = parse_date("stop_date")
    stop_time = parse_time("stop_time")
    age = truncated_int("driver_age")
    if fill_age is not None:
        age = F.coalesce(age, F.lit(fill_age))
    row = F.col(row_number).cast("long")
    columns = {
        "id": row + F.lit(1),
        "stop_date": stop_date,
        "stop_time": stop_time,
        "country_name": F.col("country_name"),
        "driver_gender": F.col("driver_gender"),
        "driver_age": age.cast("int"),
        "driver_race": F.col("driver_race"),
        "violation": F.coalesce(F.col("violation"), F.lit(FILL_DEFAULTS["violation"])),
        "search_conducted": parse_flag("search_conducted"),
        "search_type": F.coalesce(F.col("search_type"), F.lit(FILL_DEFAULTS["search_type"])),
        "stop_outcome": F.coalesce(F.col("stop_outcome"), F.lit(FILL_DEFAULTS["stop_outcome"])),
        "drugs_related_stop": parse_flag("drugs_related_stop"),
        "stop_duration": F.coalesce(F.col("stop_duration"), F.lit(FILL_DEFAULTS["stop_duration"])),
        "vehicle_number": F.coalesce(
            F.col("vehicle_number"), F.concat(F.lit(FALLBACK_PLATE_PREFIX), row.cast("string"))
        ),
        "timestamp": combine_timestamp(stop_date, stop_time),
    }
    return normalized.select(
        *[columns[f.name].cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
    )


def normalized_raw(raw: DataFrame, row_number: str = "source_row") -> DataFrame:
    """The row number and required raw columns, by name, with missing-value tokens as NULL."""
    require_columns(raw, RAW_REQUIRED_COLUMNS + [row_number])
    return normalize_missing(raw.select(row_number, *RAW_REQUIRED_COLUMNS))


def clean_normalized(normalized: DataFrame, stats: RawStats, row_number: str = "source_row") -> DataFrame:
    """Typed ledger rows from normalized raw rows and their statistics."""
    return typed_stops(drop_empty_columns(normalized, stats), stats.median_age, row_number)


class UnreadableValues(ValueError):
    """Raised by a strict clean when a present raw value cannot be read."""


def clean_stops(raw: DataFrame, row_number: str = "source_row", strict: bool = False) -> DataFrame:
    """The whole cleaning pipeline: raw stop log in, typed ledger out, one row per raw row.

    `raw` must carry a 0-based `row_number` column; for a CSV without one, see
    `stoplens.sources.files.number_rows`. Unreadable dates, times, ages and
    flags become NULL (ages are imputed); with `strict=True` any such value
    raises `UnreadableValues` instead, naming a few of them.
    """
    normalized = normalized_raw(raw, row_number)
    if strict:
        from stoplens.operators.profiling import stop_log_rejects

        sample = stop_log_rejects(normalized, row_number).limit(5).collect()
        if sample:
            shown = ", ".join(f"row {r['source_row']} {r['column_name']}={r['raw_value']!r}" for r in sample)
            raise UnreadableValues(f"unreadable raw values, e.g. {shown}")
    return clean_normalized(normalized, collect_raw_stats(normalized), row_number)
