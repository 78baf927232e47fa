"""Refreshing the dashboard: headline metrics, both charts' data and all twenty reports.

The ledger is read once. One grouping-sets aggregation computes, in a single
scan, the per-group measures for every grouping the outputs need (the grand
total, per violation, per country and gender, per plate, and so on). Spark
expands each row once per grouping and aggregates partially before the
shuffle, so even a plate or country holding a large share of all stops is
reduced per task. The aggregate is written once to the shared folder (beside
the published outputs, or as a checkpoint), which fixes the snapshot every
output is finished from and cuts the lineage back to the ledger; each output
then reads only that small result.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplens.plans.reports import EXTRA_SPECS, SPECS, GroupedReport, dimension, measure_input, summed_measure
from stoplens.runtime import finished_folders

# Everything the dashboard publishes besides the metrics row, in display order.
PUBLISHED = ["violation_counts", "gender_counts", *SPECS]


def dashboard_specs() -> dict[str, GroupedReport]:
    """The grouped reports behind every dashboard output, the metrics row included."""
    specs = {name: EXTRA_SPECS[name] for name in ("violation_counts", "gender_counts", "dashboard_metrics")}
    specs.update(SPECS)
    return specs


def _unique(items) -> list:
    seen: dict = {}
    for item in items:
        seen.setdefault(item, None)
    return list(seen)


def _grouping_id(dims: Sequence[str], keys: Sequence[str]) -> int:
    """Spark's grouping id of a grouping set: one bit per dimension left out, first dimension highest."""
    return sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in keys)


def grouped_measures(stops: DataFrame, specs: dict[str, GroupedReport]) -> tuple[DataFrame, list[str]]:
    """Measures for every spec's keys in one aggregation; returns it with its dimension order.

    Rows are tagged with `_set`, the grouping id of the grouping they belong to.
    Each row's measure inputs (0/1 hits, minutes) are computed once, before
    Spark repeats the row for every grouping, so the repeated work is only
    hashing keys and adding small integers. Plates are only grouped to count drug
    stops and searches, so stops with neither share the NULL plate, to which they add
    nothing, instead of making a group for almost every vehicle.
    """
    sets = _unique(spec.keys for spec in specs.values())
    dims = _unique(d for keys in sets for d in keys)
    measures = _unique(m for spec in specs.values() for m in spec.measures)
    flagged = F.col("drugs_related_stop") | F.col("search_conducted")
    slim = stops.withColumn("vehicle_number", F.when(flagged, F.col("vehicle_number")))
    base = slim.select(*[dimension(d) for d in dims], *[measure_input(m) for m in measures])
    grouped = base.groupingSets([[F.col(d) for d in keys] for keys in sets], *[F.col(d) for d in dims]).agg(
        *[summed_measure(m) for m in measures], F.grouping_id().alias("_set")
    )
    return grouped, dims


def _added(groups: DataFrame, earlier: DataFrame) -> DataFrame:
    """Two tables of grouped measures as one; every measure is a sum."""
    measures = {m for spec in dashboard_specs().values() for m in spec.measures}
    keys = [c for c in groups.columns if c not in measures]
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in groups.schema if f.name in measures]
    return groups.unionByName(earlier).groupBy(*keys).agg(*sums).select(*groups.columns)


def dashboard_outputs(stops: DataFrame, snapshot_path: str | None = None, earlier_path: str | None = None) -> dict[str, DataFrame]:
    """Every dashboard output finished from one materialised grouping-sets aggregate of `stops`.

    With `snapshot_path` the aggregate is written there as a Parquet table
    partitioned by grouping, so each output reads only its own grouping's
    folder; otherwise it is checkpointed to the session's checkpoint folder
    (`spark.checkpoint.dir`). Either way the lineage back to the ledger is cut
    and the ledger is scanned once. The aggregate at `earlier_path`, of other stops, is
    added, so that those stops need not be read again.
    """
    specs = dashboard_specs()
    grouped, dims = grouped_measures(stops, specs)
    if earlier_path is not None:
        grouped = _added(grouped, stops.sparkSession.read.schema(grouped.schema).parquet(earlier_path))
    if snapshot_path is None:
        snapshot = grouped.checkpoint(eager=True)
    else:
        grouped.write.partitionBy("_set").parquet(snapshot_path)
        snapshot = stops.sparkSession.read.schema(grouped.schema).parquet(snapshot_path)
    outputs = {}
    for name, spec in specs.items():
        part = snapshot.where(F.col("_set") == _grouping_id(dims, spec.keys)).select(*spec.keys, *spec.measures)
        outputs[name] = spec.finish(part)
    return outputs


def dashboard_refresh(
    spark: SparkSession, stops: DataFrame, publish_path: str, parallelism: int = 4, earlier_path: str | None = None
) -> DataFrame:
    """Publish the chart data and the twenty reports under `publish_path`, and return the metrics.

    `publish_path` must be new. Each output is written to `<publish_path>/<name>`;
    the metrics row is published last as `dashboard_metrics`, and the grouped counts they
    were all finished from as `_groups`. Outputs are written by `parallelism`
    concurrent Spark jobs. With `earlier_path`, an earlier publication, `stops` are
    those appended since, and the results cover both.
    """
    outputs = dashboard_outputs(stops, f"{publish_path}/_groups", earlier_path and f"{earlier_path}/_groups")

    def publish(name: str) -> None:
        outputs[name].write.parquet(f"{publish_path}/{name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(publish, PUBLISHED))
    publish("dashboard_metrics")
    return spark.read.parquet(f"{publish_path}/dashboard_metrics")


def updated_dashboard(spark: SparkSession, state_path: str, number: int) -> str | None:
    """Where update `number` published its results, if it is complete."""
    finished = min(finished_folders(spark, f"{state_path}/{number}/*/dashboard_metrics"), default=None)
    return finished and finished.rpartition("/")[0]


def update_dashboard(spark: SparkSession, new_stops: DataFrame, state_path: str, number: int) -> DataFrame:
    """Bring the dashboard kept under `state_path` up to date with `new_stops` alone, and return the metrics.

    Updates are numbered from 0, the first of which has the whole ledger. Earlier
    stops are not read, as each update adds to the stored counts of the one before. An
    update that was broken off or is repeated counts its stops once.
    `updated_dashboard` gives the folder with the reports and chart data.
    """
    published = updated_dashboard(spark, state_path, number)
    if published:
        return spark.read.parquet(f"{published}/dashboard_metrics")
    earlier = updated_dashboard(spark, state_path, number - 1) if number else None
    if number and earlier is None:
        raise ValueError(f"update {number - 1} of the dashboard under {state_path} is missing")
    return dashboard_refresh(spark, new_stops, f"{state_path}/{number}/{uuid.uuid4().hex}", earlier_path=earlier)


def publish_dashboard(spark: SparkSession, stops: DataFrame, target: str) -> DataFrame:
    """Publish all 23 dashboard results under `target` and list them: `output_name`, `output_rows`, `location`.

    Every publication gets its own sub-folder and ends with its list, so people who
    read an earlier one aren't disturbed and a broken-off one is never found.
    `published_dashboard` gives the list of the newest, which replaces those before.
    """
    folder = f"{target.rstrip('/')}/published={time.time_ns()}"
    dashboard_refresh(spark, stops, folder)

    def entry(name: str) -> DataFrame:
        location = f"{folder}/{name}"
        rows = spark.read.parquet(location).agg(F.count(F.lit(1)).alias("output_rows"))
        return rows.select(F.lit(name).alias("output_name"), "output_rows", F.lit(location).alias("location"))

    entries = reduce(DataFrame.unionAll, map(entry, ["dashboard_metrics", *PUBLISHED]))
    entries.coalesce(1).write.parquet(f"{folder}/contents")
    return published_dashboard(spark, target)


def published_dashboard(spark: SparkSession, target: str) -> DataFrame:
    """The list of results last published under `target`."""
    finished = finished_folders(spark, f"{target.rstrip('/')}/published=*/contents")
    if not finished:
        raise FileNotFoundError(f"no dashboard has been published under {target}")
    newest = max(finished, key=lambda path: int(path.split("/")[-2].partition("=")[2]))
    return spark.read.parquet(newest)
