"""Live views and the feed-to-ledger append: late, resent and replaced files, and restarts."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stoplens import jobs
from stoplens.plans import metrics
from stoplens.sources import catalog
from stoplens.sources.tables import read_ledger, table_path
from stoplens.streaming import events


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture()
def feed_parts(small_tables, tmp_path):
    """The feed in stored (`sent_at`) order, cut into three files; the newest two are present now.

    The oldest part, weeks behind the others, arrives last and its file name sorts first.
    """
    table = pq.read_table(table_path(small_tables, "stop_feed")).sort_by("sent_at")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    folder = tmp_path / "tables" / "stop_feed.parquet"
    folder.mkdir(parents=True)
    for i in (1, 2):
        pq.write_table(parts[i], folder / f"part-{i}.parquet")
    (tmp_path / "tables" / "stop_ledger.parquet").symlink_to(table_path(small_tables, "stop_ledger"))
    return folder, parts


def distinct_feed(spark, folder):
    return spark.read.parquet(str(folder)).dropDuplicates(["event_id"])


@pytest.fixture()
def ledger_table(spark, small_tables, tmp_path):
    """A ledger table with an `event_id` column, filled from the stored ledger."""
    stops = read_ledger(spark, small_tables).withColumn("event_id", F.lit(None).cast("long"))
    name = f"feed_{uuid.uuid4().hex}"
    return catalog.open_ledger_table(spark, str(tmp_path / "ledger"), stops, name, "feed_test", str(tmp_path / "wh"), ["event_id"])


def test_few_ranges_hold_all_earlier_batches():
    for number in range(1500):
        ranges = events.ranges_before(number)
        assert [b for first, last in ranges for b in range(first, last + 1)] == list(range(number))
        assert len(ranges) <= 7 * 4


def test_events_of_many_batches_are_known(spark, tmp_path):
    store, seen = str(tmp_path / "events"), set()
    for number in range(19):
        ids = [number, number + 1, number + 1, number // 2]
        batch = spark.createDataFrame([(i, dt.datetime(2024, 1, 1 + i)) for i in ids], "event_id long, sent_at timestamp").coalesce(1)
        for _ in range(2):  # running a batch again changes nothing
            got = {r.event_id for r in events.new_events(batch, number, store).collect()}
            assert got == set(ids) - seen
        seen |= got
    assert {p.name for p in (tmp_path / "events").iterdir()} >= {"0-7", "8-15", "18-18"}


def test_a_replaced_feed_is_counted_anew(spark, feed_parts):
    folder, parts = feed_parts
    tables = str(folder.parent)
    assert jobs.live_metrics(spark, tables).first().total_stops == distinct_feed(spark, folder).count()
    pq.write_table(parts[0], folder / "a-late.parquet")
    assert jobs.live_metrics(spark, tables).first().total_stops == distinct_feed(spark, folder).count()
    pq.write_table(pa.concat_tables(parts[:2]).slice(7), folder / "part-1.parquet")
    spark.catalog.refreshByPath(str(folder))
    assert jobs.live_metrics(spark, tables).first().total_stops == distinct_feed(spark, folder).count()


SECOND_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from stoplens import jobs

tables, checkpoints = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.checkpoint.dir", checkpoints).getOrCreate()
)
print("stops", jobs.live_metrics(spark, tables).first().total_stops, jobs.feed_to_ledger(spark, tables).count())
"""


def test_another_application_resumes(spark, feed_parts, tmp_path):
    folder, parts = feed_parts
    checkpoints = tmp_path / "shared"
    for _ in range(2):
        command = [sys.executable, "-c", SECOND_APPLICATION, str(folder.parent), str(checkpoints)]
        out = subprocess.run(command, capture_output=True, text=True, check=True).stdout
        count = distinct_feed(spark, folder).count()
        assert f"stops {count} {count}" in out
        pq.write_table(parts[0], folder / "a-late.parquet")
    # Two files in the first run and one in the second, each run with one batch that continues the numbering.
    results = checkpoints.glob("feeds/live-metrics-*/0/result/batch_id=*")
    assert sorted(p.name for p in results) == ["batch_id=0", "batch_id=1"]
