"""Round trips through CSV, the catalog table and JDBC, and the quarantine of unreadable values."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from stoplens import jobs
from stoplens.operators.cleaning import clean_stops
from stoplens.plans import reports
from stoplens.plans.consolidation import consolidate_ledger
from stoplens.plans.ingest import ingest_stop_log
from stoplens.schema import LEDGER_SCHEMA, STOP_COLUMNS
from stoplens.sources import catalog
from stoplens.sources.files import number_rows, read_stop_csv
from stoplens.sources.tables import read_ledger, read_stop_log, table_path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_csv_rows_are_numbered_in_file_order_across_blocks(spark, tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()
    header = ["stop_date", "violation", "note"]
    expected = []
    position = 0
    for part in range(3):
        with open(folder / f"part-{part}.csv", "w", newline="") as fh:
            writer = csv.writer(fh)
            writer.writerow(header)
            for i in range(700):
                writer.writerow(["2020-01-01", f"V{position}", "x" * (i % 17)])
                expected.append((position, f"V{position}"))
                position += 1
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = read_stop_csv(spark, str(folder), multi_line=False, columns=["violation"])
        assert raw.rdd.getNumPartitions() > 3
        raw.write.parquet(str(tmp_path / "copy"))
        got = rows(number_rows(spark.read.parquet(str(tmp_path / "copy"))).select("source_row", "violation"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(got) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, line_end):
    rng = random.Random(6)
    fields = ["", "x", "a,b", 'said "stop"', "two\nlines", "\r\n", '"', " y ", "é\n\n" * 30, "long " * 400, "\n" * 900, None]
    records = [[str(i), *rng.choices(fields, weights=[9] * 8 + [2, 2, 1, 9], k=2)] for i in range(1500)]
    path = tmp_path / "log.csv"
    with open(path, "w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NOTNULL)
        writer.writerow(["number", "violation", "note"])
        writer.writerows(records)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        read = read_stop_csv(spark, str(path), columns=["note", "number"])
        assert read.select("block").distinct().count() > 20
        got = rows(number_rows(read).select("source_row", "number", "note"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(got) == [(i, str(i), record[2] or None) for i, record in enumerate(records)]


def test_numbering_scans_the_stored_records(spark, tmp_path):
    # Made-up records: two that are equal, one without any value, and one over several lines, which crosses blocks.
    folder, long = tmp_path / "log", "two\n" * 2000
    folder.mkdir()
    records = [("a", "b"), ("a", "b"), (None, None), ("", long), ("z", None)]
    (folder / "1.csv").write_text(f'violation,note\na,b\na,b\n,\n"","{long}"\nz,\n')
    (folder / "2.csv").write_text("violation,note\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        numbered = number_rows(read_stop_csv(spark, str(folder), columns=["violation", "note"]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # the records and the blocks' offsets
    assert "SortMergeJoin" not in plan and "Window" not in plan and "Aggregate" not in plan
    got = sorted(tuple(r) for r in numbered.select("source_row", "violation", "note").collect())
    assert got == [(i, violation or None, note) for i, (violation, note) in enumerate(records)]


def test_csv_values_belong_to_their_own_files_columns(spark, tmp_path):
    folder = tmp_path / "mixed"
    folder.mkdir()
    (folder / "a.csv").write_text('stop_date,violation\n2020-01-01,"DUI, ""second""\nline "\n')
    (folder / "b.csv").write_text("note,violation,stop_date\nx,Speeding,2020-01-02\n")
    (folder / "c.csv").write_text("")
    got = read_stop_csv(spark, str(folder), columns=["stop_date", "violation"]).drop("file", "block", "slot")
    assert rows(got) == [("2020-01-01", 'DUI, "second"\nline '), ("2020-01-02", "Speeding")]
    with pytest.raises(ValueError, match="a.csv lacks the columns .'note'"):
        read_stop_csv(spark, str(folder), columns=["note"])


def test_a_failed_load_leaves_the_ledger(spark, data_root, tmp_path):
    stops = read_ledger(spark, f"{data_root}/odd")
    names = {"database": "swap_test", "database_location": str(tmp_path / "warehouse")}
    table = catalog.replace_ledger_table(spark, stops, **names)
    with pytest.raises(Exception, match="unreadable"):
        catalog.replace_ledger_table(spark, stops.withColumn("violation", F.raise_error(F.lit("unreadable"))), **names)
    assert rows(spark.table(table)) == rows(stops)
    # The new rows may come from the table itself.
    catalog.replace_ledger_table(spark, spark.table(table).where("id % 2 = 0"), **names)
    assert rows(spark.table(table)) == rows(stops.where("id % 2 = 0"))
    assert [t.name for t in spark.catalog.listTables("swap_test")] == ["police_logs"]
    assert [p.name for p in (tmp_path / "warehouse").iterdir()] == ["police_logs"]


def test_ingest_replaces_the_table_and_quarantines_rejects(spark, data_root, tmp_path):
    raw = read_stop_log(spark, f"{data_root}/sf0.001")
    location, quarantine = str(tmp_path / "warehouse"), str(tmp_path / "quarantine")
    for folder in (str(tmp_path / "first"), quarantine):
        result = ingest_stop_log(spark, raw, database="ingest_test", database_location=location, quarantine_path=folder)
    table = spark.table(result.ledger_table)
    assert table.count() == raw.count()
    assert table.schema == LEDGER_SCHEMA or [f.dataType for f in table.schema] == [f.dataType for f in LEDGER_SCHEMA]
    assert rows(table) == rows(clean_stops(raw))
    rejects = spark.read.parquet(quarantine)
    assert rejects.count() > 0
    assert set(r[0] for r in rejects.select("column_name").distinct().collect()) <= {
        "stop_date",
        "stop_time",
        "driver_age",
        "search_conducted",
        "drugs_related_stop",
    }


def test_adhoc_sql_sees_the_ledger(spark, data_root):
    stops = read_ledger(spark, f"{data_root}/sf0.001")
    got = catalog.ledger_sql(spark, stops, "SELECT count(*) AS n FROM police_logs WHERE stop_outcome = 'Arrest'")
    assert got.first()["n"] == stops.where(F.col("stop_outcome") == "Arrest").count()


def test_csv_ingest_loads_the_golden_log(spark, tmp_path):
    from stoplens.plans.ingest import ingest_stop_csv
    from tests.test_golden import GOLDEN_CSV

    path = tmp_path / "stops.csv"
    path.write_text(GOLDEN_CSV)
    result = ingest_stop_csv(
        spark, str(path), database="csv_test", database_location=str(tmp_path / "wh"), quarantine_path=str(tmp_path / "q")
    )
    table = spark.table(result.ledger_table)
    got = {r["id"]: r for r in table.collect()}
    assert sorted(got) == list(range(1, 10))
    assert got[3]["vehicle_number"] == "VEH2" and got[5]["driver_age"] == 27
    assert spark.read.parquet(str(tmp_path / "q")).count() == 0


def test_a_report_on_the_loaded_log_includes_the_feed(spark, data_root):
    tables = f"{data_root}/odd"
    got = jobs.load_and_report(spark, tables, "demographics_by_country")
    feed = spark.read.parquet(table_path(tables, "stop_feed")).dropDuplicates(["event_id"])
    log = clean_stops(read_stop_log(spark, tables))
    both = log.select(*STOP_COLUMNS).unionByName(feed.select(*STOP_COLUMNS))
    assert rows(got) == rows(reports.run_report(both, "demographics_by_country"))
    ids = sorted(r.id for r in spark.table("traffic_stops.reported_logs").select("id").collect())
    last, added = log.agg(F.max("id")).first()[0], feed.count()
    assert ids[-added:] == list(range(last + 1, last + 1 + added)) and len(set(ids)) == len(ids)


def test_consolidating_twice_changes_nothing_more(spark, data_root):
    once = consolidate_ledger(read_ledger(spark, f"{data_root}/odd")).checkpoint()
    assert rows(consolidate_ledger(once).drop("times_recorded")) == rows(once.drop("times_recorded"))
