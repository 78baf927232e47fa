"""The dashboard's single-scan outputs equal the standalone reports, row order included."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from stoplens.plans import dashboard, metrics, reports
from stoplens.plans.dashboard import (
    PUBLISHED, dashboard_outputs, dashboard_refresh, publish_dashboard, update_dashboard, updated_dashboard,
)
from stoplens.schema import LEDGER_SCHEMA
from stoplens.sources.tables import read_ledger

STANDALONE = {
    "violation_counts": metrics.violation_counts,
    "gender_counts": metrics.gender_counts,
    "dashboard_metrics": metrics.dashboard_metrics,
    **reports.REPORTS,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_outputs_equal_standalone_reports(spark, data_root, tables):
    stops = read_ledger(spark, f"{data_root}/{tables}")
    outputs = dashboard_outputs(stops)
    assert set(outputs) == set(STANDALONE)
    for name, df in outputs.items():
        want = STANDALONE[name](stops)
        assert df.columns == want.columns, name
        assert [tuple(r) for r in df.collect()] == [tuple(r) for r in want.collect()], name


def test_refresh_publishes_every_output(spark, data_root, tmp_path):
    stops = read_ledger(spark, f"{data_root}/sf0.001")
    got = dashboard_refresh(spark, stops, str(tmp_path / "published"))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in metrics.dashboard_metrics(stops).collect()]
    for name in PUBLISHED:
        back = spark.read.parquet(str(tmp_path / "published" / name))
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in STANDALONE[name](stops).collect()], name


def test_empty_ledger_publishes_zeros_and_empty_reports(spark, tmp_path):
    stops = spark.createDataFrame([], LEDGER_SCHEMA)
    got = dashboard_refresh(spark, stops, str(tmp_path / "empty"))
    assert [tuple(r) for r in got.collect()] == [(0, 0, 0, 0, 0)]
    assert spark.read.parquet(str(tmp_path / "empty" / "top_drug_vehicles")).count() == 0


def test_publishing_again_replaces_the_list(spark, data_root, tmp_path):
    target = str(tmp_path / "target")
    publish_dashboard(spark, spark.createDataFrame([], LEDGER_SCHEMA), target)
    stops = read_ledger(spark, f"{data_root}/odd")
    listed = publish_dashboard(spark, stops, target).collect()
    assert {r.output_name for r in listed} == set(STANDALONE) and len({r.location for r in listed}) == len(listed) == 23
    for entry in listed:
        want = [tuple(r) for r in STANDALONE[entry.output_name](stops).collect()]
        assert entry.location.startswith(target) and entry.output_rows == len(want)
        assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in spark.read.parquet(entry.location).collect())


def test_updates_from_new_stops_alone_equal_full_refreshes(spark, data_root, tmp_path):
    stops = read_ledger(spark, f"{data_root}/odd")
    state = str(tmp_path / "state")
    parts = [stops.where("id % 3 > 0"), stops.where("id % 3 = 0"), stops.limit(0)]
    for number in range(len(parts)):
        present = reduce(DataFrame.unionAll, parts[: number + 1])
        for again in range(2):  # a repeated update, whatever stops it is given, counts nothing twice
            got = update_dashboard(spark, parts[number] if not again else stops, state, number)
            assert [tuple(r) for r in got.collect()] == [tuple(r) for r in metrics.dashboard_metrics(present).collect()]
        for name in PUBLISHED:
            back = spark.read.parquet(f"{updated_dashboard(spark, state, number)}/{name}")
            assert sorted(map(str, back.collect())) == sorted(map(str, STANDALONE[name](present).collect())), (number, name)
    with pytest.raises(ValueError, match="update 8"):
        update_dashboard(spark, stops, state, 9)


def test_a_broken_off_update_is_repeated(spark, data_root, tmp_path, monkeypatch):
    stops, state = read_ledger(spark, f"{data_root}/odd"), str(tmp_path / "state")
    update_dashboard(spark, stops, state, 0)
    with monkeypatch.context() as patch:
        patch.setattr(dashboard, "PUBLISHED", ["gender_counts", "no such report"])
        with pytest.raises(KeyError):
            update_dashboard(spark, stops, state, 1)
    assert update_dashboard(spark, stops, state, 1).first().total_stops == 2 * stops.count()
