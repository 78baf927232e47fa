"""The command-line entry lists jobs and writes a job's result."""

from __future__ import annotations

import pytest

from stoplens.__main__ import _job_names, main
from tests.test_golden import GOLDEN_CSV


def test_lists_every_job():
    names = _job_names()
    assert "yearly_stops_by_country" in names and "live_metrics" in names
    assert len(names) == 91


def test_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert main(["dashboard_metrics", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_loads_a_csv_and_runs_a_chosen_report(spark, tmp_path):
    out = str(tmp_path / "report")
    path = tmp_path / "stops.csv"
    path.write_text(GOLDEN_CSV)
    assert main(["ingest_stop_csv", str(path), "--set", "report=arrest_rate_by_age_group", "--output", out]) == 0
    assert "age_group" in spark.read.parquet(out).columns
    with pytest.raises(SystemExit):
        main(["dashboard_metrics", str(tmp_path), "--set", "report=top_drug_vehicles"])
