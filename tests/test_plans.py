"""Physical plans: no Python in the data path, filters and column choices reach the Parquet scan."""

from __future__ import annotations

import pytest

from stoplens import jobs
from stoplens.plans.reference_sql import reference_sql

BATCH_QUERIES = sorted(
    n for n in reference_sql() if not n.startswith("live_") and n not in {"ingest_stop_log", "ledger_jdbc_sync", "dashboard_refresh"}
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_udf_in_plan(spark, small_tables, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name}: {marker}"


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    plan = physical_plan(jobs.top_drug_vehicles(spark, small_tables))
    assert "PushedFilters: [IsNotNull(drugs_related_stop), EqualTo(drugs_related_stop,true)]" in plan
    assert "ReadSchema: struct<drugs_related_stop:boolean,vehicle_number:string>" in plan


def test_headline_metrics_read_three_columns_once(spark, small_tables):
    plan = physical_plan(jobs.dashboard_metrics(spark, small_tables))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<search_conducted:boolean,stop_outcome:string,drugs_related_stop:boolean>" in plan


def test_dashboard_aggregate_scans_the_ledger_once(spark, small_tables):
    from stoplens.plans.dashboard import dashboard_specs, grouped_measures
    from stoplens.sources.tables import read_ledger

    grouped, _ = grouped_measures(read_ledger(spark, small_tables), dashboard_specs())
    plan = physical_plan(grouped)
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_prediction_broadcasts_small_profiles_after_measuring_them(spark, small_tables):
    df = jobs.predict_stop_outcomes(spark, small_tables)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in final
