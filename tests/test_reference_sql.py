"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from stoplens import jobs
from stoplens.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, tables):
    tables_dir = f"{data_root}/{tables}"
    df = getattr(jobs, name)(spark, tables_dir)
    ref_cols, ref_rows = duckdb_rows(tables_dir, reference_sql()[name])
    problem = diff(df.columns, [tuple(r) for r in df.collect()], ref_cols, ref_rows)
    assert problem is None, problem


def test_every_reference_sql_names_a_job():
    assert all(callable(getattr(jobs, name, None)) for name in NAMES)
