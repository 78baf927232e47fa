"""The anonymous release against a plain count of its groups, and alerts for cloned plates across batches."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from stoplens.plans.consolidation import consolidate_ledger
from stoplens.plans.release import RELEASED_COLUMNS, TRAITS, anonymous_release
from stoplens.sources.tables import read_ledger

BANDS = {**{a: "16-25" for a in range(16, 26)}, **{a: "26-35" for a in range(26, 36)}, **{a: "36-45" for a in range(36, 46)}}
BANDS |= {**{a: "46-55" for a in range(46, 56)}, **{a: "56-65" for a in range(56, 66)}, None: None}


@pytest.mark.parametrize("tables, k", [("odd", 1), ("odd", 2), ("sf0.01", 5)])
def test_every_released_stop_has_company(spark, data_root, tables, k):
    stops = read_ledger(spark, f"{data_root}/{tables}")
    rows = []
    for r in consolidate_ledger(stops).collect():
        traits = (r.stop_date and r.stop_date.year, r.country_name, r.driver_gender, BANDS.get(r.driver_age, "66+"), r.driver_race)
        rows.append((*traits, r.violation, r.search_conducted, r.drugs_related_stop, r.stop_outcome))
    groups = Counter(row[: len(TRAITS)] for row in rows)
    rows = [row for row in rows if groups[row[: len(TRAITS)]] >= k]
    texts = [(i, Counter(row[i] for row in rows)) for i in (5, 8)]
    expected = Counter(tuple(None if any(i == j and n[v] < k for j, n in texts) else v for i, v in enumerate(row)) for row in rows)
    released = anonymous_release(stops, k)
    assert released.columns == RELEASED_COLUMNS and expected.total() > 0
    assert Counter(map(tuple, released.collect())) == expected


def test_small_lookup_tables_need_no_shuffle(spark, data_root):
    stops, limit = read_ledger(spark, f"{data_root}/odd"), "spark.sql.autoBroadcastJoinThreshold"
    previous, shuffles, results = spark.conf.get(limit), [], []
    try:
        for size in ("50k", "-1"):  # with -1 every join shuffles
            spark.conf.set(limit, size)
            for found in (consolidate_ledger(stops), anonymous_release(stops, 2)):
                plan = found._jdf.queryExecution().executedPlan().toString()
                shuffles.append(plan.count("Exchange hashpartitioning"))
                results.append(Counter(map(tuple, found.collect())))
    finally:
        spark.conf.set(limit, previous)
    assert shuffles[:2] == [1, 0] and min(shuffles[2:]) > 1  # merging stops takes the one shuffle
    assert results[:2] == results[2:] and results[1].total() > 0


def test_ledgers_without_variants_or_company(spark, data_root):
    # Made-up stops: two that are equal but for their id, and one without any value.
    stops = read_ledger(spark, f"{data_root}/odd")
    nothing = dict.fromkeys(stops.columns)
    stop = nothing | {"country_name": "France", "violation": "Speeding", "vehicle_number": "AB1"}
    values = [stop | {"id": 1}, stop | {"id": 2}, nothing | {"id": 3}]
    few = spark.createDataFrame([tuple(v[c] for c in stops.columns) for v in values], stops.schema)
    assert sorted((r.id, r.times_recorded) for r in consolidate_ledger(few).collect()) == [(1, 2), (3, 1)]
    assert anonymous_release(few, 1).count() == 2
    assert anonymous_release(few, 2).count() == anonymous_release(few.limit(0), 1).count() == 0
