"""Lookups by plate, exact medians and most frequent values against plain versions."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from stoplens import jobs
from stoplens.operators.measures import exact_median, most_frequent_of_each
from stoplens.sources.tables import read_ledger


def test_given_plates(spark, small_tables):
    some = read_ledger(spark, small_tables).where("vehicle_number <> 'NOPLATE'").first().vehicle_number
    assert jobs.vehicle_stop_lookup(spark, small_tables, f"{some.lower()},none").count() >= 1


def test_median_equals_the_plain_one(spark):
    rng = random.Random(8)
    samples = [[], [27.5], [3, 4], [3, 4, 4, 9], [1e9, -5, 1e300, 7], [5] * 9, [20, 20, 21, 21], [1e300, -1e300]]
    samples += [[round(rng.gauss(40, 30), rng.choice([0, 6])) for _ in range(rng.randint(1, 60))] for _ in range(12)]
    for sample in samples:
        df = spark.createDataFrame([(float(x),) for x in sample] + [(None,)], "x double").coalesce(1)
        assert exact_median(df, F.col("x"), 0, 200, ranges=10) == (statistics.median(sample) if sample else None), sample


def test_most_frequent_values(spark):
    rows = [("a", "x", None), ("a", "y", None), ("a", "y", "q"), ("a", None, "p"), ("a", None, None), ("b", None, "r"), (None, "z", "r")]
    df = spark.createDataFrame(rows, "k string, u string, v string")
    got = most_frequent_of_each(df, ["k"], {"u": "top_u", "v": "top_v"}, "n").collect()
    assert {tuple(r) for r in got} == {("a", 5, "y", "p"), ("b", 1, None, "r"), (None, 1, "z", "r")}
