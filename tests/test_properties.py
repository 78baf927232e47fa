"""Properties that hold whatever the data: rank error of the approximate median, shares and running totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stoplens.plans import breakdowns, reports
from stoplens.sources.tables import read_ledger


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_median_is_within_one_percent_in_rank(spark, data_root, tables):
    stops = read_ledger(spark, f"{data_root}/{tables}")
    row = breakdowns.approx_median_driver_age(stops).first()
    ages = stops.where(F.col("driver_age").isNotNull())
    n = ages.count()
    assert row["ages_counted"] == n
    m = row["approx_median_age"]
    assert ages.where(F.col("driver_age") == m).count() > 0
    assert ages.where(F.col("driver_age") < m).count() <= n / 2 + n / 100
    assert ages.where(F.col("driver_age") <= m).count() >= n / 2 - n / 100


def test_approximate_median_of_nothing_is_null(spark):
    stops = spark.createDataFrame([(1, None)], "id long, driver_age int")
    assert tuple(breakdowns.approx_median_driver_age(stops).first()) == (None, 0)


def test_shares_sum_to_100_within_rounding(spark, data_root):
    stops = read_ledger(spark, f"{data_root}/sf0.01")
    shares = reports.gender_share_by_country(stops).groupBy("country_name").agg(
        F.sum("percentage").alias("total"), F.count(F.lit(1)).alias("n")
    )
    for row in shares.collect():
        assert abs(row["total"] - 100) <= 0.005 * row["n"] + 1e-9


def test_last_running_total_equals_country_rows(spark, data_root):
    stops = read_ledger(spark, f"{data_root}/odd")
    yearly = reports.yearly_stops_by_country(stops)
    last = {r["country_name"]: r["cumulative_stops"] for r in yearly.collect()}
    kept = stops.where(F.col("country_name").isNotNull() & F.col("stop_date").isNotNull())
    totals = {r[0]: r[1] for r in kept.groupBy("country_name").count().collect()}
    assert last == totals
