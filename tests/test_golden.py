"""A nine-row stop log, cleaned and reported, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stoplens.operators.cleaning import clean_stops
from stoplens.operators.measures import with_overall_rank
from stoplens.plans import metrics, prediction, reports
from stoplens.sources.files import number_rows, read_stop_csv
from tests.ledger_rows import requests

# Made-up stops covering band edges, missing values, case variants and an unused empty column.
GOLDEN_CSV = """stop_date,stop_time,country_name,driver_gender,driver_age,driver_race,violation,search_conducted,search_type,stop_outcome,drugs_related_stop,stop_duration,vehicle_number,empty_col
2020-01-05,4:59,A,male,25,X,Speeding,True,Frisk,Arrest,True,0-15 min,P1,
2020-01-05,5:00,A,male,25,X,DUI,True,Frisk,Warning,True,0-15 min,P1,
2020-06-30,11:59,A,female,15,Y,Speeding,False,,Arrest Passenger,False,16-30 min,,
2022-03-05,12:00,A,female,26,Y,Speeding,False,NA,ARREST,False,30+ min,P2,
2022-03-05,17:00,B,male,,X,,False,,,False,,P3,
2022-12-31,20:59,B,,29,X,Speeding,,,Ticket,,,P3,
2022-12-31,21:00,,male,65,,DUI,True,Frisk,Warning,False,16-30 min,P4,
,,B,female,66,Y,DUI,False,,Ticket,False,30+ min,P5,
2022-07-01,16:59,B,male,70,X,Seatbelt,False,,Warning,False,0-15 min,P6,
"""


@pytest.fixture(scope="module")
def stops(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "stops.csv"
    path.write_text(GOLDEN_CSV)
    raw = number_rows(read_stop_csv(spark, str(path)))
    return clean_stops(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning(stops):
    got = {r["id"]: r for r in stops.collect()}
    assert sorted(got) == list(range(1, 10))
    assert "empty_col" not in stops.columns
    assert got[3]["vehicle_number"] == "VEH2"
    assert got[4]["search_type"] == "None"
    assert got[5]["driver_age"] == 27
    assert got[5]["violation"] == "Unknown" and got[5]["stop_outcome"] == "Unknown"
    assert got[6]["stop_duration"] == "Unknown" and got[6]["search_conducted"] is None
    assert got[8]["timestamp"] is None and got[8]["stop_date"] is None
    assert got[1]["timestamp"] == dt.datetime(2020, 1, 5, 4, 59)
    assert got[1]["stop_time"] == "04:59:00"


def test_headline_metrics(stops):
    assert rows(metrics.dashboard_metrics(stops)) == [(9, 3, 3, 2, 3)]


def test_gender_counts_leave_out_null(stops):
    assert rows(metrics.gender_counts(stops)) == [("male", 5), ("female", 3)]


def test_arrest_rate_by_age_group(stops):
    assert rows(reports.arrest_rate_by_age_group(stops)) == [
        ("16-25", 2, 1, 50.0),
        ("26-35", 3, 1, 33.33),
        ("56-65", 1, 0, 0.0),
        ("66+", 3, 0, 0.0),
    ]


def test_stops_by_time_of_day(stops):
    assert sorted(r[1] for r in rows(reports.stops_by_time_of_day(stops))) == [2, 2, 2, 2]


def test_avg_duration_by_violation(stops):
    assert rows(reports.avg_duration_by_violation(stops)) == [
        ("DUI", 15.33),
        ("Speeding", 11.5),
        ("Seatbelt", 0.0),
        ("Unknown", 0.0),
    ]


def test_yearly_stops_by_country(stops):
    assert rows(reports.yearly_stops_by_country(stops)) == [
        ("A", 2020, 3, 1, 33.33, 3, 1),
        ("A", 2022, 1, 1, 100.0, 4, 2),
        ("B", 2022, 3, 0, 0.0, 3, 0),
    ]


def test_violation_rate_ranks(stops):
    got = {r["violation"]: (r["search_rate_rank"], r["arrest_rate_rank"]) for r in reports.violation_rate_ranks(stops).collect()}
    assert got == {"DUI": (1, 2), "Speeding": (2, 1), "Seatbelt": (3, 2), "Unknown": (3, 2)}


def test_prediction_tie_breaks_and_fallback(spark, stops):
    reqs = requests(
        spark,
        [
            {"driver_gender": "male", "driver_age": 25, "search_conducted": "1", "stop_duration": "0-15 min", "drugs_related_stop": "1"},
            {"driver_gender": "male", "driver_age": 99, "search_conducted": "1", "stop_duration": "0-15 min", "drugs_related_stop": "1"},
        ],
    )
    got = rows(prediction.predict_stop_outcomes(reqs, stops).select("request_id", "matched_stops", "predicted_outcome", "predicted_violation"))
    assert sorted(got) == [(1, 2, "Arrest", "DUI"), (2, 0, "warning", "speeding")]


def test_overall_ranks_bring_only_distinct_ratios_together(spark):
    rows = spark.range(1000).selectExpr("id", "id % 4 AS hits")
    ranked = with_overall_rank(rows, F.col("hits") / 10, "place")
    assert {(r.hits, r.place) for r in ranked.collect()} == {(3, 1), (2, 251), (1, 501), (0, 751)} and ranked.count() == 1000


def test_violations_are_ranked_from_counts_of_rates(stops):
    plan = reports.violation_rate_ranks(stops)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Window [sum(_n" in line]
    assert len(below) >= 2 and all("Aggregate [_ratio" in line for line in below)
