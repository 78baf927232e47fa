"""Edge cases of the reports, cleaning and prediction on small ledgers built here."""

from __future__ import annotations

import datetime as dt

from stoplens.operators.cleaning import clean_stops
from stoplens.plans import breakdowns, metrics, prediction, reports
from stoplens.schema import LEDGER_SCHEMA, RAW_REQUIRED_COLUMNS
from tests.ledger_rows import ledger, requests


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rate_that_rounds_to_five_is_not_low(spark):
    stops = ledger(
        spark,
        [{"violation": "A", "search_conducted": i < 999, "stop_outcome": "Ticket"} for i in range(20000)]
        + [{"violation": "B", "search_conducted": False, "stop_outcome": "Ticket"}],
    )
    got = rows(reports.low_enforcement_violations(stops))
    assert [r[0] for r in got] == ["B"]
    rates = {r[0]: r[3] for r in rows(reports.violation_search_arrest_rates(stops))}
    assert rates["A"] == 5.0


def test_more_than_ten_stops_qualify(spark):
    stops = ledger(
        spark,
        [{"violation": "ten", "stop_outcome": "Arrest"}] * 10 + [{"violation": "eleven", "stop_outcome": "arrest"}] * 11,
    )
    assert rows(reports.top_arrest_violations(stops)) == [("eleven", 11, 11, 100.0)]
    assert rows(reports.top_arrest_violations_unlimited(stops)) == [("eleven", 11, 11, 100.0)]


def test_young_drivers_exclude_25_and_share_before_cut(spark):
    young = [{"violation": f"V{i:02d}", "driver_age": 24} for i in range(12)]
    stops = ledger(spark, young + [{"violation": "V00", "driver_age": 25}] * 5 + [{"violation": "V00", "driver_age": None}])
    got = rows(reports.young_driver_violations(stops))
    assert len(got) == 10
    assert all(r[1] == 1 and r[2] == 8.33 for r in got)
    assert [r[0] for r in got] == [f"V{i:02d}" for i in range(10)]


def test_time_without_date_counts_by_time_only(spark):
    stops = ledger(spark, [{"stop_time": "22:00:00", "stop_outcome": "Arrest"}, {"stop_date": dt.date(2020, 1, 1), "stop_time": "10:00:00"}])
    assert sum(r[1] for r in rows(reports.stops_by_time_of_day(stops))) == 2
    assert sum(r[1] for r in rows(reports.night_vs_day_arrest_rate(stops))) == 2
    assert rows(reports.stops_by_year_month_hour(stops)) == [(2020, 1, 10, 1)]


def test_case_variants_are_separate_groups(spark):
    stops = ledger(spark, [{"violation": "DUI"}, {"violation": "dui"}, {"violation": "DUI "}])
    assert sorted(r[0] for r in rows(metrics.violation_counts(stops))) == ["DUI", "DUI ", "dui"]


def test_arrest_definitions_differ(spark):
    stops = ledger(spark, [{"stop_outcome": o, "violation": "V"} for o in ["Arrest", "ARREST", "arrest", "Arrest Passenger", "Ticket", None]])
    assert rows(metrics.dashboard_metrics(stops))[0][1] == 4
    assert rows(reports.violation_search_arrest_rates(stops))[0][4] == 3
    variants = {r[0]: (r[1], r[2]) for r in rows(breakdowns.arrest_outcome_variants(stops))}
    assert variants == {"Arrest": (1, True), "ARREST": (1, True), "arrest": (1, True), "Arrest Passenger": (1, False)}


def test_top_k_ties_cut_by_smaller_key_with_null_first(spark):
    stops = ledger(spark, [{"vehicle_number": v, "drugs_related_stop": True} for v in [None, "B", "A", "C", "C"]])
    got = rows(reports.top_drug_vehicles(stops, k=3))
    assert got == [("C", 2), (None, 1), ("A", 1)]


def test_empty_ledger(spark):
    stops = spark.createDataFrame([], LEDGER_SCHEMA)
    assert rows(metrics.dashboard_metrics(stops)) == [(0, 0, 0, 0, 0)]
    for name, report in reports.REPORTS.items():
        assert report(stops).count() == 0, name
    reqs = requests(spark, [{"driver_gender": "male", "driver_age": 30, "search_conducted": "0", "stop_duration": "0-15 min", "drugs_related_stop": "0"}])
    got = rows(prediction.predict_stop_outcomes(reqs, stops).select("is_valid", "matched_stops", "predicted_outcome", "predicted_violation"))
    assert got == [(False, 0, "warning", "speeding")]
    assert rows(prediction.prediction_backtest(stops)) == [(0, 0, 0, None, None)]


def test_requests_validity(spark):
    stops = ledger(spark, [{"stop_duration": "0-15 min"}, {"stop_duration": None}])
    good = {"driver_gender": "male", "driver_age": 16, "search_conducted": "0", "stop_duration": "0-15 min", "drugs_related_stop": "1"}
    variants = [
        good,
        {**good, "driver_gender": "Male"},
        {**good, "driver_gender": "M"},
        {**good, "driver_age": 15},
        {**good, "driver_age": 101},
        {**good, "driver_age": None},
        {**good, "search_conducted": "yes"},
        {**good, "drugs_related_stop": ""},
        {**good, "stop_duration": "0-15 Min"},
        {**good, "stop_duration": None},
        {**good, "driver_age": 100, "driver_gender": "female"},
    ]
    got = dict(rows(prediction.validate_requests(requests(spark, variants), stops)))
    assert [got[i] for i in range(1, 12)] == [True] + [False] * 9 + [True]


def test_profiles_pick_modes_independently(spark):
    base = {"driver_gender": "female", "driver_age": 30, "search_conducted": False, "stop_duration": "0-15 min", "drugs_related_stop": False}
    stops = ledger(
        spark,
        [
            {**base, "stop_outcome": "Ticket", "violation": "DUI"},
            {**base, "stop_outcome": "Ticket", "violation": "Speeding"},
            {**base, "stop_outcome": "Warning", "violation": "Speeding"},
            {**base, "stop_outcome": None, "violation": None},
            {**base, "driver_age": None, "stop_outcome": "Arrest", "violation": "DUI"},
        ],
    )
    got = rows(prediction.fit_profiles(stops))
    assert got == [("female", 30, False, "0-15 min", False, 4, "Ticket", "Speeding")]


def test_profile_with_only_null_targets_falls_back(spark):
    base = {"driver_gender": "male", "driver_age": 40, "search_conducted": True, "stop_duration": "30+ min", "drugs_related_stop": False}
    stops = ledger(spark, [{**base, "stop_outcome": None, "violation": "DUI"}])
    reqs = requests(spark, [{"driver_gender": "male", "driver_age": 40, "search_conducted": "1", "stop_duration": "30+ min", "drugs_related_stop": "0"}])
    got = rows(prediction.predict_stop_outcomes(reqs, stops).select("matched_stops", "predicted_outcome", "predicted_violation"))
    assert got == [(1, "warning", "DUI")]


def test_summary_sentence(spark):
    # A made-up request, not a real person or place.
    reqs = requests(
        spark,
        [
            {
                "driver_gender": "female",
                "driver_age": 27,
                "county_name": "Lake County",
                "stop_date": dt.date(2020, 3, 5),
                "stop_time": "00:07:00",
                "search_conducted": "1",
                "drugs_related_stop": "0",
            }
        ],
    )
    stops = ledger(spark, [{"stop_duration": "0-15 min"}])
    summary = prediction.predict_stop_outcomes(reqs, stops).first()["summary"]
    assert summary == (
        "A 27-year-old female driver in Lake County was stopped at 12:07 AM on March 05, 2020. "
        "A search was conducted, and the stop was not drug-related."
    )


def test_entirely_empty_column_is_restored_and_filled(spark):
    raw_rows = [(0, "2020-01-01", "10:00", "A", "male", "30", "X", "DUI", "True", "", "Ticket", "False", "0-15 min", "P1"),
                (1, "bad", "25:00", "B", "female", "abc", "Y", None, "no", "NA", None, "0", None, None)]
    raw = spark.createDataFrame(raw_rows, ", ".join(f"{c} string" if c != "source_row" else "source_row long" for c in ["source_row"] + RAW_REQUIRED_COLUMNS))
    got = {r["id"]: r for r in clean_stops(raw).collect()}
    assert got[1]["search_type"] == "None" and got[2]["search_type"] == "None"
    assert got[2]["stop_date"] is None and got[2]["stop_time"] is None and got[2]["driver_age"] == 30
    assert got[2]["violation"] == "Unknown" and got[2]["vehicle_number"] == "VEH1"
    assert got[2]["search_conducted"] is False and got[2]["drugs_related_stop"] is False


def test_repartitioning_changes_no_report(spark, small_tables):
    from stoplens.sources.tables import read_ledger

    stops = read_ledger(spark, small_tables)
    shuffled = stops.repartition(13)
    for name in ["yearly_stops_by_country", "violation_rate_ranks", "top_drug_vehicles", "demographics_by_country"]:
        assert rows(reports.REPORTS[name](stops)) == rows(reports.REPORTS[name](shuffled)), name


def test_strict_clean_raises_on_unreadable_values(spark):
    import pytest

    from stoplens.operators.cleaning import UnreadableValues

    cols = ["source_row"] + RAW_REQUIRED_COLUMNS
    schema = ", ".join(f"{c} string" if c != "source_row" else "source_row long" for c in cols)
    good = (0, "2020-01-01", "10:00", "A", "male", "30", "X", "DUI", "True", "Frisk", "Ticket", "False", "0-15 min", "P1")
    bad = (1, "2020-02-30", "24:00", "A", "male", "30", "X", "DUI", "True", "Frisk", "Ticket", "False", "0-15 min", "P1")
    assert clean_stops(spark.createDataFrame([good], schema), strict=True).count() == 1
    with pytest.raises(UnreadableValues):
        clean_stops(spark.createDataFrame([good, bad], schema), strict=True)
    lenient = {r["id"]: r for r in clean_stops(spark.createDataFrame([good, bad], schema)).collect()}
    assert lenient[2]["stop_date"] is None and lenient[2]["stop_time"] is None


def test_scoring_with_fitted_profiles_matches_the_one_call_path(spark, small_tables):
    from stoplens.sources.tables import read_ledger, read_requests

    stops, reqs = read_ledger(spark, small_tables), read_requests(spark, small_tables)
    scored = prediction.predict_stops(reqs, prediction.fit_profiles(stops))
    assert scored.columns[: len(reqs.columns)] == reqs.columns
    cols = ["request_id", "matched_stops", "predicted_outcome", "predicted_violation"]
    assert sorted(rows(scored.select(*cols))) == sorted(rows(prediction.predict_stop_outcomes(reqs, stops).select(*cols)))


def test_repeat_vehicle_outcomes_compare_first_and_later_stops(spark):
    stops = ledger(
        spark,
        [
            {"vehicle_number": "A", "stop_outcome": "Arrest"},
            {"vehicle_number": "A", "stop_outcome": "Ticket"},
            {"vehicle_number": "B", "stop_outcome": None},
            {"vehicle_number": "A", "stop_outcome": "Ticket"},
            {"vehicle_number": "B", "stop_outcome": "Warning"},
            {"vehicle_number": "C", "stop_outcome": "Warning"},
            {"vehicle_number": None, "stop_outcome": "Arrest"},
            {"vehicle_number": None, "stop_outcome": "Arrest"},
        ],
    )
    got = {r[0]: tuple(r[1:]) for r in rows(breakdowns.repeat_vehicle_outcomes(stops))}
    assert got == {
        "Ticket": (0, 2, 0.0, 66.67),
        "Warning": (0, 1, 0.0, 33.33),
        "Arrest": (1, 0, 50.0, 0.0),
        None: (1, 0, 50.0, 0.0),
    }
