"""Outcome probabilities: a better guess than overall shares on later stops, and defined for any profile."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stoplens import jobs
from stoplens.plans.outcome_model import PRIOR_STOPS, learn_outcomes, outcome_probabilities
from stoplens.sources.tables import read_ledger
from tests.ledger_rows import ledger


def test_later_stops_are_foretold_better_than_by_overall_shares(spark, small_tables):
    stops = read_ledger(spark, small_tables)
    found = defaultdict(dict)
    for r in jobs.outcome_probabilities(spark, small_tables).collect():
        found[r.id][r.stop_outcome] = r.probability
    truth = {r.id: (r.stop_date.year, r.stop_outcome and r.stop_outcome.strip(" ").lower()) for r in stops.where("stop_date IS NOT NULL").collect()}
    shares = Counter(outcome for year, outcome in truth.values() if year < 2024 and outcome)
    assert set(found) == {i for i, (year, _) in truth.items() if year >= 2024}
    assert all(set(p) == set(shares) and abs(sum(p.values()) - 1) < 1e-9 for p in found.values())
    known = [(i, truth[i][1]) for i in found if truth[i][1] in shares]
    surprise = sum(-math.log(found[i][outcome]) for i, outcome in known)
    assert len(known) > 1000 and surprise < 0.98 * sum(-math.log(shares[outcome] / shares.total()) for _, outcome in known)


def test_rare_and_new_profiles(spark, tmp_path):
    same = {"search_conducted": True, "driver_gender": "male", "driver_age": 30}
    stops = ledger(spark, [same | {"stop_outcome": " Arrest"}] * 3 + [{"stop_outcome": "ticket"}, {"stop_outcome": None}])
    learn_outcomes(stops, str(tmp_path / "model"))
    asked = ledger(spark, [same, {"search_conducted": False, "driver_age": 99}]).select("id", *same, "drugs_related_stop", "stop_duration")
    got = {(r.id, r.outcome): r.probability for r in outcome_probabilities(spark, str(tmp_path / "model"), asked).collect()}
    expected = 3 / 4
    for _ in range(5):
        expected = (3 + PRIOR_STOPS * expected) / (3 + PRIOR_STOPS)
    assert abs(got[1, "arrest"] - expected) < 1e-12 and abs(got[2, "arrest"] - 3 / 4) < 1e-12 and len(got) == 4
    learn_outcomes(stops.where(F.lit(False)), str(tmp_path / "empty"))
    assert outcome_probabilities(spark, str(tmp_path / "empty"), asked).count() == 0
