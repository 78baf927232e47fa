"""Predicting a stop's outcome and violation from matching past stops.

The predictor is a frequency lookup. A past stop matches a request when
gender, age and duration are equal (exact text) and the search and drug flags
equal the request's `1`/`0` answers; a NULL on either side never matches. The
prediction is the most frequent outcome and, chosen independently, the most
frequent violation among the matches, ties going to the smallest value; with no
match (or only NULL targets) it falls back to `warning` and `speeding`.

The history is fitted once per run into one row per profile, so scoring any
number of requests is a single equi-join against the fitted profiles; the
known durations, read from the one column they need, are a second small join.
Spark picks each join strategy at run time from the measured size of the
small side (adaptive execution broadcasts it when it is small, so the request
table is never shuffled), and otherwise shuffles and splits skewed request
keys if one profile attracts a large share of the requests. The profile table
grows with the number of distinct profiles, not with the number of stops.

The output summarises past enforcement for a profile; it is not an
assessment of any person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import flag_phrase, spoken_date, spoken_time
from stoplens.operators.measures import most_frequent_of_each
from stoplens.schema import (
    FALLBACK_OUTCOME,
    FALLBACK_VIOLATION,
    FORM_FLAGS,
    FORM_GENDERS,
    FORM_MAX_AGE,
    FORM_MIN_AGE,
    PROFILE_KEYS,
)

PROFILE_COLUMNS = PROFILE_KEYS + ["stops", "predicted_outcome", "predicted_violation"]


def _complete(df: DataFrame) -> DataFrame:
    cond = None
    for k in PROFILE_KEYS:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def fit_profiles(stops: DataFrame) -> DataFrame:
    """Per profile present in the history: its stops and most frequent outcome and violation.

    Only stops with all five profile columns present form profiles. A profile
    whose outcomes (or violations) are all NULL predicts NULL for that target.
    """
    targets = {"stop_outcome": "predicted_outcome", "violation": "predicted_violation"}
    return most_frequent_of_each(_complete(stops), PROFILE_KEYS, targets, "stops").select(*PROFILE_COLUMNS)


def known_durations(stops: DataFrame) -> DataFrame:
    """Distinct non-null duration labels of the ledger (the form's choices)."""
    return stops.where(F.col("stop_duration").isNotNull()).select("stop_duration").distinct()


def form_flag(col: Column | str) -> Column:
    """A form answer `1` as true and `0` as false; anything else NULL (never matches)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def _validity() -> Column:
    """Form limits: gender, age range, 0/1 flags, and a duration seen in the ledger."""
    known = F.col("_known_duration").isNotNull()
    rule = (
        F.col("driver_gender").isin(FORM_GENDERS)
        & F.col("driver_age").between(FORM_MIN_AGE, FORM_MAX_AGE)
        & F.col("search_conducted").isin(FORM_FLAGS)
        & F.col("drugs_related_stop").isin(FORM_FLAGS)
        & known
    )
    return F.coalesce(rule, F.lit(False))


def _with_known_duration(requests: DataFrame, durations: DataFrame) -> DataFrame:
    tagged = durations.select(F.col("stop_duration").alias("_known_duration"))
    return requests.join(tagged, requests["stop_duration"] == tagged["_known_duration"], "left")


def validate_requests(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """`request_id` and `is_valid` for every request; invalid requests are flagged, not dropped."""
    joined = _with_known_duration(requests, known_durations(stops))
    return joined.select("request_id", _validity().alias("is_valid"))


def _score(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join requests to fitted profiles on the five keys, with per-column fallbacks."""
    keyed = requests.withColumns(
        {
            "_gender": F.col("driver_gender"),
            "_age": F.col("driver_age"),
            "_search": form_flag("search_conducted"),
            "_duration": F.col("stop_duration"),
            "_drugs": form_flag("drugs_related_stop"),
        }
    )
    prof = profiles.select(
        *[F.col(k).alias(f"_p_{k}") for k in PROFILE_KEYS],
        F.col("stops").alias("_p_stops"),
        F.col("predicted_outcome").alias("_p_outcome"),
        F.col("predicted_violation").alias("_p_violation"),
    )
    cond = (
        (keyed["_gender"] == prof["_p_driver_gender"])
        & (keyed["_age"] == prof["_p_driver_age"])
        & (keyed["_search"] == prof["_p_search_conducted"])
        & (keyed["_duration"] == prof["_p_stop_duration"])
        & (keyed["_drugs"] == prof["_p_drugs_related_stop"])
    )
    joined = keyed.join(prof, cond, "left")
    return joined.withColumns(
        {
            "matched_stops": F.coalesce(F.col("_p_stops"), F.lit(0)).cast("long"),
            "predicted_outcome": F.coalesce(F.col("_p_outcome"), F.lit(FALLBACK_OUTCOME)),
            "predicted_violation": F.coalesce(F.col("_p_violation"), F.lit(FALLBACK_VIOLATION)),
        }
    )


def predict_stops(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requests with `matched_stops`, `predicted_outcome` and `predicted_violation` added."""
    scored = _score(requests, profiles)
    return scored.select(*requests.columns, "matched_stops", "predicted_outcome", "predicted_violation")


def stop_summary() -> Column:
    """One sentence describing the requested stop, from the request's own fields.

    Reads `A 27-year-old male driver in X was stopped at 09:05 PM on March 05,
    2020. No search was conducted, and the stop was not drug-related.`
    Missing fields read `unknown`.
    """

    def part(col: Column) -> Column:
        return F.coalesce(col.cast("string"), F.lit("unknown"))

    return F.concat(
        F.lit("A "),
        part(F.col("driver_age")),
        F.lit("-year-old "),
        part(F.col("driver_gender")),
        F.lit(" driver in "),
        part(F.col("county_name")),
        F.lit(" was stopped at "),
        part(spoken_time("stop_time")),
        F.lit(" on "),
        part(spoken_date("stop_date")),
        F.lit(". "),
        flag_phrase("search_conducted", "A search was conducted", "No search was conducted"),
        F.lit(", and the stop "),
        flag_phrase("drugs_related_stop", "was drug-related", "was not drug-related"),
        F.lit("."),
    )


def predict_stop_outcomes(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Validate, score and describe every request against the ledger, fitted once.

    Columns: request_id, is_valid, matched_stops, predicted_outcome,
    predicted_violation, summary.
    """
    checked = _with_known_duration(requests, known_durations(stops)).withColumn("is_valid", _validity())
    scored = _score(checked, fit_profiles(stops))
    return scored.select(
        "request_id",
        "is_valid",
        "matched_stops",
        "predicted_outcome",
        "predicted_violation",
        stop_summary().alias("summary"),
    )


def prediction_backtest(stops: DataFrame, cutoff: str = "2024-01-01") -> DataFrame:
    """Accuracy of the predictor fitted on stops dated before `cutoff` on the stops from `cutoff` on.

    Evaluated stops need all five profile columns, and are counted before they meet the
    profiles. One row: evaluated_stops,
    outcome_hits, violation_hits and the two unrounded accuracies (NULL when
    nothing is evaluated). A NULL actual value never counts as a hit.
    """
    day = F.to_date(F.lit(cutoff))
    profiles = fit_profiles(stops.where(F.col("stop_date") < day))
    actual = [F.col("stop_outcome").alias("_actual_outcome"), F.col("violation").alias("_actual_violation")]
    evaluated = _complete(stops.where(F.col("stop_date") >= day)).groupBy(*PROFILE_KEYS, *actual).agg(F.count(F.lit(1)).alias("_n"))
    prof = profiles.select(
        *PROFILE_KEYS,
        F.col("predicted_outcome").alias("_p_outcome"),
        F.col("predicted_violation").alias("_p_violation"),
    )
    scored = evaluated.join(prof, PROFILE_KEYS, "left").select(
        "_actual_outcome",
        "_actual_violation",
        "_n",
        F.coalesce(F.col("_p_outcome"), F.lit(FALLBACK_OUTCOME)).alias("_outcome"),
        F.coalesce(F.col("_p_violation"), F.lit(FALLBACK_VIOLATION)).alias("_violation"),
    )

    def stops_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")

    totals = scored.agg(
        stops_where(F.lit(True)).alias("evaluated_stops"),
        stops_where(F.col("_outcome") == F.col("_actual_outcome")).alias("outcome_hits"),
        stops_where(F.col("_violation") == F.col("_actual_violation")).alias("violation_hits"),
    )
    n = F.col("evaluated_stops")
    return totals.select(
        "evaluated_stops",
        "outcome_hits",
        "violation_hits",
        F.when(n > 0, F.col("outcome_hits") / n).alias("outcome_accuracy"),
        F.when(n > 0, F.col("violation_hits") / n).alias("violation_accuracy"),
    )
