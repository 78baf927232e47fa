"""Runnable jobs: each reads the stop tables from a folder and returns its result DataFrame.

Every job takes `(spark, tables_dir)`, where `tables_dir` holds one
`<table>.parquet` per table (`stop_ledger`, `stop_log`, `stop_feed`,
`outcome_requests`). Jobs that must write something first (a replaced ledger
table, published reports, streaming state) write under the session's shared
checkpoint folder: in a new sub-folder per run, or for streaming state in one that
later runs go on with.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplens import runtime
from stoplens.plans import breakdowns, consolidation, dashboard, ingest, metrics, outcome_model, prediction, release, reports, vehicles
from stoplens.operators import profiling
from stoplens.schema import LEDGER_COLUMNS, LEDGER_TABLE
from stoplens.sources import catalog, jdbc
from stoplens.sources.tables import LEDGER, STOP_FEED, read_ledger, read_requests, read_stop_log, read_table, table_path
from stoplens.streaming import cloned_plates, ledger_feed, live, vehicle_lookup

# Report run by the `named_report` job.
DEFAULT_REPORT = "yearly_stops_by_country"

# SQL run by the `adhoc_ledger_sql` job: outcomes per calendar year.
DEFAULT_LEDGER_SQL = (
    "SELECT year(stop_date) AS stop_year, stop_outcome, COUNT(*) AS stops "
    "FROM police_logs GROUP BY year(stop_date), stop_outcome"
)


# Loading and profiling the raw stop log.


def _database_location(spark: SparkSession) -> str:
    return f"{runtime.shared_dir(spark)}/warehouse"


def ingest_stop_log(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Clean the raw stop log, replace the ledger table with it, and return the table.

    Unreadable values are also written to the new folder `quarantine`.
    """
    result = ingest.ingest_stop_log(
        spark,
        read_stop_log(spark, tables_dir),
        database_location=_database_location(spark),
        quarantine_path=quarantine or runtime.fresh_dir(spark, "quarantine"),
    )
    return spark.table(result.ledger_table)


def ingest_stop_csv(spark: SparkSession, csv_path: str, quarantine: str | None = None, report: str | None = None) -> DataFrame:
    """Load a CSV stop log (a file or folder) as the ledger table; return the table or a report on it.

    Unreadable values are also written to the new folder `quarantine`.
    """
    result = ingest.ingest_stop_csv(
        spark,
        csv_path,
        database_location=_database_location(spark),
        quarantine_path=quarantine or runtime.fresh_dir(spark, "quarantine"),
    )
    ledger = spark.table(result.ledger_table)
    return reports.run_report(ledger, report) if report else ledger


def load_and_report(spark: SparkSession, tables_dir: str, report: str = DEFAULT_REPORT) -> DataFrame:
    """Load the raw stop log as the ledger table, append the live feed's stops, and run a report on it."""
    result = ingest.ingest_stop_log(
        spark, read_stop_log(spark, tables_dir), table="reported_logs", database_location=_database_location(spark)
    )
    ingest.append_events(spark, read_table(spark, tables_dir, STOP_FEED), result.ledger_table)
    return reports.run_report(spark.table(result.ledger_table), report)


def consolidate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of the ledger with unified spellings and each stop once as a table; return the table."""
    stops = consolidation.consolidate_ledger(read_ledger(spark, tables_dir))
    name = catalog.replace_ledger_table(
        spark, stops, table="consolidated_logs", database_location=_database_location(spark), extra_columns=["times_recorded"]
    )
    return spark.table(name)


def anonymous_release(spark: SparkSession, tables_dir: str, k: str = "5", target: str | None = None) -> DataFrame:
    """Write the stops that may leave the house to the new folder `target`: each shares its driver's traits with `k` - 1 others."""
    target = target or runtime.fresh_dir(spark, "release")
    release.anonymous_release(read_ledger(spark, tables_dir), int(k)).write.parquet(target)
    return spark.read.parquet(target)


def raw_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per raw stop-log column, and which columns are entirely empty."""
    return profiling.raw_missing_profile(read_stop_log(spark, tables_dir))


def stop_log_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write raw values that can't be read as dates, times, ages or flags to the new folder `quarantine`; return them."""
    quarantine = quarantine or runtime.fresh_dir(spark, "quarantine")
    profiling.stop_log_rejects(read_stop_log(spark, tables_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


# The ledger itself.


def ledger_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five ledger rows in load order."""
    return breakdowns.ledger_preview(read_ledger(spark, tables_dir))


def ledger_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per ledger column."""
    return breakdowns.ledger_null_profile(read_ledger(spark, tables_dir))


def adhoc_ledger_sql(spark: SparkSession, tables_dir: str, query: str = DEFAULT_LEDGER_SQL) -> DataFrame:
    """Caller SQL over the ledger registered as `police_logs`."""
    return catalog.ledger_sql(spark, read_ledger(spark, tables_dir), query)


def ledger_jdbc_sync(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "POLICE_LOGS") -> DataFrame:
    """Write the ledger to a database table over JDBC and read it back split on `id`.

    Without a `url`, an embedded in-memory Derby database inside this JVM is
    used; it is only visible to this process.
    """
    url = url or "jdbc:derby:memory:stoplens;create=true"
    jdbc.write_ledger_jdbc(read_ledger(spark, tables_dir), url, table)
    return jdbc.read_ledger_jdbc(spark, url, table)


# Dashboard: headline metrics and chart data.


def dashboard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, arrests, warnings, drug-related stops and searches."""
    return metrics.dashboard_metrics(read_ledger(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish chart data and all twenty reports from one ledger snapshot; return the metrics."""
    return dashboard.dashboard_refresh(spark, read_ledger(spark, tables_dir), runtime.fresh_dir(spark, "dashboard"))


def publish_dashboard(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish every dashboard result under the folder `target`; list their names, rows and locations."""
    return dashboard.publish_dashboard(spark, read_ledger(spark, tables_dir), target or runtime.fresh_dir(spark, "published"))


def update_dashboard(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Append the feed to the dashboard's ledger month by month; the metrics after each month's update.

    Every update reads its own stops only, and brings both charts' data and all twenty
    reports up to date under the folder `state`. Months are those of `sent_at` in UTC.
    """
    state = state or runtime.fresh_dir(spark, "dashboard-updates")
    feed = read_table(spark, tables_dir, STOP_FEED)
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.expr("int(unix_seconds(sent_at) div 86400)")), "month")
    total = dashboard.update_dashboard(spark, read_ledger(spark, tables_dir), state, 0).first().total_stops
    updates = []
    for number, (first_day,) in enumerate(sorted(feed.select(month).distinct().collect()), start=1):
        new_stops = feed.where(month == F.lit(first_day)).dropDuplicates(["event_id"])
        now = dashboard.update_dashboard(spark, new_stops, state, number).first()
        updates.append((first_day, now.total_stops - total, *now))
        total = now.total_stops
    counts = ["new_stops", "total_stops", "total_arrests", "total_warnings", "drug_related_stops", "total_searches"]
    return spark.createDataFrame(updates, ", ".join(["update_month date", *(f"{c} long" for c in counts)]))


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per violation."""
    return metrics.violation_counts(read_ledger(spark, tables_dir))


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per driver gender."""
    return metrics.gender_counts(read_ledger(spark, tables_dir))


def metrics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts per country."""
    return metrics.metrics_by_country(read_ledger(spark, tables_dir))


def metrics_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts per calendar year."""
    return metrics.metrics_by_year(read_ledger(spark, tables_dir))


# The twenty reports.


def named_report(spark: SparkSession, tables_dir: str, name: str = DEFAULT_REPORT) -> DataFrame:
    """One of the twenty reports, chosen by name."""
    return reports.run_report(read_ledger(spark, tables_dir), name)


def top_drug_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with the most drug-related stops (a NULL plate is one vehicle)."""
    return reports.top_drug_vehicles(read_ledger(spark, tables_dir))


def top_searched_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles searched most often (a NULL plate is one vehicle)."""
    return reports.top_searched_vehicles(read_ledger(spark, tables_dir))


def arrest_rate_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, arrests and arrest rate per age band; drivers under 16 fall in `66+`."""
    return reports.arrest_rate_by_age_group(read_ledger(spark, tables_dir))


def gender_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gender's share of a country's stops; a NULL country is one country."""
    return reports.gender_share_by_country(read_ledger(spark, tables_dir))


def top_search_rate_race_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race and gender pair with the highest search rate."""
    return reports.top_search_rate_race_gender(read_ledger(spark, tables_dir))


def stops_by_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per part of the day, read from the clock time alone."""
    return reports.stops_by_time_of_day(read_ledger(spark, tables_dir))


def avg_duration_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes per violation from the duration labels' leading numbers."""
    return reports.avg_duration_by_violation(read_ledger(spark, tables_dir))


def night_vs_day_arrest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest rate of night stops (21:00-04:59) against day stops."""
    return reports.night_vs_day_arrest_rate(read_ledger(spark, tables_dir))


def violation_search_arrest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search and arrest rates for every violation."""
    return reports.violation_search_arrest_rates(read_ledger(spark, tables_dir))


def young_driver_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most common violations of drivers younger than 25, with their share of those stops."""
    return reports.young_driver_violations(read_ledger(spark, tables_dir))


def low_enforcement_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations whose rounded search and arrest rates are both below `below` percent."""
    return reports.low_enforcement_violations(read_ledger(spark, tables_dir))


def drug_stop_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with the highest share of drug-related stops."""
    return reports.drug_stop_rate_by_country(read_ledger(spark, tables_dir))


def arrest_rate_by_country_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest rate of every country and violation pair."""
    return reports.arrest_rate_by_country_violation(read_ledger(spark, tables_dir))


def top_search_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country with the most searched stops; a NULL country can win."""
    return reports.top_search_country(read_ledger(spark, tables_dir))


def yearly_stops_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops and arrests per country and year, with running totals over the years present."""
    return reports.yearly_stops_by_country(read_ledger(spark, tables_dir))


def violations_by_age_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation mix within each age band and race."""
    return reports.violations_by_age_race(read_ledger(spark, tables_dir))


def stops_by_year_month_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per calendar year, month and hour of day, for stops with both a date and a time."""
    return reports.stops_by_year_month_hour(read_ledger(spark, tables_dir))


def violation_rate_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations ranked by unrounded search rate and by arrest rate (ties share a rank)."""
    return reports.violation_rate_ranks(read_ledger(spark, tables_dir))


def demographics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per age band, gender and race within each country, with their share of the country."""
    return reports.demographics_by_country(read_ledger(spark, tables_dir))


def top_arrest_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations with more than `more_than` stops and the highest arrest rate."""
    return reports.top_arrest_violations(read_ledger(spark, tables_dir))


def top_arrest_violations_unlimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation with more than `more_than` stops and its arrest rate, with no cut."""
    return reports.top_arrest_violations_unlimited(read_ledger(spark, tables_dir))


# Further breakdowns.


def search_rate_by_race_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, searches and search rate for every race and gender pair."""
    return reports.search_rate_by_race_gender(read_ledger(spark, tables_dir))


def avg_duration_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes per stop outcome, read like `avg_duration_by_violation`."""
    return reports.avg_duration_by_outcome(read_ledger(spark, tables_dir))


def stops_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, arrests and arrest rate per day of the week (ISO numbering, Monday is 1)."""
    return breakdowns.stops_by_weekday(read_ledger(spark, tables_dir))


def duration_by_search_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of duration labels within each search type, among searched stops with both present."""
    return breakdowns.duration_by_search_type(read_ledger(spark, tables_dir))


def search_hit_rate_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver race, searches and the share of them that found drugs (the search hit rate)."""
    return breakdowns.search_hit_rate_by_race(read_ledger(spark, tables_dir))


def violation_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per violation and calendar year, with the previous calendar year's stops and the change."""
    return breakdowns.violation_trend_by_year(read_ledger(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings that differ only by case or outer spaces, with the stops under each."""
    return breakdowns.country_name_variants(read_ledger(spark, tables_dir))


def violation_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation spellings that differ only by case or outer spaces, with the stops under each."""
    return breakdowns.violation_name_variants(read_ledger(spark, tables_dir))


def plate_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates that differ only by case or spaces, with their stops, to find vehicles under several spellings."""
    return breakdowns.plate_spelling_variants(read_ledger(spark, tables_dir))


def adjusted_search_rate_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search rate per race, also as if all were stopped for the same violations in the same countries."""
    return breakdowns.adjusted_search_rate_by_race(read_ledger(spark, tables_dir))


def search_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searched stops per search type; a comma-joined type is one value."""
    return breakdowns.search_type_counts(read_ledger(spark, tables_dir))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per non-null outcome, largest first."""
    return breakdowns.outcome_counts(read_ledger(spark, tables_dir))


def duration_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per non-null duration label, largest first."""
    return breakdowns.duration_counts(read_ledger(spark, tables_dir))


def age_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per age band."""
    return breakdowns.age_group_counts(read_ledger(spark, tables_dir))


def arrest_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, arrests and arrest rate per hour of the day."""
    return breakdowns.arrest_rate_by_hour(read_ledger(spark, tables_dir))


def arrest_rate_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, arrests and arrest rate per driver gender."""
    return breakdowns.arrest_rate_by_gender(read_ledger(spark, tables_dir))


def arrest_rate_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, arrests and arrest rate per driver race."""
    return breakdowns.arrest_rate_by_race(read_ledger(spark, tables_dir))


def search_rate_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, searches and search rate per age band."""
    return breakdowns.search_rate_by_age_group(read_ledger(spark, tables_dir))


def drug_rate_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of drug-related stops per age band."""
    return breakdowns.drug_rate_by_age_group(read_ledger(spark, tables_dir))


def drug_rate_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of drug-related stops per violation."""
    return breakdowns.drug_rate_by_violation(read_ledger(spark, tables_dir))


def search_rate_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search rate per country and calendar year."""
    return breakdowns.search_rate_by_country_year(read_ledger(spark, tables_dir))


def monthly_stops_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per country and month, with the country's running total over the months."""
    return breakdowns.monthly_stops_by_country(read_ledger(spark, tables_dir))


def outcome_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of outcomes within each country; `Arrest` and `ARREST` are separate outcomes."""
    return breakdowns.outcome_share_by_country(read_ledger(spark, tables_dir))


def violation_share_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation mix within each driver gender."""
    return breakdowns.violation_share_by_gender(read_ledger(spark, tables_dir))


def time_of_day_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When in the day each violation is recorded, as shares of the violation's stops."""
    return breakdowns.time_of_day_by_violation(read_ledger(spark, tables_dir))


def arrest_rank_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by unrounded arrest rate; equal rates share a rank."""
    return breakdowns.arrest_rank_by_country(read_ledger(spark, tables_dir))


def search_outcomes_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrests and drug finds per search type among searched stops."""
    return breakdowns.search_outcomes_by_type(read_ledger(spark, tables_dir))


def arrest_outcome_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outcome text mentioning arrest, its stops, and whether the reports count it."""
    return breakdowns.arrest_outcome_variants(read_ledger(spark, tables_dir))


def repeat_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates stopped at least `min_stops` times, with their first and last stop dates."""
    return breakdowns.repeat_vehicles(read_ledger(spark, tables_dir))


def vehicle_stop_lookup(spark: SparkSession, tables_dir: str, plates: str | None = None) -> DataFrame:
    """Every ledger stop of the vehicles in `plates`, a comma-separated list; by default of all requests' vehicles.

    The ledger is stored by plate at the first lookup and again when it has been
    replaced, so that other lookups read the stops of few vehicles only.
    """
    source = table_path(tables_dir, LEDGER)
    state = f"{runtime.lasting_dir(spark)}/by-plate/{hashlib.sha1(source.encode()).hexdigest()[:16]}"
    path = f"{state}/{live.feed_generation(spark, source, f'{state}/files')}"
    vehicles.keep_stops_by_plate(read_ledger(spark, tables_dir), path)
    if plates is None:
        wanted = read_requests(spark, tables_dir).select("vehicle_number")
    else:
        wanted = spark.createDataFrame([(plate,) for plate in plates.split(",")], "vehicle_number string")
    return vehicles.stops_of_vehicles(spark, path, wanted)


def repeat_vehicle_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How outcomes of later stops of repeatedly stopped plates differ from their first stops."""
    return breakdowns.repeat_vehicle_outcomes(read_ledger(spark, tables_dir))


def vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate: stops, arrests, searches and drug-related stops."""
    return breakdowns.vehicle_history(read_ledger(spark, tables_dir))


def median_driver_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median driver age over the ledger and the number of ages counted."""
    return breakdowns.median_driver_age(read_ledger(spark, tables_dir))


def approx_median_driver_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median driver age, an age from the data within 1/accuracy of n in rank."""
    return breakdowns.approx_median_driver_age(read_ledger(spark, tables_dir))


def median_age_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median driver age per violation (mean of the middle pair for even counts)."""
    return breakdowns.median_age_by_violation(read_ledger(spark, tables_dir))


def most_common_violation_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent violation per country, ties to the smallest, with its stops."""
    return breakdowns.most_common_violation_by_country(read_ledger(spark, tables_dir))


def most_common_outcome_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent outcome per violation, ties to the smallest, with its stops."""
    return breakdowns.most_common_outcome_by_violation(read_ledger(spark, tables_dir))


def duration_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null duration labels in order of first appearance (smallest id)."""
    return breakdowns.duration_choices(read_ledger(spark, tables_dir))


# Prediction.


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`request_id` and `is_valid` for every request; invalid requests are flagged, not dropped."""
    return prediction.validate_requests(read_requests(spark, tables_dir), read_ledger(spark, tables_dir))


def outcome_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile present in the history: its stops and most frequent outcome and violation."""
    return prediction.fit_profiles(read_ledger(spark, tables_dir))


def predict_stop_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, score and describe every request against the ledger, fitted once."""
    return prediction.predict_stop_outcomes(read_requests(spark, tables_dir), read_ledger(spark, tables_dir))


def outcome_probabilities(spark: SparkSession, tables_dir: str, cutoff: str = "2024-01-01", model: str | None = None) -> DataFrame:
    """Probability of each outcome for every stop from `cutoff` on, learned from the stops before it.

    What was learned is kept in the new folder `model`, with which
    `stoplens.plans.outcome_model.outcome_probabilities` scores further stops.
    """
    stops, model = read_ledger(spark, tables_dir), model or runtime.fresh_dir(spark, "outcome-model")
    day = F.lit(cutoff).cast("date")
    outcome_model.learn_outcomes(stops.where(F.col("stop_date") < day), model)
    later = stops.where(F.col("stop_date") >= day).select("id", *outcome_model.TRAITS)
    return outcome_model.outcome_probabilities(spark, model, later).select("id", F.col("outcome").alias("stop_outcome"), "probability")


def prediction_backtest(spark: SparkSession, tables_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Accuracy of the predictor fitted on stops dated before `cutoff` on the stops from `cutoff` on."""
    return prediction.prediction_backtest(read_ledger(spark, tables_dir), cutoff)


# Live feed.


def _feed_state(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str, int]:
    """The feed's path, the lasting state folder of job `name` on it, and the feed's generation."""
    feed_path = table_path(tables_dir, STOP_FEED)
    state = f"{runtime.lasting_dir(spark)}/feeds/{name}-{hashlib.sha1(feed_path.encode()).hexdigest()[:16]}"
    return feed_path, state, live.feed_generation(spark, feed_path, f"{state}/files")


def _run_live(spark: SparkSession, tables_dir: str, view, name: str) -> DataFrame:
    """Bring a live view up to date with the feed and return its current result.

    Running the job again, also in a later application with the same
    `spark.checkpoint.dir`, resumes from its checkpoint, so events are neither lost
    nor counted twice. A replaced feed starts from nothing.
    """
    feed_path, state, generation = _feed_state(spark, tables_dir, name)
    live.start_live_view(live.read_feed(spark, feed_path), view, f"{state}/{generation}").awaitTermination()
    return live.read_live_view(spark, f"{state}/{generation}")


def live_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts over the whole feed, kept by a streaming query."""
    return _run_live(spark, tables_dir, live.live_metrics, "live-metrics")


def live_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per violation over the whole feed, kept by a streaming query."""
    return _run_live(spark, tables_dir, live.live_violation_counts, "live-violations")


def live_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops per driver gender over the whole feed, kept by a streaming query."""
    return _run_live(spark, tables_dir, live.live_gender_counts, "live-genders")


def live_metrics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts per country over the whole feed, kept by a streaming query."""
    return _run_live(spark, tables_dir, live.live_metrics_by_country, "live-countries")


def feed_to_ledger(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """Append every distinct feed event to the ledger table; return the appended rows, or `report` on the whole table.

    The table starts with the stops of `stop_ledger`. Running the job again resumes
    from its checkpoint, so no event is appended twice. A replaced ledger starts a new
    table.
    """
    feed_path, state, generation = _feed_state(spark, tables_dir, "ledger-feed")
    ledger_generation = live.feed_generation(spark, table_path(tables_dir, LEDGER), f"{state}/ledger-files")
    name = f"{LEDGER_TABLE}_{state.rpartition('-')[2]}_{ledger_generation}"
    state = f"{state}/ledger-{ledger_generation}"
    stops = read_ledger(spark, tables_dir).withColumn("event_id", F.lit(None).cast("long"))
    table = catalog.open_ledger_table(
        spark, f"{state}/table", stops, name, database_location=_database_location(spark), extra_columns=["event_id"]
    )
    ledger_feed.start_feed_to_ledger(spark, live.read_feed(spark, feed_path), table, state, generation).awaitTermination()
    spark.catalog.refreshTable(table)
    ledger = spark.table(table)
    return reports.run_report(ledger, report) if report else ledger.where("event_id IS NOT NULL").select("event_id", *LEDGER_COLUMNS)


def cloned_plate_alerts(spark: SparkSession, tables_dir: str, hours: str = "6") -> DataFrame:
    """Pairs of feed events that show one plate in two countries within `hours`, found by a streaming query.

    Running it again with the same `hours` resumes from its checkpoint. A replaced feed
    starts from nothing.
    """
    feed_path, state, generation = _feed_state(spark, tables_dir, f"cloned-plates-{float(hours):g}")
    cloned_plates.start_cloned_plate_alerts(live.read_feed(spark, feed_path), f"{state}/{generation}", float(hours)).awaitTermination()
    return cloned_plates.read_alerts(spark, f"{state}/{generation}")


def live_vehicle_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct feed event with its vehicle's record in the ledger, looked up by a streaming query.

    Running it again resumes from its checkpoint. A replaced feed or ledger starts from nothing.
    """
    feed_path, state, generation = _feed_state(spark, tables_dir, "vehicle-lookup")
    ledger_generation = live.feed_generation(spark, table_path(tables_dir, LEDGER), f"{state}/ledger-files")
    state = f"{state}/{generation}-{ledger_generation}"
    vehicle_lookup.start_vehicle_lookup(
        spark, live.read_feed(spark, feed_path), read_ledger(spark, tables_dir), state, f"{state}/records"
    ).awaitTermination()
    return vehicle_lookup.read_lookups(spark, state)
