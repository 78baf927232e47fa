"""Further breakdowns of the ledger beyond the twenty dashboard reports.

They follow the same conventions as `stoplens.plans.reports`: exact group keys,
arrests as outcomes equal to `arrest` ignoring case, exact half-up percentages
and ties broken by the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplens.functions import (
    age_group,
    is_arrest,
    mentions_arrest,
    percentage,
    stop_hour,
    time_of_day,
)
from stoplens.operators.measures import (
    count_where,
    group_counts,
    most_frequent,
    present,
    rank_desc,
    running_total,
    share_within,
    sort_keys,
    value_counts,
)
from stoplens.schema import LEDGER_COLUMNS


def _rates(df: DataFrame, keys: list, hit_name: str, hit, rate_name: str) -> DataFrame:
    counts = group_counts(df, keys, **{hit_name: hit})
    return counts.withColumn(rate_name, percentage(hit_name, "total_stops"))


def _arrest_rates(df: DataFrame, keys: list) -> DataFrame:
    return _rates(df, keys, "total_arrests", is_arrest(), "arrest_rate_percentage")


def _search_rates(df: DataFrame, keys: list) -> DataFrame:
    return _rates(df, keys, "total_searches", F.col("search_conducted"), "search_rate_percentage")


def _drug_rates(df: DataFrame, keys: list) -> DataFrame:
    return _rates(df, keys, "drug_stops", F.col("drugs_related_stop"), "drug_stop_rate_percentage")


def _with_age_group(stops: DataFrame) -> DataFrame:
    return present(stops, ["driver_age"]).withColumn("age_group", age_group("driver_age"))


def stops_by_weekday(stops: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate per day of the week (ISO numbering, Monday is 1)."""
    rows = present(stops, ["stop_date"]).select(
        (F.weekday("stop_date") + F.lit(1)).alias("day_of_week"),
        F.date_format("stop_date", "EEEE").alias("day_name"),
        "stop_outcome",
    )
    return _arrest_rates(rows, ["day_of_week", "day_name"]).orderBy("day_of_week")


def search_hit_rate_by_race(stops: DataFrame) -> DataFrame:
    """Per driver race, searches and the share of them that found drugs (the search hit rate)."""
    rows = present(stops, ["driver_race"]).where(F.col("search_conducted"))
    counts = group_counts(rows, ["driver_race"], "total_searches", drug_finds=F.col("drugs_related_stop"))
    out = counts.withColumn("hit_rate_percentage", percentage("drug_finds", "total_searches"))
    return out.orderBy(*sort_keys([F.col("hit_rate_percentage").desc()], ["driver_race"]))


def violation_trend_by_year(stops: DataFrame) -> DataFrame:
    """Stops per violation and calendar year, with the previous calendar year's stops and the change.

    previous_year_stops is NULL when the violation has no stops in the year
    before; the window runs over the per-(violation, year) counts only.
    """
    rows = present(stops, ["violation", "stop_date"]).withColumn("stop_year", F.year("stop_date"))
    counts = group_counts(rows, ["violation", "stop_year"])
    by_year = Window.partitionBy("violation").orderBy("stop_year")
    prior_year = F.lag("stop_year").over(by_year)
    prior_stops = F.lag("total_stops").over(by_year)
    previous = F.when(prior_year == F.col("stop_year") - 1, prior_stops)
    out = counts.select("violation", "stop_year", "total_stops", previous.alias("previous_year_stops"))
    out = out.withColumn("change", F.col("total_stops") - F.col("previous_year_stops"))
    return out.orderBy("violation", "stop_year")


def spelling_variants(stops: DataFrame, col: str) -> DataFrame:
    """Values of `col` that differ only by case or outer spaces, with the stops under each.

    Values are grouped by their lower-cased, space-trimmed form; only forms
    with at least two spellings are listed. Works on the per-spelling counts,
    so the window sees one row per distinct spelling.
    """
    spellings = present(stops, [col]).groupBy(col).agg(F.count(F.lit(1)).alias("stops"))
    spellings = spellings.withColumn("canonical_name", F.lower(F.trim(col)))
    counted = spellings.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("canonical_name")))
    out = counted.where(F.col("spellings") >= 2).select(
        "canonical_name", col, "stops", F.col("spellings").cast("long").alias("spellings")
    )
    return out.orderBy("canonical_name", F.col("stops").desc(), col)


def country_name_variants(stops: DataFrame) -> DataFrame:
    """Country spellings that differ only by case or outer spaces, with the stops under each."""
    return spelling_variants(stops, "country_name")


def violation_name_variants(stops: DataFrame) -> DataFrame:
    """Violation spellings that differ only by case or outer spaces, with the stops under each."""
    return spelling_variants(stops, "violation")


def plate_spelling_variants(stops: DataFrame) -> DataFrame:
    """Plates that differ only by case or by spaces anywhere, with the stops under each spelling."""
    spellings = group_counts(present(stops, ["vehicle_number"]), ["vehicle_number"])
    spellings = spellings.withColumn("common_plate", F.lower(F.replace("vehicle_number", F.lit(" "), F.lit(""))))
    counted = spellings.withColumn("_spellings", F.count(F.lit(1)).over(Window.partitionBy("common_plate")))
    out = counted.where(F.col("_spellings") >= 2).select("vehicle_number", "common_plate", "total_stops")
    return out.orderBy("common_plate", F.col("total_stops").desc(), "vehicle_number")


def adjusted_search_rate_by_race(stops: DataFrame) -> DataFrame:
    """Search rate per driver race, plain and as if all races had the same mix of countries and violations.

    The adjusted rate is the mean of the race's rates in each (country, violation)
    where it was stopped, weighted by all races' stops there. `covered_percentage`
    says how much of the ledger those pairs hold: the lower, the less comparable
    the rate. Stops without a race, country or violation are left out.
    """
    stratum = ["country_name", "violation"]
    rows = present(stops, ["driver_race", *stratum])
    cells = group_counts(rows, [*stratum, "driver_race"], searches=F.col("search_conducted"))
    cells = cells.withColumn("weight", F.sum("total_stops").over(Window.partitionBy(*stratum)))
    everyone = rows.agg(F.count(F.lit(1))).scalar()
    races = cells.groupBy("driver_race").agg(
        F.sum("total_stops").alias("total_stops"),
        F.sum("searches").alias("total_searches"),
        F.sum(F.col("weight") * F.col("searches") / F.col("total_stops")).alias("_expected"),
        F.sum("weight").alias("_covered"),
    )
    return races.select(
        "driver_race",
        "total_stops",
        "total_searches",
        (100 * F.col("total_searches") / F.col("total_stops")).alias("search_rate_percentage"),
        (100 * F.col("_expected") / F.col("_covered")).alias("adjusted_search_rate_percentage"),
        (100 * F.col("_covered") / everyone).alias("covered_percentage"),
    ).orderBy("driver_race")


def search_type_counts(stops: DataFrame) -> DataFrame:
    """Searched stops per search type; a comma-joined type is one value."""
    rows = stops.where(F.col("search_conducted") & F.col("search_type").isNotNull())
    out = rows.groupBy("search_type").agg(F.count(F.lit(1)).alias("stops"))
    return out.orderBy(*sort_keys([F.col("stops").desc()], ["search_type"]))


def outcome_counts(stops: DataFrame) -> DataFrame:
    """Stops per non-null outcome, largest first."""
    return value_counts(stops, "stop_outcome", "stop_outcome", "stops")


def duration_counts(stops: DataFrame) -> DataFrame:
    """Stops per non-null duration label, largest first."""
    return value_counts(stops, "stop_duration", "stop_duration", "stops")


def age_group_counts(stops: DataFrame) -> DataFrame:
    """Stops per age band."""
    return group_counts(_with_age_group(stops), ["age_group"]).orderBy("age_group")


def arrest_rate_by_hour(stops: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate per hour of the day."""
    rows = present(stops, ["stop_time"]).withColumn("stop_hour", stop_hour("stop_time"))
    return _arrest_rates(rows, ["stop_hour"]).orderBy(F.col("stop_hour").asc_nulls_first())


def arrest_rate_by_gender(stops: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate per driver gender."""
    out = _arrest_rates(present(stops, ["driver_gender"]), ["driver_gender"])
    return out.orderBy(*sort_keys([F.col("arrest_rate_percentage").desc()], ["driver_gender"]))


def arrest_rate_by_race(stops: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate per driver race."""
    out = _arrest_rates(present(stops, ["driver_race"]), ["driver_race"])
    return out.orderBy(*sort_keys([F.col("arrest_rate_percentage").desc()], ["driver_race"]))


def search_rate_by_age_group(stops: DataFrame) -> DataFrame:
    """Stops, searches and search rate per age band."""
    out = _search_rates(_with_age_group(stops), ["age_group"])
    return out.orderBy(*sort_keys([F.col("search_rate_percentage").desc()], ["age_group"]))


def drug_rate_by_age_group(stops: DataFrame) -> DataFrame:
    """Share of drug-related stops per age band."""
    out = _drug_rates(_with_age_group(stops), ["age_group"])
    return out.orderBy(*sort_keys([F.col("drug_stop_rate_percentage").desc()], ["age_group"]))


def drug_rate_by_violation(stops: DataFrame) -> DataFrame:
    """Share of drug-related stops per violation."""
    out = _drug_rates(present(stops, ["violation"]), ["violation"])
    return out.orderBy(*sort_keys([F.col("drug_stop_rate_percentage").desc()], ["violation"]))


def search_rate_by_country_year(stops: DataFrame) -> DataFrame:
    """Search rate per country and calendar year."""
    rows = present(stops, ["country_name", "stop_date"]).withColumn("stop_year", F.year("stop_date"))
    return _search_rates(rows, ["country_name", "stop_year"]).orderBy("country_name", "stop_year")


def monthly_stops_by_country(stops: DataFrame) -> DataFrame:
    """Stops per country and month, with the country's running total over the months."""
    rows = present(stops, ["country_name", "stop_date"]).select(
        "country_name", F.year("stop_date").alias("stop_year"), F.month("stop_date").alias("stop_month")
    )
    out = group_counts(rows, ["country_name", "stop_year", "stop_month"])
    out = out.withColumn(
        "cumulative_stops", running_total("total_stops", ["country_name"], ["stop_year", "stop_month"])
    )
    return out.orderBy("country_name", "stop_year", "stop_month")


def outcome_share_by_country(stops: DataFrame) -> DataFrame:
    """Mix of outcomes within each country; `Arrest` and `ARREST` are separate outcomes."""
    counts = group_counts(present(stops, ["country_name", "stop_outcome"]), ["country_name", "stop_outcome"])
    out = counts.withColumn("percentage_of_country", share_within("total_stops", ["country_name"]))
    return out.orderBy("country_name", F.col("total_stops").desc(), "stop_outcome")


def violation_share_by_gender(stops: DataFrame) -> DataFrame:
    """Violation mix within each driver gender."""
    counts = group_counts(present(stops, ["driver_gender", "violation"]), ["driver_gender", "violation"])
    out = counts.withColumn("percentage_within_gender", share_within("total_stops", ["driver_gender"]))
    return out.orderBy("driver_gender", F.col("total_stops").desc(), "violation")


def time_of_day_by_violation(stops: DataFrame) -> DataFrame:
    """When in the day each violation is recorded, as shares of the violation's stops."""
    rows = present(stops, ["violation", "stop_time"]).withColumn(
        "time_of_day", time_of_day(stop_hour("stop_time"))
    )
    counts = group_counts(rows, ["violation", "time_of_day"])
    out = counts.withColumn("percentage_within_violation", share_within("total_stops", ["violation"]))
    return out.orderBy("violation", F.col("total_stops").desc(), "time_of_day")


def arrest_rank_by_country(stops: DataFrame) -> DataFrame:
    """Countries ranked by unrounded arrest rate; equal rates share a rank."""
    out = _arrest_rates(present(stops, ["country_name"]), ["country_name"])
    out = out.withColumn("arrest_rate_rank", rank_desc(F.col("total_arrests") / F.col("total_stops")))
    return out.orderBy("arrest_rate_rank", "country_name")


def duration_by_search_type(stops: DataFrame) -> DataFrame:
    """Mix of duration labels within each search type, among searched stops with both present."""
    rows = stops.where(F.col("search_conducted") & F.col("search_type").isNotNull() & F.col("stop_duration").isNotNull())
    counts = group_counts(rows, ["search_type", "stop_duration"])
    out = counts.withColumn("percentage_within_type", share_within("total_stops", ["search_type"]))
    return out.orderBy("search_type", F.col("total_stops").desc(), "stop_duration")


def search_outcomes_by_type(stops: DataFrame) -> DataFrame:
    """Arrests and drug finds per search type among searched stops."""
    rows = stops.where(F.col("search_conducted") & F.col("search_type").isNotNull())
    counts = group_counts(rows, ["search_type"], total_arrests=is_arrest(), drug_stops=F.col("drugs_related_stop"))
    out = counts.select(
        "search_type",
        "total_stops",
        "total_arrests",
        percentage("total_arrests", "total_stops").alias("arrest_rate_percentage"),
        "drug_stops",
        percentage("drug_stops", "total_stops").alias("drug_stop_rate_percentage"),
    )
    return out.orderBy(*sort_keys([F.col("total_stops").desc()], ["search_type"]))


def arrest_outcome_variants(stops: DataFrame) -> DataFrame:
    """Every outcome text mentioning arrest, its stops, and whether the reports count it.

    The stops sum to the headline arrest count; the rows with `report_arrest`
    sum to the reports' arrests.
    """
    rows = stops.where(mentions_arrest("stop_outcome"))
    out = rows.groupBy("stop_outcome").agg(F.count(F.lit(1)).alias("stops"))
    out = out.withColumn("report_arrest", is_arrest("stop_outcome"))
    return out.orderBy(F.col("stops").desc(), "stop_outcome")


def repeat_vehicles(stops: DataFrame, min_stops: int = 2) -> DataFrame:
    """Plates stopped at least `min_stops` times, with their first and last stop dates."""
    out = present(stops, ["vehicle_number"]).groupBy("vehicle_number").agg(
        F.count(F.lit(1)).alias("total_stops"),
        F.min("stop_date").alias("first_stop_date"),
        F.max("stop_date").alias("last_stop_date"),
    )
    return out.where(F.col("total_stops") >= min_stops)


def repeat_vehicle_outcomes(stops: DataFrame) -> DataFrame:
    """How outcomes of later stops of repeatedly stopped plates differ from their first stops.

    For plates with at least two stops, the first stop is the one recorded
    first (smallest id). Per outcome (NULL is one outcome): first_stops, the
    repeat plates whose first stop had it; later_stops, their other stops with
    it; and each as a share of all first or all later stops. Stops are counted per
    plate and outcome first, so a plate holding a large share of the stops is
    reduced per task before any shuffle.
    """
    counts = present(stops, ["vehicle_number"]).groupBy("vehicle_number", "stop_outcome").agg(
        F.count(F.lit(1)).alias("_stops"), F.min(F.struct("id")).alias("_earliest")
    )
    plate = Window.partitionBy("vehicle_number")
    place = F.row_number().over(plate.orderBy("_earliest", F.col("stop_outcome").asc_nulls_first()))
    repeated = counts.select(
        "stop_outcome", "_stops", (place == 1).cast("long").alias("_first"), F.sum("_stops").over(plate).alias("_all")
    ).where(F.col("_all") >= 2)
    out = repeated.groupBy("stop_outcome").agg(
        F.sum("_first").alias("first_stops"), F.sum(F.col("_stops") - F.col("_first")).alias("later_stops")
    )
    out = out.select(
        "*",
        share_within("first_stops", []).alias("first_stop_share"),
        share_within("later_stops", []).alias("later_stop_share"),
    )
    return out.orderBy(F.col("later_stops").desc(), F.col("stop_outcome").asc_nulls_first())


def vehicle_history(stops: DataFrame) -> DataFrame:
    """Per plate: stops, arrests, searches and drug-related stops."""
    return group_counts(
        present(stops, ["vehicle_number"]),
        ["vehicle_number"],
        total_arrests=is_arrest(),
        total_searches=F.col("search_conducted"),
        drug_stops=F.col("drugs_related_stop"),
    )


def median_age_by_violation(stops: DataFrame) -> DataFrame:
    """Exact median driver age per violation (mean of the middle pair for even counts).

    The median aggregate keeps a count per distinct age, so its state is bounded
    by the age domain, not by the number of stops.
    """
    rows = present(stops, ["violation", "driver_age"])
    out = rows.groupBy("violation").agg(
        F.count(F.lit(1)).alias("ages_counted"), F.median("driver_age").cast("double").alias("median_age")
    )
    return out.orderBy("violation")


def most_common_violation_by_country(stops: DataFrame) -> DataFrame:
    """The most frequent violation per country, ties to the smallest, with its stops."""
    out = most_frequent(
        present(stops, ["country_name"]),
        ["country_name"],
        "violation",
        "top_violation",
        "top_violation_stops",
        total_name="total_stops",
    )
    return out.orderBy("country_name")


def most_common_outcome_by_violation(stops: DataFrame) -> DataFrame:
    """The most frequent outcome per violation, ties to the smallest, with its stops."""
    out = most_frequent(
        present(stops, ["violation"]),
        ["violation"],
        "stop_outcome",
        "top_outcome",
        "top_outcome_stops",
        total_name="total_stops",
    )
    return out.orderBy("violation")


def median_driver_age(stops: DataFrame) -> DataFrame:
    """Exact median driver age over the ledger and the number of ages counted."""
    return stops.agg(
        F.median("driver_age").cast("double").alias("median_age"),
        F.count("driver_age").alias("ages_counted"),
    )


def approx_median_driver_age(stops: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median driver age, an age from the data within 1/accuracy of n in rank.

    A mergeable quantile sketch of fixed size per task; suited to ledgers too
    large for an exact median.
    """
    return stops.agg(
        F.percentile_approx("driver_age", 0.5, accuracy).cast("int").alias("approx_median_age"),
        F.count("driver_age").alias("ages_counted"),
    )


def duration_choices(stops: DataFrame) -> DataFrame:
    """Distinct non-null duration labels in order of first appearance (smallest id)."""
    out = present(stops, ["stop_duration"]).groupBy("stop_duration").agg(F.min("id").alias("first_id"))
    return out.orderBy("first_id")


def ledger_preview(stops: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` ledger rows in load order, all columns.

    The cut-off id is found from the `id` column alone (a top-k over one
    column); the rows are then fetched with an `id <=` filter that reaches the
    Parquet scan, where row groups whose ids are all larger are skipped. Only
    the one cut-off value passes through the Spark driver.
    """
    cutoff = stops.select("id").orderBy("id").limit(n).agg(F.max("id")).first()[0]
    if cutoff is None:
        return stops.limit(0)
    return stops.where(F.col("id") <= cutoff).orderBy("id").limit(n)


def ledger_null_profile(stops: DataFrame) -> DataFrame:
    """NULLs per ledger column (`column_name`, `null_rows`, `total_rows`), in one pass."""
    cols = [c for c in LEDGER_COLUMNS if c in stops.columns]
    wide = stops.agg(
        F.count(F.lit(1)).alias("_total"),
        *[count_where(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = wide.unpivot("_total", cols, "column_name", "null_rows")
    return long.select("column_name", F.col("null_rows").cast("long"), F.col("_total").alias("total_rows"))
