"""The twenty dashboard reports and the chart data, each declared once as a grouped report.

A grouped report is: group keys, the per-group measures it needs, an optional
row filter, and a finishing step that turns per-group measures into the report
(keeping present keys, rates, shares, running totals, ranks, sort and cut).
Run on its own, a report filters the ledger, aggregates only the measures it
needs (so only those columns are read) and finishes. The dashboard instead
computes the measures for every report's keys in a single grouping-sets
aggregation over one scan of the ledger and finishes each report from that
small result; both paths share the same finishing step.

Conventions shared by all of them:

* Group keys compare exactly (case and spaces kept); a NULL key is its own group
  unless the report keeps only rows where the key is present.
* An arrest is an outcome equal to `arrest` ignoring case (`Arrest Passenger` is
  not); a search or drug stop is a flag that is true. NULL is never a hit but
  stays in the row count.
* Percentages are rounded half up to 2 decimals exactly; sorts and thresholds
  use the rounded values.
* Ties in any sort are broken by the group keys, ascending with NULL first, so
  that top-k cuts are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import (
    age_group,
    duration_minutes,
    is_arrest,
    is_true,
    mentions_arrest,
    mentions_warning,
    percentage,
    rounded_mean,
    stop_hour,
    time_of_day,
    time_period,
)
from stoplens.operators.measures import count_where, present, running_total, share_within, sort_keys, top_k, with_overall_rank

# Age below which a driver counts as young in the young-driver report.
YOUNG_AGE = 25


def _dimensions() -> dict[str, Column]:
    """Group keys computed from ledger columns; any other key is a ledger column itself."""
    return {
        "age_group": age_group("driver_age"),
        "stop_year": F.year("stop_date"),
        "stop_month": F.month("stop_date"),
        "has_time": F.col("stop_time").isNotNull(),
        "stop_hour": stop_hour("stop_time"),
    }


def dimension(name: str) -> Column:
    """The expression for group key `name`."""
    return _dimensions().get(name, F.col(name)).alias(name)


def _measures() -> dict[str, Column]:
    """Per-group measures the reports are built from; all are additive counts or sums."""
    return {
        "total_stops": F.count(F.lit(1)),
        "total_arrests": count_where(is_arrest()),
        "total_searches": count_where(F.col("search_conducted")),
        "drug_stops": count_where(F.col("drugs_related_stop")),
        "young_stops": count_where(F.col("driver_age") < YOUNG_AGE),
        "duration_stops": F.count("stop_duration"),
        "duration_minutes": F.sum(duration_minutes("stop_duration")),
        "headline_arrests": count_where(mentions_arrest("stop_outcome")),
        "headline_warnings": count_where(mentions_warning("stop_outcome")),
        "headline_drug_stops": count_where(is_true("drugs_related_stop")),
        "headline_searches": count_where(is_true("search_conducted")),
    }


def measure(name: str) -> Column:
    """The aggregate expression for measure `name`."""
    return _measures()[name].alias(name)


def _one_if(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _measure_inputs() -> dict[str, Column]:
    """Per-row values whose sums equal the measures (1 for a hit, 0 otherwise)."""
    return {
        "total_stops": F.lit(1),
        "total_arrests": _one_if(is_arrest()),
        "total_searches": _one_if(F.col("search_conducted")),
        "drug_stops": _one_if(F.col("drugs_related_stop")),
        "young_stops": _one_if(F.col("driver_age") < YOUNG_AGE),
        "duration_stops": _one_if(F.col("stop_duration").isNotNull()),
        "duration_minutes": duration_minutes("stop_duration"),
        "headline_arrests": _one_if(mentions_arrest("stop_outcome")),
        "headline_warnings": _one_if(mentions_warning("stop_outcome")),
        "headline_drug_stops": _one_if(is_true("drugs_related_stop")),
        "headline_searches": _one_if(is_true("search_conducted")),
    }


def measure_input(name: str) -> Column:
    """The per-row value of measure `name`, to be summed; computed once per row."""
    return _measure_inputs()[name].alias(name)


def summed_measure(name: str) -> Column:
    """The sum of a measure's per-row values, with the same type as `measure(name)`."""
    total = F.sum(name)
    return (total if name == "duration_minutes" else total.cast("long")).alias(name)


@dataclass(frozen=True)
class GroupedReport:
    """A report computed from per-group measures."""

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]
    where: Callable[[], Column] | None = None
    present: tuple[str, ...] = ()

    def groups(self, stops: DataFrame) -> DataFrame:
        """Per-group measures straight from the ledger (row filter and present columns applied first)."""
        rows = present(stops, self.present)
        if self.where is not None:
            rows = rows.where(self.where())
        return rows.groupBy(*[dimension(k) for k in self.keys]).agg(*[measure(m) for m in self.measures])

    def __call__(self, stops: DataFrame) -> DataFrame:
        return self.finish(self.groups(stops))


def _keep(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return present(groups, keys)


def _rate(part: str, name: str) -> Column:
    return percentage(part, "total_stops").alias(name)


# Finishing steps, from per-group measures to each report.


def _top_flagged(count: str, name: str, k: int) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        out = groups.where(F.col(count) > 0).select("vehicle_number", F.col(count).alias(name))
        return top_k(out, [F.col(name).desc()], ["vehicle_number"], k)

    return finish


def _arrest_rates(keys: Sequence[str], order: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        out = _keep(groups, keys).select(*keys, "total_stops", "total_arrests", _rate("total_arrests", "arrest_rate_percentage"))
        return order(out)

    return finish


def _by_rate_desc(rate: str, keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.orderBy(*sort_keys([F.col(rate).desc()], keys))


def _search_rates(groups: DataFrame) -> DataFrame:
    keys = ["driver_race", "driver_gender"]
    return _keep(groups, keys).select(*keys, "total_stops", "total_searches", _rate("total_searches", "search_rate_percentage"))


def _gender_share(groups: DataFrame) -> DataFrame:
    out = _keep(groups, ["driver_gender"]).select(
        "country_name", "driver_gender", "total_stops", share_within("total_stops", ["country_name"]).alias("percentage")
    )
    return out.orderBy(F.col("country_name").asc_nulls_first(), F.col("total_stops").desc(), F.col("driver_gender").asc())


def _time_bands(label: Callable[[Column], Column], name: str, measures: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        timed = groups.where(F.col("has_time")).withColumn(name, label(F.col("stop_hour")))
        return timed.groupBy(name).agg(*[F.sum(m).cast("long").alias(m) for m in measures])

    return finish


def _stops_by_time_of_day(groups: DataFrame) -> DataFrame:
    out = _time_bands(time_of_day, "time_of_day", ["total_stops"])(groups)
    return out.orderBy(*sort_keys([F.col("total_stops").desc()], ["time_of_day"]))


def _night_vs_day(groups: DataFrame) -> DataFrame:
    out = _time_bands(time_period, "time_period", ["total_stops", "total_arrests"])(groups)
    out = out.select("time_period", "total_stops", "total_arrests", _rate("total_arrests", "arrest_rate_percentage"))
    return out.orderBy(*sort_keys([F.col("arrest_rate_percentage").desc()], ["time_period"]))


def _mean_minutes(key: str) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        out = groups.where(F.col("duration_stops") > 0).select(
            key, rounded_mean("duration_minutes", "duration_stops").alias("avg_stop_duration_minutes")
        )
        return out.orderBy(*sort_keys([F.col("avg_stop_duration_minutes").desc()], [key]))

    return finish


def _enforcement(groups: DataFrame) -> DataFrame:
    return _keep(groups, ["violation"]).select(
        "violation",
        "total_stops",
        "total_searches",
        _rate("total_searches", "search_rate_percentage"),
        "total_arrests",
        _rate("total_arrests", "arrest_rate_percentage"),
    )


def _by_search_then_arrest(df: DataFrame) -> DataFrame:
    return df.orderBy(
        *sort_keys([F.col("search_rate_percentage").desc(), F.col("arrest_rate_percentage").desc()], ["violation"])
    )


def _low_enforcement(below: float) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        rates = _enforcement(groups)
        kept = rates.where((F.col("search_rate_percentage") < below) & (F.col("arrest_rate_percentage") < below))
        return kept.orderBy(*sort_keys([F.col("total_stops").desc()], ["violation"]))

    return finish


def _young_drivers(k: int) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        young = _keep(groups, ["violation"]).where(F.col("young_stops") > 0)
        total = young.agg(F.sum("young_stops")).scalar()  # a window would bring all violations into one task
        out = young.select(
            "violation",
            F.col("young_stops").alias("total_stops"),
            percentage(F.col("young_stops"), total).alias("percentage_of_young_driver_stops"),
        )
        return top_k(out, [F.col("total_stops").desc()], ["violation"], k)

    return finish


def _drug_rate_by_country(k: int) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        out = _keep(groups, ["country_name"]).select(
            "country_name", "total_stops", "drug_stops", _rate("drug_stops", "drug_stop_rate_percentage")
        )
        return top_k(out, [F.col("drug_stop_rate_percentage").desc()], ["country_name"], k)

    return finish


def _top_search_country(k: int) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        out = groups.where(F.col("total_searches") > 0).select("country_name", "total_searches")
        return top_k(out, [F.col("total_searches").desc()], ["country_name"], k)

    return finish


def _yearly_by_country(groups: DataFrame) -> DataFrame:
    out = _keep(groups, ["country_name", "stop_year"]).select(
        "country_name",
        "stop_year",
        "total_stops",
        "total_arrests",
        _rate("total_arrests", "arrest_rate_percentage"),
        running_total("total_stops", ["country_name"], ["stop_year"]).alias("cumulative_stops"),
        running_total("total_arrests", ["country_name"], ["stop_year"]).alias("cumulative_arrests"),
    )
    return out.orderBy("country_name", "stop_year")


def _violations_by_age_race(groups: DataFrame) -> DataFrame:
    keys = ["age_group", "driver_race", "violation"]
    out = _keep(groups, keys).select(
        *keys, "total_stops", share_within("total_stops", ["age_group", "driver_race"]).alias("percentage_within_group")
    )
    return out.orderBy("age_group", "driver_race", F.col("total_stops").desc(), "violation")


def _year_month_hour(groups: DataFrame) -> DataFrame:
    out = groups.where(F.col("stop_year").isNotNull() & F.col("has_time")).select(
        "stop_year", "stop_month", "stop_hour", "total_stops"
    )
    return out.orderBy(F.col("stop_year").asc(), F.col("stop_month").asc(), F.col("stop_hour").asc_nulls_first())


def _rate_ranks(groups: DataFrame) -> DataFrame:
    search_ratio = F.col("total_searches") / F.col("total_stops")
    arrest_ratio = F.col("total_arrests") / F.col("total_stops")
    out = with_overall_rank(_enforcement(groups), search_ratio, "search_rate_rank")
    out = with_overall_rank(out, arrest_ratio, "arrest_rate_rank")
    return _by_search_then_arrest(out)


def _demographics(groups: DataFrame) -> DataFrame:
    keys = ["country_name", "age_group", "driver_gender", "driver_race"]
    out = _keep(groups, keys).select(
        *keys, "total_stops", share_within("total_stops", ["country_name"]).alias("percentage_of_country")
    )
    return out.orderBy("country_name", "age_group", F.col("total_stops").desc(), "driver_gender", "driver_race")


def _top_arrest_violations(k: int | None, more_than: int) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        out = _keep(groups, ["violation"]).where(F.col("total_stops") > more_than)
        out = out.select("violation", "total_stops", "total_arrests", _rate("total_arrests", "arrest_rate_percentage"))
        return top_k(out, [F.col("arrest_rate_percentage").desc()], ["violation"], k)

    return finish


def _value_counts(key: str, value_name: str) -> Callable[[DataFrame], DataFrame]:
    def finish(groups: DataFrame) -> DataFrame:
        out = _keep(groups, [key]).select(F.col(key).alias(value_name), F.col("total_stops").alias("Count"))
        return out.orderBy(F.col("Count").desc(), F.col(value_name).asc())

    return finish


def _headline(groups: DataFrame) -> DataFrame:
    """One row of headline counts; sums over the (at most one) group so empty input gives zeros."""
    pairs = [
        ("total_stops", "total_stops"),
        ("headline_arrests", "total_arrests"),
        ("headline_warnings", "total_warnings"),
        ("headline_drug_stops", "drug_related_stops"),
        ("headline_searches", "total_searches"),
    ]
    return groups.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(name) for m, name in pairs])


# The grouped reports.

_RATES = ("total_stops", "total_searches", "total_arrests")

SPECS: dict[str, GroupedReport] = {
    "top_drug_vehicles": GroupedReport(
        ("vehicle_number",), ("drug_stops",), _top_flagged("drug_stops", "drug_stop_count", 10), lambda: F.col("drugs_related_stop")
    ),
    "top_searched_vehicles": GroupedReport(
        ("vehicle_number",), ("total_searches",), _top_flagged("total_searches", "search_count", 10), lambda: F.col("search_conducted")
    ),
    "arrest_rate_by_age_group": GroupedReport(
        ("age_group",),
        ("total_stops", "total_arrests"),
        _arrest_rates(["age_group"], _by_rate_desc("arrest_rate_percentage", ["age_group"])),
        present=("driver_age",),
    ),
    "gender_share_by_country": GroupedReport(
        ("country_name", "driver_gender"), ("total_stops",), _gender_share, present=("driver_gender",)
    ),
    "top_search_rate_race_gender": GroupedReport(
        ("driver_race", "driver_gender"),
        ("total_stops", "total_searches"),
        lambda g: top_k(_search_rates(g), [F.col("search_rate_percentage").desc()], ["driver_race", "driver_gender"], 1),
        present=("driver_race", "driver_gender"),
    ),
    "stops_by_time_of_day": GroupedReport(
        ("has_time", "stop_hour"), ("total_stops",), _stops_by_time_of_day, present=("stop_time",)
    ),
    "avg_duration_by_violation": GroupedReport(
        ("violation",), ("duration_stops", "duration_minutes"), _mean_minutes("violation"), present=("stop_duration",)
    ),
    "night_vs_day_arrest_rate": GroupedReport(
        ("has_time", "stop_hour"), ("total_stops", "total_arrests"), _night_vs_day, present=("stop_time",)
    ),
    "violation_search_arrest_rates": GroupedReport(
        ("violation",), _RATES, lambda g: _by_search_then_arrest(_enforcement(g)), present=("violation",)
    ),
    "young_driver_violations": GroupedReport(
        ("violation",),
        ("young_stops",),
        _young_drivers(10),
        lambda: F.col("driver_age") < YOUNG_AGE,
        present=("violation",),
    ),
    "low_enforcement_violations": GroupedReport(("violation",), _RATES, _low_enforcement(5.0), present=("violation",)),
    "drug_stop_rate_by_country": GroupedReport(
        ("country_name",), ("total_stops", "drug_stops"), _drug_rate_by_country(10), present=("country_name",)
    ),
    "arrest_rate_by_country_violation": GroupedReport(
        ("country_name", "violation"),
        ("total_stops", "total_arrests"),
        _arrest_rates(
            ["country_name", "violation"],
            lambda df: df.orderBy(
                *sort_keys(
                    [F.col("arrest_rate_percentage").desc(), F.col("total_stops").desc()], ["country_name", "violation"]
                )
            ),
        ),
        present=("country_name", "violation"),
    ),
    "top_search_country": GroupedReport(
        ("country_name",), ("total_searches",), _top_search_country(1), lambda: F.col("search_conducted")
    ),
    "yearly_stops_by_country": GroupedReport(
        ("country_name", "stop_year"), ("total_stops", "total_arrests"), _yearly_by_country, present=("country_name", "stop_date")
    ),
    "violations_by_age_race": GroupedReport(
        ("age_group", "driver_race", "violation"),
        ("total_stops",),
        _violations_by_age_race,
        present=("driver_age", "driver_race", "violation"),
    ),
    "stops_by_year_month_hour": GroupedReport(
        ("stop_year", "stop_month", "has_time", "stop_hour"), ("total_stops",), _year_month_hour, present=("stop_date", "stop_time")
    ),
    "violation_rate_ranks": GroupedReport(("violation",), _RATES, _rate_ranks, present=("violation",)),
    "demographics_by_country": GroupedReport(
        ("country_name", "age_group", "driver_gender", "driver_race"),
        ("total_stops",),
        _demographics,
        present=("country_name", "driver_age", "driver_gender", "driver_race"),
    ),
    "top_arrest_violations": GroupedReport(
        ("violation",), ("total_stops", "total_arrests"), _top_arrest_violations(5, 10), present=("violation",)
    ),
}

# Report variants and chart data computed the same way.
EXTRA_SPECS: dict[str, GroupedReport] = {
    "top_arrest_violations_unlimited": GroupedReport(
        ("violation",), ("total_stops", "total_arrests"), _top_arrest_violations(None, 10), present=("violation",)
    ),
    "search_rate_by_race_gender": GroupedReport(
        ("driver_race", "driver_gender"),
        ("total_stops", "total_searches"),
        lambda g: _search_rates(g).orderBy(
            *sort_keys([F.col("search_rate_percentage").desc()], ["driver_race", "driver_gender"])
        ),
        present=("driver_race", "driver_gender"),
    ),
    "avg_duration_by_outcome": GroupedReport(
        ("stop_outcome",), ("duration_stops", "duration_minutes"), _mean_minutes("stop_outcome"), present=("stop_duration",)
    ),
    "violation_counts": GroupedReport(("violation",), ("total_stops",), _value_counts("violation", "Violation"), present=("violation",)),
    "gender_counts": GroupedReport(
        ("driver_gender",), ("total_stops",), _value_counts("driver_gender", "Gender"), present=("driver_gender",)
    ),
    "dashboard_metrics": GroupedReport(
        (),
        ("total_stops", "headline_arrests", "headline_warnings", "headline_drug_stops", "headline_searches"),
        _headline,
    ),
}


def top_drug_vehicles(stops: DataFrame, k: int = 10) -> DataFrame:
    """Vehicles with the most drug-related stops (a NULL plate is one vehicle)."""
    spec = SPECS["top_drug_vehicles"]
    return _top_flagged("drug_stops", "drug_stop_count", k)(spec.groups(stops))


def top_searched_vehicles(stops: DataFrame, k: int = 10) -> DataFrame:
    """Vehicles searched most often (a NULL plate is one vehicle)."""
    spec = SPECS["top_searched_vehicles"]
    return _top_flagged("total_searches", "search_count", k)(spec.groups(stops))


def arrest_rate_by_age_group(stops: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate per age band; drivers under 16 fall in `66+`."""
    return SPECS["arrest_rate_by_age_group"](stops)


def gender_share_by_country(stops: DataFrame) -> DataFrame:
    """Each gender's share of a country's stops; a NULL country is one country."""
    return SPECS["gender_share_by_country"](stops)


def top_search_rate_race_gender(stops: DataFrame) -> DataFrame:
    """The race and gender pair with the highest search rate."""
    return SPECS["top_search_rate_race_gender"](stops)


def search_rate_by_race_gender(stops: DataFrame) -> DataFrame:
    """Stops, searches and search rate for every race and gender pair."""
    return EXTRA_SPECS["search_rate_by_race_gender"](stops)


def stops_by_time_of_day(stops: DataFrame) -> DataFrame:
    """Stops per part of the day, read from the clock time alone."""
    return SPECS["stops_by_time_of_day"](stops)


def avg_duration_by_violation(stops: DataFrame) -> DataFrame:
    """Mean minutes per violation from the duration labels' leading numbers.

    `0-15 min` counts as 0 and `Unknown` as 0, so the figure is a mean of lower
    bounds. A NULL violation is one group.
    """
    return SPECS["avg_duration_by_violation"](stops)


def avg_duration_by_outcome(stops: DataFrame) -> DataFrame:
    """Mean minutes per stop outcome, read like `avg_duration_by_violation`."""
    return EXTRA_SPECS["avg_duration_by_outcome"](stops)


def night_vs_day_arrest_rate(stops: DataFrame) -> DataFrame:
    """Arrest rate of night stops (21:00-04:59) against day stops."""
    return SPECS["night_vs_day_arrest_rate"](stops)


def violation_search_arrest_rates(stops: DataFrame) -> DataFrame:
    """Search and arrest rates for every violation."""
    return SPECS["violation_search_arrest_rates"](stops)


def young_driver_violations(stops: DataFrame, k: int = 10) -> DataFrame:
    """Most common violations of drivers younger than 25, with their share of those stops.

    The share is of all young drivers' stops, taken before the cut.
    """
    return _young_drivers(k)(SPECS["young_driver_violations"].groups(stops))


def low_enforcement_violations(stops: DataFrame, below: float = 5.0) -> DataFrame:
    """Violations whose rounded search and arrest rates are both below `below` percent."""
    return _low_enforcement(below)(SPECS["low_enforcement_violations"].groups(stops))


def drug_stop_rate_by_country(stops: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the highest share of drug-related stops."""
    return _drug_rate_by_country(k)(SPECS["drug_stop_rate_by_country"].groups(stops))


def arrest_rate_by_country_violation(stops: DataFrame) -> DataFrame:
    """Arrest rate of every country and violation pair."""
    return SPECS["arrest_rate_by_country_violation"](stops)


def top_search_country(stops: DataFrame, k: int = 1) -> DataFrame:
    """The country with the most searched stops; a NULL country can win."""
    return _top_search_country(k)(SPECS["top_search_country"].groups(stops))


def yearly_stops_by_country(stops: DataFrame) -> DataFrame:
    """Stops and arrests per country and year, with running totals over the years present."""
    return SPECS["yearly_stops_by_country"](stops)


def violations_by_age_race(stops: DataFrame) -> DataFrame:
    """Violation mix within each age band and race."""
    return SPECS["violations_by_age_race"](stops)


def stops_by_year_month_hour(stops: DataFrame) -> DataFrame:
    """Stops per calendar year, month and hour of day, for stops with both a date and a time."""
    return SPECS["stops_by_year_month_hour"](stops)


def violation_rate_ranks(stops: DataFrame) -> DataFrame:
    """Violations ranked by unrounded search rate and by arrest rate (ties share a rank)."""
    return SPECS["violation_rate_ranks"](stops)


def demographics_by_country(stops: DataFrame) -> DataFrame:
    """Stops per age band, gender and race within each country, with their share of the country."""
    return SPECS["demographics_by_country"](stops)


def top_arrest_violations(stops: DataFrame, k: int | None = 5, more_than: int = 10) -> DataFrame:
    """Violations with more than `more_than` stops and the highest arrest rate.

    `k=None` returns every qualifying violation.
    """
    return _top_arrest_violations(k, more_than)(SPECS["top_arrest_violations"].groups(stops))


def top_arrest_violations_unlimited(stops: DataFrame, more_than: int = 10) -> DataFrame:
    """Every violation with more than `more_than` stops and its arrest rate, with no cut."""
    return top_arrest_violations(stops, k=None, more_than=more_than)


# The twenty reports of the dashboard, in menu order.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_drug_vehicles": top_drug_vehicles,
    "top_searched_vehicles": top_searched_vehicles,
    "arrest_rate_by_age_group": arrest_rate_by_age_group,
    "gender_share_by_country": gender_share_by_country,
    "top_search_rate_race_gender": top_search_rate_race_gender,
    "stops_by_time_of_day": stops_by_time_of_day,
    "avg_duration_by_violation": avg_duration_by_violation,
    "night_vs_day_arrest_rate": night_vs_day_arrest_rate,
    "violation_search_arrest_rates": violation_search_arrest_rates,
    "young_driver_violations": young_driver_violations,
    "low_enforcement_violations": low_enforcement_violations,
    "drug_stop_rate_by_country": drug_stop_rate_by_country,
    "arrest_rate_by_country_violation": arrest_rate_by_country_violation,
    "top_search_country": top_search_country,
    "yearly_stops_by_country": yearly_stops_by_country,
    "violations_by_age_race": violations_by_age_race,
    "stops_by_year_month_hour": stops_by_year_month_hour,
    "violation_rate_ranks": violation_rate_ranks,
    "demographics_by_country": demographics_by_country,
    "top_arrest_violations": top_arrest_violations,
}


def run_report(stops: DataFrame, name: str) -> DataFrame:
    """Run the report called `name` on the ledger."""
    try:
        report = REPORTS[name]
    except KeyError:
        raise ValueError(f"unknown report {name!r}; choose one of {sorted(REPORTS)}") from None
    return report(stops)
