"""Headline counts of the ledger and the data behind the two dashboard charts.

The headline arrest and warning counts match outcomes that *contain* the word
(`Arrest Passenger` counts), unlike the reports, which need the whole outcome to
be `arrest`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import is_true, mentions_arrest, mentions_warning
from stoplens.operators.measures import count_where, value_counts

METRIC_COLUMNS = ["total_stops", "total_arrests", "total_warnings", "drug_related_stops", "total_searches"]


def headline_aggregates() -> list[Column]:
    """The five headline counts as aggregate expressions, all computed in one pass."""
    return [
        F.count(F.lit(1)).alias("total_stops"),
        count_where(mentions_arrest("stop_outcome")).alias("total_arrests"),
        count_where(mentions_warning("stop_outcome")).alias("total_warnings"),
        count_where(is_true("drugs_related_stop")).alias("drug_related_stops"),
        count_where(is_true("search_conducted")).alias("total_searches"),
    ]


def dashboard_metrics(stops: DataFrame) -> DataFrame:
    """One row: stops, arrests, warnings, drug-related stops and searches.

    An empty ledger gives one row of zeros.
    """
    return stops.agg(*headline_aggregates())


def metrics_by(stops: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """The headline counts per group; a NULL key is one group."""
    return stops.groupBy(*keys).agg(*headline_aggregates())


def metrics_by_country(stops: DataFrame) -> DataFrame:
    """Headline counts per country; stops without a country form one NULL row."""
    return metrics_by(stops, ["country_name"]).orderBy(F.col("country_name").asc_nulls_first())


def metrics_by_year(stops: DataFrame) -> DataFrame:
    """Headline counts per calendar year of the stop; undated stops form one NULL row."""
    return metrics_by(stops, [F.year("stop_date").alias("stop_year")]).orderBy(F.col("stop_year").asc_nulls_first())


def violation_counts(stops: DataFrame) -> DataFrame:
    """Stops per non-null violation (`Violation`, `Count`), largest first: the bar chart's data."""
    return value_counts(stops, "violation", "Violation", "Count")


def gender_counts(stops: DataFrame) -> DataFrame:
    """Stops per non-null driver gender (`Gender`, `Count`), largest first: the pie chart's data."""
    return value_counts(stops, "driver_gender", "Gender", "Count")
