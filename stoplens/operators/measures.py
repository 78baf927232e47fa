"""Grouped counts, rates, shares, running totals, ranks and top-k.

These are the building blocks every report composes. Aggregations are plain
`groupBy().agg()` so Spark plans a partial (map-side) aggregate before the
shuffle: a hot key, even one holding a third of all rows, is reduced to one row
per task before it moves. Windows only ever run over rows that are already
aggregated, so the data they see is bounded by the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplens.functions import percentage
from stoplens.functions.common import as_column


def count_where(cond: Column) -> Column:
    """Rows where `cond` is true; false and NULL add nothing. Always BIGINT, 0 when empty."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("long")


def present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is NOT NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def group_counts(df: DataFrame, keys: Sequence[str | Column], count_name: str = "total_stops", **hits: Column) -> DataFrame:
    """Row count per group plus one conditional count per keyword.

    A NULL key forms its own group, as in SQL.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)] + [count_where(cond).alias(name) for name, cond in hits.items()]
    return df.groupBy(*keys).agg(*aggs)


def share_within(count: str, keys: Sequence[str]) -> Column:
    """Percentage of `count` in the sum of `count` over the rows sharing `keys`.

    With no keys the share is of the grand total. Meant for aggregated rows.
    """
    window = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return percentage(F.col(count), F.sum(count).over(window))


def running_total(count: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Cumulative sum of `count` per `keys`, over all rows up to and including equal `order` values."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(count).over(window).cast("long")


def rank_desc(ratio: Column, keys: Sequence[str] = ()) -> Column:
    """Standard competition rank of `ratio`, highest first; ties share a rank and leave gaps."""
    window = Window.partitionBy(*keys).orderBy(ratio.desc()) if keys else Window.orderBy(ratio.desc())
    return F.rank().over(window).cast("long")


def with_overall_rank(df: DataFrame, ratio: Column, name: str) -> DataFrame:
    """`df` with the rank of `ratio` among all rows, as `rank_desc` gives it.

    Rows are counted per distinct ratio first, so that only those counts meet in one task.
    """
    rated = df.withColumn("_ratio", ratio)
    counts = rated.groupBy(F.col("_ratio").alias("_rate")).agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.orderBy(F.col("_rate").desc()))
    ranks = counts.select("_rate", (up_to - F.col("_n") + 1).cast("long").alias(name))
    return rated.join(ranks, F.col("_ratio").eqNullSafe(F.col("_rate"))).drop("_ratio", "_rate")


def sort_keys(order: Sequence[Column | str], tie_keys: Sequence[str]) -> list[Column]:
    """Sort columns followed by the group keys ascending with NULL first, for a stable order."""
    cols = [as_column(c) for c in order]
    return cols + [F.col(k).asc_nulls_first() for k in tie_keys]


def top_k(df: DataFrame, order: Sequence[Column | str], tie_keys: Sequence[str], k: int | None) -> DataFrame:
    """The first `k` rows by `order`, ties cut by the group keys; every row when `k` is None.

    Spark plans `orderBy().limit()` as a per-partition top-k followed by one
    small merge, so no full sort of the input takes place.
    """
    ordered = df.orderBy(*sort_keys(order, tie_keys))
    return ordered if k is None else ordered.limit(k)


def value_counts(df: DataFrame, col: str, value_name: str, count_name: str) -> DataFrame:
    """Frequency of each non-null value of `col`, largest first (ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(F.col(col).alias(value_name), F.col(count_name)).orderBy(
        F.col(count_name).desc(), F.col(value_name).asc()
    )


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, value_name: str, count_name: str, total_name: str | None = None) -> DataFrame:
    """Per group, the most frequent non-null `value` with its row count.

    Ties go to the smallest value in code-point order. A group whose values are
    all NULL gets a NULL value and a count of 0. Two aggregation steps: rows are
    first counted per (group, value) with a map-side partial aggregate, then the
    winner is picked from those counts, so no group's rows ever gather in one task.
    """
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    candidate = F.when(F.col(value).isNotNull(), F.struct((-F.col("_n")).alias("neg_n"), F.col(value).alias("v")))
    aggs = [F.min(candidate).alias("_best")]
    if total_name is not None:
        aggs.append(F.sum("_n").cast("long").alias(total_name))
    picked = per_value.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    if total_name is not None:
        cols.append(F.col(total_name))
    cols += [
        F.col("_best.v").alias(value_name),
        F.coalesce(-F.col("_best.neg_n"), F.lit(0)).cast("long").alias(count_name),
    ]
    return picked.select(*cols)


def most_frequent_of_each(df: DataFrame, keys: Sequence[str], values: dict[str, str], total_name: str) -> DataFrame:
    """Per group, its rows and the most frequent non-null value of several columns, chosen independently.

    `values` maps each column to the name of its result; ties go to the smallest value,
    and it is NULL where all are. Rows are counted per (group, value) of every column in
    one pass, so no task holds all values of a group.
    """
    columns = list(values)
    counts = df.groupingSets([[*keys, c] for c in columns], *keys, *columns).agg(
        F.count(F.lit(1)).alias("_n"), *(F.grouping(c).alias(f"_without_{c}") for c in columns)
    )

    def best(column: str) -> Column:
        counted = (F.col(f"_without_{column}") == 0) & F.col(column).isNotNull()
        return F.min(F.when(counted, F.struct((-F.col("_n")).alias("n"), F.col(column).alias("value"))))["value"]

    total = F.sum(F.when(F.col(f"_without_{columns[0]}") == 0, F.col("_n")))
    return counts.groupBy(*keys).agg(total.alias(total_name), *(best(c).alias(name) for c, name in values.items()))


def exact_median(df: DataFrame, value: Column, low: float, high: float, ranges: int = 1000) -> float | None:
    """The median of the non-null numbers in `value`, the mean of the middle two for an even count.

    Numbers are counted per range between `low` and `high`, where most are expected, and
    then again within the range that has the middle, until only one number is left. Only
    these counts are gathered, however many different numbers there are.
    """
    numbers = df.select(value.cast("double").alias("number")).where("number IS NOT NULL")
    inside, before, total = numbers, 0, None
    while True:
        within = F.greatest(F.least("number", F.lit(high)), F.lit(low)) - F.lit(low)
        parts = (
            inside.groupBy(F.floor(within * F.lit(ranges / (high - low))).alias("part"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("low"), F.max("number").alias("high")).orderBy("part").collect()
        )
        if total is None:
            total = sum(part.n for part in parts)
            if not total:
                return None
        for middle in parts:
            if before + middle.n > (total - 1) // 2:
                break
            before += middle.n
        if middle.low == middle.high:
            break
        low, high = middle.low, middle.high
        inside = numbers.where(F.col("number").between(low, high))
    if before + middle.n > total // 2:
        return middle.low
    return (middle.low + numbers.where(F.col("number") > middle.low).agg(F.min("number")).first()[0]) / 2
