"""A version of the ledger for outside readers, in which no stop stands alone.

Every released stop shares the driver's traits with others. Texts that only a few stops
carry are removed, as they may describe a person.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.functions import age_group
from stoplens.plans.consolidation import consolidate_ledger
from stoplens.runtime import fresh_dir

# What an outside reader may know about a driver.
TRAITS = ["stop_year", "country_name", "driver_gender", "age_group", "driver_race"]

# Free texts that can single out a stop.
TEXTS = ["violation", "stop_outcome"]

RELEASED_COLUMNS = [*TRAITS, "violation", "search_conducted", "drugs_related_stop", "stop_outcome"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def anonymous_release(stops: DataFrame, k: int = 5) -> DataFrame:
    """The consolidated stops whose traits at least `k` of them share, without ids, plates, days and times.

    A missing trait is a value like any other. Violations and outcomes that fewer than
    `k` released stops have become NULL. Only the groups and texts with enough stops are
    joined to the stops. They are stored first, so that Spark knows their size and sends
    them to all tasks while they are small, rather than shuffle the stops.
    """
    single = consolidate_ledger(stops).withColumns({"stop_year": F.year("stop_date"), "age_group": age_group("driver_age")})
    rows = _stored(single.select(*RELEASED_COLUMNS), "consolidated-stops")
    groups = rows.groupBy(*(F.col(t).alias(f"_{t}") for t in TRAITS)).count().where(F.col("count") >= k).drop("count")
    same = reduce(lambda a, b: a & b, (F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS))
    released = rows.join(_stored(groups, "released-groups"), same, "left_semi")
    texts = released.select(*TEXTS).unpivot([], TEXTS, "_column", "_common").groupBy("_column", "_common").count()
    common = _stored(texts.where((F.col("count") >= k) & F.col("_common").isNotNull()).drop("count"), "common-texts")
    out = released
    for text in TEXTS:
        of_column = common.where(F.col("_column") == text).select("_common")
        out = out.join(of_column, F.col(text) == F.col("_common"), "left").withColumn(text, F.col("_common")).drop("_common")
    return out.select(*RELEASED_COLUMNS)
