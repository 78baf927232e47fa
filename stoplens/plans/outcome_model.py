"""How likely each stop outcome is for a driver profile, also one that was never seen before.

Outcomes are counted for ever more exact profiles: all stops, those with the same
search answer, then also the same drug flag, and so on. The shares of each step are drawn
towards those of the step before, as if `PRIOR_STOPS` more stops had shown these. A
profile with few stops of its own thus gets about the shares of similar ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplens.schema import LEDGER_SCHEMA

# What a profile consists of, the most telling first.
TRAITS = ["search_conducted", "drugs_related_stop", "stop_duration", "driver_gender", "driver_age"]

# Weight of the less exact profile, in stops.
PRIOR_STOPS = 100


def common_outcome(outcome: str) -> Column:
    """An outcome without regard to case and outer spaces."""
    return F.lower(F.trim(outcome))


def learn_outcomes(stops: DataFrame, path: str) -> None:
    """Count the outcomes of `stops` for profiles of every exactness, in one pass, into the new folder `path`.

    Stops without an outcome teach nothing. A missing trait is a value like any other.
    """
    known = stops.withColumn("outcome", common_outcome("stop_outcome")).where("outcome IS NOT NULL").select("outcome", *TRAITS)
    steps = [["outcome", *TRAITS[:n]] for n in range(len(TRAITS) + 1)]
    left_out = reduce(lambda a, b: a + b, (F.grouping(t) for t in TRAITS))
    counts = known.groupingSets(steps, "outcome", *TRAITS).agg(F.count(F.lit(1)).alias("n"), (len(TRAITS) - left_out).cast("int").alias("exactness"))
    profiles = counts.groupBy("exactness", *TRAITS).agg(
        F.map_from_entries(F.collect_list(F.struct("outcome", "n"))).alias("outcomes"), F.sum("n").alias("stops")
    )
    profiles.write.parquet(path)


def outcome_probabilities(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Every row of `rows` once for each outcome learned into `path`: its columns, `outcome` and `probability`.

    Each different profile is worked out once and joined to the rows. Without anything
    learned there are no rows.
    """
    types = {f.name: f.dataType.simpleString() for f in LEDGER_SCHEMA}
    columns = ", ".join(f"{t} {types[t]}" for t in TRAITS)
    model = spark.read.schema(f"exactness int, {columns}, outcomes map<string, bigint>, stops bigint").parquet(path)
    everything = model.where("exactness = 0").first()
    if everything is None:
        return rows.withColumns({"outcome": F.lit(""), "probability": F.lit(0.0)}).limit(0)
    shares = [F.struct(F.lit(o).alias("outcome"), F.lit(n / everything.stops).alias("share")) for o, n in sorted(everything.outcomes.items())]
    profiles = rows.select(*TRAITS).distinct().withColumn("shares", F.array(*shares))
    for exactness in range(1, len(TRAITS) + 1):
        known = model.where(F.col("exactness") == exactness).select(*(F.col(t).alias(f"_{t}") for t in TRAITS[:exactness]), "outcomes", "stops")
        same = reduce(lambda a, b: a & b, (F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS[:exactness]))
        drawn = (
            "transform(shares, s -> named_struct('outcome', s.outcome, 'share', "
            f"(coalesce(outcomes[s.outcome], 0) + {PRIOR_STOPS} * s.share) / (coalesce(stops, 0) + {PRIOR_STOPS})))"
        )
        profiles = profiles.join(known, same, "left").select(*TRAITS, F.expr(drawn).alias("shares"))
    profiles = profiles.toDF(*(f"_{t}" for t in TRAITS), "_shares")
    same = reduce(lambda a, b: a & b, (F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS))
    return rows.join(profiles, same).select(*(rows[c] for c in rows.columns), F.inline("_shares").alias("outcome", "probability"))
