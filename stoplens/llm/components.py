"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces a node's links by links to the smallest neighbour. Every
table stays as long as the number of links, so no component is ever gathered in
one place (Kiveris et al., "Connected Components in MapReduce and Beyond").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.common import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one in its neighbourhood."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("root"))
    return (
        both.filter("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "root").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "high").filter("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("root", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `root` for every linked node but the roots; `root` is the smallest id its links reach.

    `links` has two id columns. Links with a null end or from a node to itself
    are ignored; a table without links gives an empty result.
    """
    first, second = links.columns
    current = saved(
        links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .filter(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second)))
        .distinct(),
        "links",
    )
    summary = None
    while True:
        found = current.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if found == summary or found[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
        summary = found
        current = saved(_small_star(_large_star(current)), "links")
