"""Exact search for the vectors with the largest inner products, in three phases with a uniform threshold.

The score of a vector is the sum of its scores in several lists, one for each
range of components. First every list gives its best entries, whose full scores
yield a cutoff that the result certainly reaches. A vector that reaches the
cutoff has at least an equal part of it in some list, so every list then gives
all entries with that much. Last, the full scores of these few are compared (after
Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks").

Vectors are dealt into groups of bounded size, and every query goes to each group.
A group has all lists of its vectors, so entries are added up where they arise and
only the best of each group leave it. Equal vectors are one vector throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplens.llm.common import saved, short_lived_shuffles, shuffle_partitions

LISTS = 2

# Vectors in a group, about, and queries scored against them at a time.
GROUP = 32_768
QUERY_STEP = 64

LEAST = np.iinfo(np.int64).min


def _matrix(values: pa.ListArray) -> np.ndarray:
    """The vectors as one matrix; missing components are 0."""
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    """`matrix` with `width` columns; further ones are cut off."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _list_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Inner products of all queries and vectors in each list. Floating point is much faster, and exact while sums are small."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    width = -(-vectors.shape[1] // LISTS)
    parts = [slice(i * width, (i + 1) * width) for i in range(LISTS)]
    return [queries[:, part].astype(kind) @ vectors[:, part].astype(kind, copy=False).T for part in parts]


def _best_scores(scores: list[np.ndarray], keep: int) -> np.ndarray:
    """Per query the `keep` highest full scores among the `keep` best entries of every list."""
    keep = min(keep, scores[0].shape[1])
    place = np.sort(np.concatenate([np.argpartition(s, -keep, axis=1)[:, -keep:] for s in scores], axis=1), axis=1)
    full = sum(np.take_along_axis(s, place, axis=1).astype(np.int64) for s in scores)
    full[:, 1:][place[:, 1:] == place[:, :-1]] = LEAST  # in several lists
    return np.sort(full, axis=1)[:, : -keep - 1 : -1]


def _reaching(scores: list[np.ndarray], cutoffs: np.ndarray, nodes: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """Query, vector and full score of the `keep` best vectors per query that reach its cutoff; ties go to the smaller node."""
    part = ((cutoffs + LISTS - 1) // LISTS)[:, None]
    query, place = np.nonzero(np.logical_or.reduce([s >= part for s in scores]))
    full = sum(s[query, place].astype(np.int64) for s in scores)
    enough = full >= cutoffs[query]
    query, place, full = query[enough], place[enough], full[enough]
    order = np.lexsort((nodes[place], -full, query))
    query, place, full = query[order], place[order], full[order]
    chosen = np.arange(len(query)) - np.searchsorted(query, query) < keep
    return query[chosen], place[chosen], full[chosen]


def _by_group(queries: DataFrame, vectors: DataFrame, groups: int) -> DataFrame:
    """Per group its vectors, then all queries."""
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("asks"), "node", "values", "cutoff"
    )
    dealt = vectors.selectExpr(f"int(pmod(xxhash64(node), {groups})) AS group", "false AS asks", "node", "values", "CAST(NULL AS long) AS cutoff")
    return dealt.union(asked).repartition(shuffle_partitions(vectors.sparkSession), "group").sortWithinPartitions("group", "asks")


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Some queries at a time with a group: their nodes, values and cutoffs, and the group's nodes and values."""
    current, held, nodes, vectors = None, [], None, None
    for batch in batches:
        group, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "asks"))
        turns = np.flatnonzero((group[1:] != group[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *turns], [*turns, len(group)]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            ids, values = part.column("node").to_numpy(), _matrix(part.column("values"))
            if group[start] != current:
                current, held, nodes, vectors = group[start], [], None, None
            if not asks[start]:
                held.append((ids, values))
                continue
            if held:
                width = max(v.shape[1] for _, v in held)
                nodes, vectors = np.concatenate([i for i, _ in held]), np.concatenate([_widened(v, width) for _, v in held])
                held = []
            if nodes is None:
                continue  # a group without vectors
            values = _widened(values, vectors.shape[1])
            cutoffs = part.column("cutoff").fill_null(int(LEAST)).to_numpy()
            for at in range(0, len(ids), QUERY_STEP):
                step = slice(at, at + QUERY_STEP)
                yield ids[step], values[step], cutoffs[step], nodes, vectors


def _search(valid: DataFrame, is_query: str, k: int) -> DataFrame:
    """The search among rows that all take part."""
    # Of equal vectors only the k + 1 smallest ids can be in a result, the query's own included.
    order = Window.partitionBy("values").orderBy("vec_id")
    nodes = saved(
        valid.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
        .groupBy("values").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
        .withColumn("node", F.col("members")[0]),
        "vectors",
    )
    asking = saved(valid.filter(is_query).join(nodes.select("values", "node"), "values").select("vec_id", "node", "values"), "queries")
    queries = asking.select("node", "values").dropDuplicates(["node"])
    groups = max(1, -(-nodes.count() // GROUP))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, _, _, vectors in _met(batches):
            scores = _best_scores(_list_scores(values, vectors), k + 1)
            yield pa.RecordBatch.from_pydict({"query": ids, "scores": pa.array(list(scores), pa.list_(pa.int64()))})

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, cutoffs, members, vectors in _met(batches):
            query, place, score = _reaching(_list_scores(values, vectors), cutoffs, members, k + 1)
            yield pa.RecordBatch.from_pydict({"query": ids[query], "node": members[place], "score": score})

    first = _by_group(queries.withColumn("cutoff", F.lit(None).cast("long")), nodes, groups).mapInArrow(best, "query long, scores array<long>")
    # At most k + 1 different vectors can supply a query's k best other rows, but ties are decided by their ids.
    cutoffs = first.groupBy(F.col("query").alias("node")).agg(
        F.get(F.sort_array(F.flatten(F.collect_list("scores")), asc=False), F.lit(k)).alias("cutoff")
    )
    limited = saved(queries.join(cutoffs, "node", "left"), "query-cutoffs")
    scores = _by_group(limited, nodes, groups).mapInArrow(reaching, "query long, node long, score long")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    ranked = scores.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= k + 1)
    found = (
        asking.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
        .join(ranked.join(nodes.select("node", "members"), "node"), "query")
        .select("query_id", "score", F.explode("members").alias("vec_id")).filter("vec_id <> query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of each query's `k` best other rows.

    `vectors` has `vec_id` and `values`, an array of whole numbers; the SQL
    condition `is_query` on `vec_id` picks the queries. Ties go to the smaller
    `vec_id`. Rows with a null id, vector or component take no part; vectors of
    unequal length are compared over their common components. All other rows are
    returned where there are fewer than `k`.
    """
    valid = vectors.select("vec_id", F.col("values").cast("array<long>")).filter(
        "vec_id IS NOT NULL AND values IS NOT NULL AND NOT exists(values, x -> x IS NULL)"
    )
    with short_lived_shuffles(vectors.sparkSession):
        return _search(valid, is_query, k)
