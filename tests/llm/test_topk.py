"""Exact top-k search against all inner products."""

from __future__ import annotations

import random

import numpy as np

from stoplens.llm import queries, topk


def plain(vectors: dict[int, list[int]], asked: list[int], k: int) -> set[tuple]:
    out = set()
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_results_equal_all_inner_products(spark):
    rng = random.Random(6)
    vectors = {i: [rng.randint(-9, 9) for _ in range(7)] for i in range(150)}
    vectors |= {i: vectors[0] for i in range(150, 190)} | {190: [0] * 7, 191: [5, 5]}
    rows = [(*item, "x") for item in vectors.items()] + [(192, None, "x"), (193, [1, None], "x"), (None, [1] * 7, "x")]
    df = spark.createDataFrame(rows, "vec_id long, values array<int>, score string")
    got = {tuple(r) for r in topk.exact_top_k(df, "vec_id % 10 = 0", 5).collect()}
    assert got == plain(vectors, [i for i in vectors if i % 10 == 0], 5)
    few = {tuple(r) for r in topk.exact_top_k(df.filter("vec_id < 3"), "true", 5).collect()}
    assert few == plain({i: vectors[i] for i in range(3)}, [0, 1, 2], 5)
    assert topk.exact_top_k(df.limit(0), "true", 5).count() == 0


def test_embeddings(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()
    good = lambda v: v is not None and all(x is not None and abs(x) < float("inf") for x in v)
    vectors = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in rows if good(r.embedding)}
    got = {tuple(r) for r in queries.nearest_vectors(spark, small_tables).collect()}
    assert got == plain(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_several_groups_and_equal_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "GROUP", 40)
    rng = random.Random(3)
    vectors = {i: [rng.randint(-2, 2) for _ in range(6)] for i in range(400)} | {400: [0] * 6, 401: [10**9] * 6, 402: [-(10**9)] * 6}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, values array<long>")
    got = {tuple(r) for r in topk.exact_top_k(df, "vec_id % 8 = 0 OR vec_id > 400", 5).collect()}
    assert got == plain(vectors, [i for i in vectors if i % 8 == 0 or i > 400], 5)


def test_only_the_best_leave_a_group():
    rng = np.random.default_rng(4)
    vectors, queries = rng.integers(-9, 10, (3000, 8)), rng.integers(-9, 10, (20, 8))
    scores, full = topk._list_scores(queries, vectors), queries @ vectors.T
    cutoffs = topk._best_scores(scores, 6)[:, -1]
    assert (cutoffs <= np.sort(full)[:, -6]).all()
    query, place, score = topk._reaching(scores, cutoffs, np.arange(3000), 6)
    assert (np.bincount(query) == 6).all() and (score == full[query, place]).all()
    assert (score.reshape(20, 6) == np.sort(full)[:, :-7:-1]).all()
