"""The language model: exact counts, probabilities that sum to one, and a gain on unseen texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stoplens.llm import pitman_yor as py
from stoplens.llm import queries


def test_counts_and_base_score(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    got = {r.doc_id: r for r in queries.document_scores(spark, small_tables).collect()}
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in rows}
    counts = Counter(w for i, found in words.items() if not got[i].held_out for w in found)
    total, size = counts.total(), len(counts)
    for i, found in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in found)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert abs(got[i].base_score - base) < 1e-6 * abs(base)
    held_out = [r for r in got.values() if r.held_out]
    assert len(held_out) > 50 and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    pairs, counts = np.unique(rng.zipf(1.4, 4000) % 50 * py.CONTEXTS + rng.integers(0, 3, 4000), return_counts=True)
    words, place = np.unique(pairs // py.CONTEXTS, return_inverse=True)
    seating = py.Seating.sample(words, place * py.CONTEXTS + pairs % py.CONTEXTS, counts, 1, 3)
    every = np.r_[np.arange(len(words)), -1]
    for context in (0, 2, 9):
        found = seating.log_probability(every, np.full(len(every), context), seating.totals())
        assert abs((10**found).sum() - 1) < 1e-9


def test_other_texts_teach_nothing(spark, small_tables):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet").filter("doc_id < 300").withColumn("training", F.expr("doc_id % 3 > 0"))
    changed = documents.withColumn("text", F.when(F.col("training"), F.col("text")).otherwise(F.repeat(F.lit("quite another text "), 500)))
    scores = [{r.doc_id: r.score for r in py.score_documents(d).filter("training").collect()} for d in (documents, changed)]
    assert len(scores[0]) > 150 and scores[0] == scores[1]


def test_odd_rows(spark):
    rows = [(1, None, True), (2, "a b", True), (2, "a b", True), (None, "a " * 9000, False), (3, "é", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in py.score_documents(df).collect())
    assert got == [(0, 9001, 9001), (1, 1, 1), (2, 3, 3), (2, 3, 3), (3, 2, 1)]
    assert py.score_documents(df.limit(0)).count() == 0
    assert all(np.isfinite(r.score) for r in py.score_documents(df.withColumn("training", df["doc_id"] < 0)).collect())


def test_every_word_is_a_context(spark, monkeypatch):
    taught = [(i, f"a{i} b{i} " * 5, True) for i in range(400)]  # made-up words
    asked = [(1000 * k + i, f"a{i} b{(i + k - 1) % 400}", False) for k in (1, 2) for i in range(400)]
    df = spark.createDataFrame(taught + asked, "doc_id long, text string, training boolean")
    sums = []
    for cell_tokens in (py.SHARD_TOKENS, 400):  # one cell, then nine
        monkeypatch.setattr(py, "SHARD_TOKENS", cell_tokens)
        score = {r.doc_id: r.score for r in py.score_documents(df).collect()}
        assert len(score) == 1200 and all(score[1000 + i] - score[2000 + i] > 1 for i in range(400))
        sums.append(sum(score.values()))
    assert abs(sums[0] - sums[1]) < 0.01 * abs(sums[0])


def test_scores_of_a_single_text_by_hand(spark, monkeypatch):
    monkeypatch.setattr(py, "SHARD_TOKENS", 1)  # four cells
    rows = [(1, "a b c d", True), (2, "b a", False), (3, "a new", False)]
    got = {r.doc_id: r.score for r in py.score_documents(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    # Five tokens, each once and after another word, so that every customer has a table of its own.
    base = (5 + 0.8 * 5) / 6
    word, new = (1 - 0.8 + base) / (5 + 5), base / (5 + 5)
    seen, other, other_new = (1 - 0.8 + 5.8 * word) / 6, 5.8 * word / 6, 5.8 * new / 6
    for i, expected in {1: [seen] * 5, 2: [other] * 3, 3: [seen, other_new, word]}.items():
        assert abs(got[i] - sum(map(math.log10, expected))) < 1e-5
