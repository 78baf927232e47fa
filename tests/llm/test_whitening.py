"""Whitening against numpy's own eigenvectors, on made-up vectors, and odd input."""

from __future__ import annotations

import numpy as np
import pytest

from stoplens.llm import queries
from stoplens.llm.eigen import leading_eigenvectors
from stoplens.llm.whitening import whiten

SCHEMA = "vec_id long, values array<long>, n int, component string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (40, 40), (40, 5)])
def test_eigenvectors_equal_the_library(size, rank):
    random = np.random.default_rng(size)
    for spread in (1.0, 1e-7, 0.0):
        axes = np.linalg.qr(random.standard_normal((size, size)))[0]
        values = np.sort(np.where(np.arange(size) < rank, 5 + spread * random.random(size), 0))[::-1]
        matrix = axes @ np.diag(values) @ axes.T
        found, places = leading_eigenvectors((matrix + matrix.T) / 2, rank)
        assert np.allclose(found, values[:rank], rtol=1e-13, atol=1e-13)
        assert np.allclose(places.T @ places, np.eye(rank), atol=1e-13)
        assert np.allclose(matrix @ places, places * found, atol=1e-12)


def test_whitened_values_equal_a_local_version(spark):
    random = np.random.default_rng(3)
    data = (random.standard_normal((400, 12)) @ random.standard_normal((12, 12)) * 60).astype(int) + 10**6
    got = whiten(vectors(spark, [(i, row.tolist()) for i, row in enumerate(data)]).repartition(5), 4).toPandas()
    centred = data - data.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    for component in range(1, 5):
        part = got[got["component"] == component].sort_values("vec_id")
        expected = centred @ axes[:, -component] / np.sqrt(values[-component])
        found = part["whitened"].to_numpy()
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-9)
        assert np.allclose(part["explained"], values[-component] / values.sum())
    exact = [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, data.sum(0))) for row in data]
    assert got[got["component"] == 1].sort_values("vec_id")["deviation"].tolist() == exact
    assert got["identity_error"].max() < 1e-9 and got["n"].eq(400).all() and len(got) == 1600


def test_odd_vectors(spark):
    rows = [(1, [1, 5]), (1, [1, 5]), (None, [3, 5]), (4, None), (5, []), (6, [1, None]), (7, [1, 2, 3]), (8, [2**62, 2**62])]
    got = whiten(vectors(spark, rows)).collect()
    assert {(r.vec_id, r.component, r.n) for r in got} == {(1, 1, 4), (None, 1, 4), (8, 1, 4)}
    assert len(got) == 4 and all(r.deviation is None and abs(r.whitened) < 2 for r in got)
    assert whiten(vectors(spark, rows[:2])).count() == 0
    assert whiten(vectors(spark, [])).count() == 0


def test_all_embeddings_are_whitened(spark, small_tables):
    got = queries.whitened_embeddings(spark, small_tables).toPandas()
    count = spark.read.parquet(f"{small_tables}/embeddings.parquet").count()
    assert len(got) == 32 * count and got["identity_error"].iloc[0] < 1e-9
    assert got.groupby("component")["explained"].first().is_monotonic_decreasing
