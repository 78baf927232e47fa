"""Whitening of embeddings: uncorrelated components of equal variance.

Sums and centred products are added up within each task and then by Spark, so that
only figures per dimension reach the driver. It finds the leading eigenvectors of
the covariance and sends them to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.eigen import leading_eigenvectors

# A component with less than this part of the total variance is rounding noise.
LEAST_SHARE = 1e-12

LARGEST_LONG = 2.0**63


def _matrices(batches: Iterator[pa.RecordBatch], width: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and components of the vectors in each batch, one matrix per length, or of those of length `width` only."""
    for batch in batches:
        vectors = batch.column("values")
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths) if width is None else [width]:
            chosen = pa.array(lengths == length)
            values = vectors.filter(chosen).flatten().to_numpy()
            yield batch.column("vec_id").filter(chosen), values.reshape(-1, length)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many vectors have the most frequent length (of equally frequent ones the largest), and their sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for _, matrix in _matrices(batches):
            rows, total = found.get(matrix.shape[1], (0, 0))
            # Python's own numbers can't overflow; they add the halves of each component.
            halves = [(part.sum(0)).astype(object) for part in (matrix >> 32, matrix & 0xFFFFFFFF)]
            found[matrix.shape[1]] = rows + len(matrix), total + halves[0] * 2**32 + halves[1]
        for length, (rows, total) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * length), pa.array(range(length)), pa.array([rows] * length), pa.array(map(Decimal, total), pa.decimal128(38, 0))],
                ["length", "place", "n", "total"],
            )

    added = vectors.mapInArrow(add, "length long, place long, n long, total decimal(38,0)")
    found = added.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    n, length = max(((row.n, row.length) for row in found), default=(0, 0))
    return n, [int(row.total) for row in sorted(found, key=lambda r: r.place) if row.length == length]


@dataclass
class Centre:
    """The mean of `n` vectors, as whole numbers and the rest."""

    n: int
    sums: list[int]

    def __post_init__(self) -> None:
        self.whole = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([s % self.n / self.n for s in self.sums])

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """`matrix` less the mean; nothing is lost to rounding before the difference is small."""
        return (matrix - self.whole) - self.rest

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Per row the sum of (n x - sum)^2, exactly; null where it is too large for a long."""
        # Arithmetic modulo 2^64 is exact whenever the result fits.
        scaled = matrix.astype(np.uint64) * np.uint64(self.n) - np.array([s % 2**64 for s in self.sums], np.uint64)
        size = ((self.centred(matrix) * self.n) ** 2).sum(1)
        return pa.array((scaled * scaled).sum(1, dtype=np.uint64).astype(np.int64), mask=size * (1 + 1e-9) >= LARGEST_LONG)


def _covariance(vectors: DataFrame, width: int, n: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of every two columns of the changed vectors; `change` must centre them."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in _matrices(batches, width):
            rows = change(matrix)
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    found = vectors.mapInArrow(multiply, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros((found["i"].max() + 1,) * 2)
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["total"] / n
    return out


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector's values on the leading principal components, scaled to variance 1; one row per vector and component.

    `vectors` has `vec_id` and `values`, an array of whole numbers. All of them
    define the mean and the covariance. The result has `vec_id`, `component` (from
    1, by falling variance), `n` (vectors used), `deviation` (n^2 times the squared
    distance from the mean, exact; null if too large for a long), `whitened`,
    `explained` (the component's share of the total variance) and `identity_error`
    (how far the covariance of `whitened` is from the identity, at most).

    Vectors that are null, empty, hold a null or have another length than most take
    no part. Components without variance are left out, so equal vectors or a table
    without any give no rows. Rows with a null or repeated id are kept as they are.
    """
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("values").cast("array<long>")).filter(
        "size(values) > 0 AND NOT exists(values, x -> x IS NULL)"
    )
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, sums = _sums(valid)
    if not n:
        return vectors.sparkSession.createDataFrame([], columns)
    centre, width = Centre(n, sums), len(sums)
    covariance = _covariance(valid, width, n, centre.centred)
    variances, axes = leading_eigenvectors(covariance, components)
    used = variances > LEAST_SHARE * np.trace(covariance)
    if not used.any():
        return vectors.sparkSession.createDataFrame([], columns)
    explained = variances[used] / np.trace(covariance)
    weights = vectors.sparkSession.sparkContext.broadcast(axes[:, used] / np.sqrt(variances[used]))

    def project(matrix: np.ndarray) -> np.ndarray:
        return centre.centred(matrix) @ weights.value

    error = float(np.abs(_covariance(valid, width, n, project) - np.eye(len(explained))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(explained)
        for ids, matrix in _matrices(batches, width):
            each = pa.array(np.repeat(np.arange(len(matrix)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(matrix))),
                    pa.array(np.full(len(each), n)),
                    centre.deviations(matrix).take(each),
                    pa.array(project(matrix).ravel()),
                    pa.array(np.tile(explained, len(matrix))),
                    pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return valid.mapInArrow(rows, columns)
