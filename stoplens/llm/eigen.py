"""Leading eigenvectors of a symmetric matrix that fits on one machine.

Householder reflections reduce the matrix to three diagonals. The number of its
eigenvalues below any point follows from the signs of a short recurrence (a Sturm
sequence), so each leading one is found by bisection. Inverse iteration gives
their vectors; those of close eigenvalues are kept at right angles explicitly.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues nearer to each other than this part of the largest count as one cluster.
CLUSTER = 1e-3

ITERATIONS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The main and the side diagonal of Q' `matrix` Q, and Q."""
    rest, size = np.array(matrix, float), len(matrix)
    turn = np.eye(size)
    for k in range(size - 2):
        column = rest[k + 1 :, k]
        length = np.linalg.norm(column)
        mirror = column.copy()
        mirror[0] += np.copysign(length, column[0])
        if not (norm := np.linalg.norm(mirror)):
            continue
        mirror /= norm
        rest[k + 1, k], rest[k + 2 :, k] = -np.copysign(length, column[0]), 0
        inner = rest[k + 1 :, k + 1 :]
        moved = inner @ mirror
        moved -= (moved @ mirror) * mirror
        inner -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return np.diagonal(rest).copy(), np.diagonal(rest, -1).copy(), turn


def count_below(main: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each of `points`: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).eps * (np.abs(main).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    below = np.zeros(len(points), int)
    term = np.ones(len(points))
    for value, squared in zip(main, np.append(0, side**2)):
        term = value - points - squared / term
        term[np.abs(term) < tiny] = -tiny
        below += term < 0
    return below


def largest_eigenvalues(main: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues, falling, bisected down to neighbouring floating-point numbers."""
    around = np.append(np.abs(side), 0) + np.append(0, np.abs(side))
    low = np.full(count, (main - around).min())
    high = np.full(count, (main + around).max())
    smaller = len(main) - 1 - np.arange(count)  # eigenvalues below the one looked for
    high += np.abs(high) * 1e-12 + np.finfo(float).tiny
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = count_below(main, side, middle) > smaller
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solved(main: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """x of (T - shift) x = `right`, by elimination with row exchanges; vanishing pivots become `tiny`."""
    size = len(main)
    pivots, first, second, values = [], [], [], list(right)
    diagonal, upper = main[0] - shift, side[0] if size > 1 else 0.0
    for i in range(size - 1):
        lower, next_diagonal, next_upper = side[i], main[i + 1] - shift, side[i + 1] if i + 2 < size else 0.0
        if abs(diagonal) >= abs(lower):
            pivot = diagonal if abs(diagonal) > tiny else tiny
            factor = lower / pivot
            pivots.append(pivot), first.append(upper), second.append(0.0)
            values[i + 1] -= factor * values[i]
            diagonal, upper = next_diagonal - factor * upper, next_upper
        else:
            factor = diagonal / lower
            pivots.append(lower), first.append(next_diagonal), second.append(next_upper)
            values[i], values[i + 1] = values[i + 1], values[i] - factor * values[i + 1]
            diagonal, upper = upper - factor * next_diagonal, -factor * next_upper
    pivots.append(diagonal if abs(diagonal) > tiny else tiny)
    out = np.zeros(size + 2)
    first.extend([0.0]), second.extend([0.0])
    for i in reversed(range(size)):
        out[i] = (values[i] - first[i] * out[i + 1] - second[i] * out[i + 2]) / pivots[i]
    return out[:size]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric `matrix`, falling, and their unit vectors as columns."""
    count = min(count, len(matrix))
    if not count:
        return np.empty(0), np.empty((len(matrix), 0))
    size = np.abs(matrix).max() or 1.0  # products of very large or small entries could overflow
    main, side, turn = tridiagonal(matrix / size)
    values = largest_eigenvalues(main, side, count)
    scale = np.abs(main).max() + np.abs(side).max(initial=0)
    tiny = np.finfo(float).eps * scale + np.finfo(float).tiny
    vectors = np.empty((len(matrix), count))
    random = np.random.default_rng(1)
    start = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * scale:
            start = k
        cluster = vectors[:, start:k]
        vector = random.standard_normal(len(matrix))
        for _ in range(ITERATIONS):
            vector = _solved(main, side, value, vector / np.linalg.norm(vector), tiny)
            vector /= np.linalg.norm(vector)
            for _ in range(2):  # once more for what rounding left
                vector -= cluster @ (cluster.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values * size, turn @ vectors
