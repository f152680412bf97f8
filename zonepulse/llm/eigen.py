"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, bisection on Sturm counts
finds its largest eigenvalues, and inverse iteration their vectors.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal ``q`` with ``matrix = q @ t @ q.T``."""
    a = np.array(matrix, float)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each ``x``, how many eigenvalues of the tridiagonal matrix are smaller."""
    square = np.append(0.0, off * off)
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) * 1e-3 + 1e-300
    pivot = np.ones_like(x)
    count = np.zeros(len(x), int)
    for d, s in zip(diagonal, square):
        pivot = d - x - s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisecting all their brackets together."""
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    rank = len(diagonal) - np.arange(count)
    low = np.full(count, (diagonal - reach).min() - 1e-300)
    high = np.full(count, (diagonal + reach).max() + 1e-300)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)
                  | (high - low <= _EPS / 2 * np.maximum(np.abs(low), np.abs(high)))):
            return middle
        above = count_below(diagonal, off, middle) < rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float,
                  right: np.ndarray) -> np.ndarray:
    """Solve ``(t - shift) x = right`` for a tridiagonal ``t``, swapping rows for stability."""
    size = len(diagonal)
    main, x = (diagonal - shift).tolist(), right.tolist()
    upper, second = [*off.tolist(), 0.0], [0.0] * size
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + 1e-300
    for i, low in enumerate(off.tolist()):
        if abs(low) > abs(main[i]):
            main[i], low = low, main[i]
            upper[i], main[i + 1] = main[i + 1], upper[i]
            second[i], upper[i + 1] = upper[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        ratio = low / (main[i] or tiny)
        main[i + 1] -= ratio * upper[i]
        upper[i + 1] -= ratio * second[i]
        x[i + 1] -= ratio * x[i]
    for i in reversed(range(size)):
        known = upper[i] * x[i + 1] if i + 1 < size else 0.0
        known += second[i] * x[i + 2] if i + 2 < size else 0.0
        x[i] = (x[i] - known) / (main[i] if abs(main[i]) > tiny else tiny)
    return np.array(x)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as rows.

    Inverse iteration alone lets the vectors of close eigenvalues run together,
    so each is kept orthogonal to the ones before it in its cluster.
    """
    size = len(matrix)
    count = min(count, size)
    if not count:
        return np.zeros(0), np.zeros((0, size))
    diagonal, off, q = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, count)
    norm = np.abs(diagonal).max() + np.abs(off).max(initial=0)
    rng = np.random.default_rng(0)
    vectors = np.zeros((count, size))
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * norm:
            first = i
        cluster = vectors[first:i]
        x = rng.standard_normal(size)
        for _ in range(5):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x))
            x /= np.abs(x).max()
            for _ in range(2):
                x -= cluster.T @ (cluster @ x)
        vectors[i] = x / np.linalg.norm(x)
    return values, vectors @ q.T
