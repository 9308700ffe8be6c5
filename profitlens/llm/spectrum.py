"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: A diagonal entry this many times the greatest other entry makes a stable pivot.
_PIVOT = 0.6404
_STEPS = 60


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie below ``shift``: as many as the shifted matrix has negative pivots in its LDL' form."""
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        others = np.abs(rest)
        np.fill_diagonal(others, 0)
        row, column = divmod(int(others.argmax()), len(rest))
        single = int(diagonal.argmax())
        if diagonal[single] >= _PIVOT * others[row, column]:
            if diagonal[single] == 0:
                break
            pivot = [single]
            below += int(rest[single, single] < 0)
        else:  # a pivot of two rows then has one negative eigenvalue
            pivot = [row, column]
            below += 1
        kept = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(kept, pivot)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return below


class _Interval(NamedTuple):
    """``low`` and ``high``, and how many eigenvalues lie below each."""

    low: float
    high: float
    under_low: int
    under_high: int


def _half(matrix: np.ndarray, held: _Interval, lesser: int) -> _Interval:
    """The half of an interval that holds the eigenvalue with ``lesser`` others before it."""
    middle = (held.low + held.high) / 2
    under = eigenvalues_below(matrix, middle)
    return held._replace(high=middle, under_high=under) if under > lesser else held._replace(low=middle, under_low=under)


def _improved(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """One step of inverse iteration, at right angles to the eigenvectors found so far."""
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        vector = np.linalg.solve(shifted, vector)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
        vector = np.linalg.solve(shifted + np.finfo(float).eps * np.abs(matrix).max() * np.eye(len(matrix)), vector)
    vector = vector / np.abs(vector).max()
    for _ in range(2):
        vector = vector - found.T @ (found @ vector)
    return vector / np.linalg.norm(vector)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` greatest eigenvalues that are above zero, falling, and their unit eigenvectors as rows.

    Counts of the eigenvalues below a shift narrow an interval until it holds one
    eigenvalue alone. Rayleigh quotient iteration started there converges
    cubically. If it ends outside the interval, this is narrowed further, so each
    value returned has the number that the counts give it. Eigenvalues equal to
    working precision share an interval, and any basis of their space is returned.
    """
    size = len(matrix)
    values, vectors = [], np.zeros((0, size))
    bound = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    close = 8 * size * np.finfo(float).eps * bound
    rank = size - eigenvalues_below(matrix, close) if bound else 0
    start = np.random.default_rng(0).normal(size=size)
    for number in range(1, min(most, rank) + 1):
        held = _Interval(close, bound + close, size - rank, size)
        while True:
            while held.under_high - held.under_low > 1 and held.high - held.low > close:
                held = _half(matrix, held, size - number)
            value = (held.low + held.high) / 2
            vector, error = start, np.inf
            for step in range(_STEPS):
                vector = _improved(matrix, value, vector, vectors)
                image = matrix @ vector
                quotient = float(vector @ image)
                before, error = error, float(np.linalg.norm(image - quotient * vector))
                if step >= 2:  # two steps of plain inverse iteration turn the vector to the nearest eigenvalue
                    value = quotient
                    if error >= before / 2 and error <= close:
                        break
            narrow = held.high - held.low <= close
            slack = close if narrow else 0.0
            if held.low - slack <= quotient <= held.high + slack and error <= close:
                break
            if narrow:
                raise ArithmeticError(f"eigenvector {number} did not converge: residual {error}")
            held = _half(matrix, held, size - number)
        values.append(quotient)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
