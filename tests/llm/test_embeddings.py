"""Whitening and hard-negative mining against plain NumPy over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.llm.hard_negatives import hard_negatives
from profitlens.llm.spectrum import eigenvalues_below, leading_eigenpairs
from profitlens.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, point string"


def made_up_vectors(length: int = 6) -> list[tuple]:
    """Vectors with copies, ties, missing and broken entries; ``point`` clashes with a name used inside."""
    rng = np.random.default_rng(3)
    rows = [(i, i % 3, [float(x) for x in np.round(rng.normal(size=length), 2)], "x") for i in range(300)]
    rows += [(i, i % 4, rows[7][2], None) for i in range(300, 420)]  # many copies of one vector
    rows += [(420, None, rows[0][2], "x"), (421, 1, None, "x"), (422, 1, [1.0] * (length - 1), "x")]
    rows += [(423, 1, [math.nan] + [1.0] * (length - 1), "x"), (424, 2, [math.inf] * length, "x"), (425, 0, [None] * length, "x")]
    return rows


def whole(rows: list[tuple], length: int) -> list[tuple]:
    return [r for r in rows if r[2] is not None and len(r[2]) == length and all(x is not None and math.isfinite(x) for x in r[2])]


def test_spectrum_equals_a_full_decomposition():
    rng = np.random.default_rng(5)
    for size, rows in ((1, 9), (5, 40), (12, 6), (30, 200)):
        values = rng.normal(size=(rows, size)) * rng.uniform(0.1, 50, size)
        matrix = np.cov(values.T, bias=True).reshape(size, size)
        want = np.linalg.eigvalsh(matrix)[::-1]
        got, vectors = leading_eigenpairs(matrix, 8)
        assert len(got) == min(8, size, rows - 1)
        assert np.allclose(got, want[: len(got)], rtol=1e-10)
        assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * got, atol=1e-10 * want[0])
        assert eigenvalues_below(matrix, want[0] / 2) == (want < want[0] / 2).sum()


def test_equal_eigenvalues_get_a_basis_of_their_space():
    got, vectors = leading_eigenpairs(np.diag([4.0, 4.0, 4.0, 1.0]), 4)
    assert np.allclose(got, [4, 4, 4, 1]) and np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)


def test_whitening_equals_numpy(spark):
    rows = made_up_vectors()
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA), 4).collect()
    kept = whole(rows, 6)
    x = np.floor(1024 * np.array([r[2] for r in kept], np.float32).astype(float)) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviation = {r[0]: int(((n * x[i] - sums) ** 2).sum()) for i, r in enumerate(kept)}
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    assert all(int(r.deviation) == deviation[r.vec_id] for r in got)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    place = {r[0]: i for i, r in enumerate(kept)}
    for component in range(1, 5):
        mine = {place[r.vec_id]: r.whitened for r in got if r.component == component}
        column = np.array([mine[i] for i in range(n)])
        assert min(np.abs(column - s * want[:, component - 1]).max() for s in (1, -1)) < 1e-9
        shares = {r.explained for r in got if r.component == component}
        assert len(shares) == 1 and math.isclose(shares.pop(), values[::-1][component - 1] / values.sum(), rel_tol=1e-9)


def test_nothing_to_whiten(spark):
    alike = [(i, 0, [1.0, 2.0], None) for i in range(5)]
    for rows in ([], alike, [(1, 0, None, None)]):
        assert whitened_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0


def plain_negatives(rows: list[tuple], anchors, positives: int, negatives: int, margin: tuple[int, int]) -> list[tuple]:
    held = [(r[0], r[1], np.floor(256 * np.array(r[2], np.float32).astype(float)).astype(int)) for r in rows if r[1] is not None]
    out = []
    for anchor, label, point in held:
        if not anchors(anchor):
            continue
        ranked = sorted((-int(point @ p), i, other) for i, other, p in held if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and margin[0] * -score <= 100 * -r[0] <= margin[1] * -score]
            out += [(anchor, positive, n, r[1], -score, -r[0]) for n, r in enumerate(fit[:negatives], start=1)]
    return sorted(out)


@pytest.mark.parametrize("tile_rows", [1 << 16, 40])
def test_negatives_equal_a_search_of_all_rows(spark, monkeypatch, tile_rows):
    monkeypatch.setattr("profitlens.llm.hard_negatives.TILE_ROWS", tile_rows)
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows + rows[::50], SCHEMA)  # exact copies of rows count once
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    want = plain_negatives(whole(rows, 6), lambda i: i % 10 == 0, 3, 4, (30, 90))
    assert want and sorted(map(tuple, got.collect())) == want


def test_no_negatives(spark):
    alone = [(0, 1, [1.0, 1.0], None), (1, 2, [1.0, 0.5], None)]
    for rows in ([], alone, [(1, None, [1.0], None)]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 0
