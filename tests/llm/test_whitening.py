"""Whitening of embeddings against full eigendecompositions and exact sums."""

from __future__ import annotations

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from orderlens.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 5, 30])
def test_counts_and_components_match_a_full_decomposition(size):
    rng = np.random.default_rng(size)
    for kind in range(6):
        root = rng.normal(size=(size, size)) * 10.0 ** rng.integers(-3, 4)
        values = np.sort(rng.random(size))[::-1]
        if kind == 1:
            values = np.round(values * 3)  # equal and zero eigenvalues
        if kind == 2:
            values = 1 + values * 1e-9  # eigenvalues close to each other
        turn = np.linalg.qr(root)[0]
        matrix = root @ root.T if kind == 0 else (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        true = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (true[0] * 1.1 + 1, *(true[1:] + true[:-1]) / 2):
            if np.abs(true - shift).min() > 1e-12 * (1 + abs(true[0])):
                assert whitening.eigenvalues_above(matrix, shift) == (true > shift).sum()
        found, vectors = whitening.leading_components(matrix, 16)
        assert len(found) == min(16, (true > 1e-11 * max(true[0], 1e-300)).sum())
        assert np.allclose(found, true[: len(found)], rtol=1e-9, atol=1e-12 * true[0])
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-7 if kind == 0 else 1e-9)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11 * max(true[0], 1e-300))


def _rows():
    rng = np.random.default_rng(8)
    turn = rng.normal(size=(20, 20))
    vectors = (rng.normal(size=(300, 20)) * np.linspace(3, 0.1, 20)) @ turn
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    rows += [(i % 7, rows[5][1], None) for i in range(400)]  # one vector many times, under repeated ids
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0] * 3, [1e30] * 20]
    return rows + [(1000 + i, v, "x") for i, v in enumerate(odd)] + [(None, rows[3][1], "x")]


def test_whitened_rows_match_a_direct_computation(spark):
    rows = _rows()
    schema = "vec_id bigint, embedding array<double>, x string"
    found = whitening.whiten(spark.createDataFrame(rows, schema).repartition(5), "vec_id", "embedding").collect()
    used = [(i, [floor(64 * c) + 1_000_000 for c in v]) for i, v, _ in rows[:700] + rows[-1:]]
    fit = sorted({tuple(x) for _, x in used})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    means = [Fraction(s, n) for s in sums]
    centred = {x: np.array([float(c - m) for c, m in zip(x, means)]) for x in fit}
    matrix = np.array(list(centred.values()))
    covariance = matrix.T @ matrix / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(found) == 16 * len(used)
    assert {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9
    by_row = {}
    for r in found:
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
        by_row.setdefault((r.vec_id, r.deviation), {})[r.component] = r.whitened
    for i, x in used:
        deviation = sum((n * c - s) ** 2 for c, s in zip(x, sums))
        own = np.array([by_row[i, deviation][k] for k in range(1, 17)])
        assert np.allclose(np.abs(own), np.abs(centred[tuple(x)] @ vectors / np.sqrt(values)), atol=1e-8)


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, []), (2, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]):
        found = whitening.whiten(spark.createDataFrame(rows, schema), "vec_id", "embedding")
        assert found.columns[:2] == ["vec_id", "component"]
        assert found.collect() == []


def test_deviations_beyond_64_bits_are_null():
    many = whitening.Whitening(10**11, [10**17, 10**17], np.ones(1), np.eye(2)[:1], 2.0)
    grid = np.array([[1_000_000, 1_000_000], [1_000_020, 1_000_000]])
    assert many.deviations(grid) == [0, None]
