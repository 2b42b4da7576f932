"""Whitened components against an eigenvalue decomposition on one machine."""

import math
import random

import numpy as np
import pytest

from retailstar.llm import whitening


def test_components_match_an_eigenvalue_decomposition(folder, spark):
    draw = random.Random(3)
    vectors = [[draw.gauss(0, 1 + (k == 2) + 2 * (k == 5)) for k in range(8)] for _ in range(300)]
    rows = list(enumerate(vectors + vectors[:1] * 200))
    odd = [None, [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [1.0], []]
    source = folder(embeddings=(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>"))
    got = whitening.embedding_components(spark, source).toPandas()

    grid = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    fit = np.unique(grid, axis=0)
    sums, n = fit.sum(axis=0), len(fit)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert set(got.n) == {n} and got.identity_error.max() < 1e-12
    assert len(got) == 4 * len(rows)
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (grid - sums / n) @ directions[:, :4] / np.sqrt(values[:4])
    assert np.allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-10)
    assert got.groupby("component").explained.first().tolist() == pytest.approx(list((values / values.sum())[:4]))
    assert all(d == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[i], sums)) for i, d in zip(got.vec_id, got.deviation))


def test_vectors_without_variance_have_no_whitened_place(spark):
    # The vector's own column shares its name with one of the result.
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [3.0, 2.0]), (4, None)], "n int, row array<double>")
    got = {(r.row.n, r.component): r for r in whitening.whiten(table, "row").collect()}
    assert len(got) == 6 and got[3, 1].whitened == -got[1, 1].whitened == pytest.approx(math.copysign(1, got[3, 1].whitened))
    assert all(got[i, 2].whitened is None and got[i, 2].explained == 0 for i in (1, 2, 3))
    assert [r.whitened for r in whitening.whiten(table.where("n = 1"), "row").collect()] == [None, None]
    assert whitening.whiten(table.where("n = 4"), "row").count() == 0
    assert whitening.whiten(table.where("false"), "row").count() == 0


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(2**40, np.array([0]), np.eye(1), np.ones(1), np.ones(1), 0.0)
    assert model.deviations(np.array([[0], [2**20]])) == [0, None]
