"""Whitening against a dense eigendecomposition. All vectors are made up."""

import numpy as np
import pytest

from saldora.llm.whitening import main_axes, whitened


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string").repartition(3)


@pytest.mark.parametrize("rows,size,rank", [(400, 64, 64), (300, 20, 20), (50, 30, 3), (5, 12, 12)])
def test_equals_dense_decomposition(spark, rows, size, rank):
    random = np.random.default_rng(rows)
    vectors = (random.normal(size=(rows, rank)) * 0.95 ** np.arange(rank) @ random.normal(size=(rank, size))).astype("float32")
    odd = [None, [], [1.0] * (size - 1), [None] + [1.0] * (size - 1), [float("nan")] + [1.0] * (size - 1), [float("inf")] * size]
    got = whitened(table(spark, [*vectors.tolist(), vectors[0].tolist(), *odd])).toPandas()
    x = np.floor(vectors.astype(float) * 256)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / rows)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    wide = got.pivot(index="vec_id", columns="component", values="whitened")
    assert len(wide) == rows + 1 and np.allclose(np.abs(wide.to_numpy()[:rows]), np.abs(expected), atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:4] / values.sum())
    assert (got.n == rows).all() and got.identity_error.max() < 1e-9
    exact = [sum((rows * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert got[got.component == 1].sort_values("vec_id").deviation.astype(object).map(int).tolist()[:rows] == exact


def test_turns_end_early_for_wide_vectors(spark):
    """A few strong directions among 600 are found without spanning all of them."""
    random = np.random.default_rng(2)
    x = np.rint(random.normal(size=(900, 600)) * 10 + 1000 * random.normal(size=(900, 3)) @ random.normal(size=(3, 600))).astype(int)
    axes = main_axes(spark.createDataFrame([(row,) for row in x.tolist()], "x array<long>"), 3)
    assert np.allclose(axes.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:3], rtol=1e-10)


def test_equal_vectors_have_no_direction(spark):
    assert whitened(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitened(table(spark, [])).count() == 0 and whitened(table(spark, [None])).count() == 0
