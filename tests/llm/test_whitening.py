"""Whitened vectors against plain linear algebra, on vectors made up here."""

import numpy as np
import pytest

from goldleaf.llm import whitening

ODD = [None, [], [1.0, None, 2.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]


def frame(spark, vectors, kind="double"):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>, white string").repartition(4)


@pytest.mark.parametrize("scale", [1, 1e12])
def test_components_deviations_and_shares_are_exact(spark, scale):
    rnd = np.random.default_rng(5)
    x = (rnd.normal(size=(700, 4)) @ rnd.normal(size=(4, 4)) + 3) * scale
    vectors = [*x.tolist(), *ODD, x[0].tolist()]
    whole = [[int(np.floor(c * whitening.SCALE)) + whitening.SHIFT for c in v] for v in [*x.tolist(), x[0].tolist()]]
    n, sums = len(whole), [sum(c) for c in zip(*whole)]
    model = whitening.fit(frame(spark, vectors), components=3)
    assert (model.n, model.sums) == (n, sums)
    covariance = np.cov(np.array(whole, float).T, bias=True)
    values, turn = np.linalg.eigh(covariance)
    assert model.eigenvalues == pytest.approx(values[::-1][:3]) and model.trace == pytest.approx(values.sum())
    white = whitening.whiten(frame(spark, vectors), model)
    assert white.columns == ["vec_id", "embedding", "white"]
    got = {r.vec_id: r.white for r in white.collect()}
    assert sorted(got) == [*range(700), 700 + len(ODD)]
    expected = (np.array(whole, float) - np.array(sums) / n) @ turn[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    for (_, r), own, v in zip(sorted(got.items()), whole, expected, strict=True):
        assert int(r.deviation) == sum((n * c - s) ** 2 for c, s in zip(own, sums, strict=True))
        assert np.abs(r["values"]) == pytest.approx(np.abs(v), abs=1e-6)
    assert whitening.identity_error(white, 3) < 1e-6


def test_directions_without_variance_are_left_out(spark):
    flat = [[float(i), 2.0 * i, 5.0] for i in range(50)]
    model = whitening.fit(frame(spark, flat, "float"))
    assert len(model.eigenvalues) == 1
    assert whitening.identity_error(whitening.whiten(frame(spark, flat, "float"), model), 1) < 1e-9
    equal = whitening.fit(frame(spark, [[1.0, 2.0]] * 9))
    assert len(equal.eigenvalues) == 0
    assert [r.white["values"] for r in whitening.whiten(frame(spark, [[1.0, 2.0]] * 9), equal).collect()] == [[]] * 9


@pytest.mark.parametrize("vectors", [ODD[:5], []])
def test_tables_without_usable_vectors_give_no_rows(spark, vectors):
    rows = frame(spark, vectors)
    model = whitening.fit(rows)
    assert model.n == 0
    white = whitening.whiten(rows, model)
    assert white.count() == 0 and whitening.identity_error(white, 0) is None
