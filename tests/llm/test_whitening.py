"""Whitened components against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from repayflow.llm.whitening import embedding_components, fit, leading, whiten


def spectrum(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [np.linspace(90, 100, 120), 1e6 * 0.5 ** np.arange(120.0), np.r_[1e9, 1, 0.9, 0.8, np.full(116, 0.1)], np.r_[3, 2, np.zeros(118)], np.r_[5, 5, 5, 5, 5, np.ones(115)], np.ones(120), np.zeros(120)],
    ids=["flat", "falling", "one giant", "two directions", "ties", "round", "nothing"],
)
def test_leading_components_of_a_matrix(values):
    matrix, passes = spectrum(values), []

    def product(columns):
        passes.append(columns.shape[1])
        return matrix @ columns

    got, axes = leading(product, 120, 4)
    assert np.allclose(got, np.sort(values)[::-1][:4], rtol=1e-10, atol=1e-12 * values.max())
    assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-12)
    assert np.abs(matrix @ axes - axes * got).max() <= 1e-11 * max(values.max(), 1)
    assert len(passes) < 120


def brute(vectors, steps=256):
    x = np.floor(np.array(vectors, float) * steps)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    covariance = (once - sums / n).T @ (once - sums / n) / n
    e, v = np.linalg.eigh(covariance)
    e, v = e[::-1][:4], v[:, ::-1][:, :4]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ v / np.sqrt(e), e / np.trace(covariance)


def check(rows, ids, vectors):
    n, deviation, white, explained = brute(vectors)
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len(rows) == len(ids) * white.shape[1]
    for c in range(white.shape[1]):
        mine = np.array([got[i, c + 1].whitened for i in ids])
        assert min(np.abs(mine - white[:, c]).max(), np.abs(mine + white[:, c]).max()) < 1e-7
    for k, i in enumerate(ids):
        r = got[i, 1]
        assert (r.n, r.deviation) == (n, deviation[k]) and r.explained == pytest.approx(explained[0], rel=1e-9) and r.identity_error < 1e-9


def test_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    check(embedding_components(spark, sf001).collect(), [r.vec_id for r in rows], [r.embedding for r in rows])


def test_odd_rows(spark, tmp_path):
    random = np.random.default_rng(3)
    good = [(i, random.normal(size=6).tolist()) for i in range(60)] + [(100 + i, [0.5] * 6) for i in range(50)]
    bad = [(200, None), (201, []), (202, [None] * 6), (203, [float("nan")] * 6), (204, [float("inf")] * 6), (205, [1.0, 2.0]), (206, [1e300] * 6)]
    schema = "vec_id long, embedding array<double>, label int"
    spark.createDataFrame([(*r, 1) for r in good + bad], schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    check(embedding_components(spark, str(tmp_path)).collect(), [i for i, _ in good], [v for _, v in good])
    for name, rows in (("empty", bad[:4]), ("equal", [good[0], good[0]])):
        spark.createDataFrame([(*r, 1) for r in rows], schema).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert embedding_components(spark, f"{tmp_path}/{name}").count() == 0


def test_repeated_rows_extra_columns_and_distances_beyond_64_bits(spark):
    rows = [(1, [1e6, 0.0], "a"), (1, [1e6, 0.0], "b"), (None, [-1e9, 3.0], "c"), (2, [5.0, 5.0], "d")]
    vectors = spark.createDataFrame(rows, "deviation long, whitened array<double>, id string")
    model = fit(vectors, "whitened", components=2)
    got = whiten(vectors, model, "deviation", "whitened").toDF("key", "deviation", "whitened").collect()
    assert sorted(str(r.key) for r in got) == ["1", "1", "2", "None"]
    assert model.count == 3 and all(r.deviation is None for r in got)
