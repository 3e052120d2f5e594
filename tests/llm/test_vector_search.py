"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from repayflow.llm.vector_search import Search, _unit, embedding_neighbours, nearest, plant


def brute(rows, queries, k=5):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = []
    for q, v in queries:
        v = np.array(v, float)
        score = (vectors * v).sum(1) / (np.sqrt((vectors**2).sum(1)) * np.sqrt((v * v).sum()))
        order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != q][:k]
        out += [(q, n + 1, int(ids[i])) for n, i in enumerate(order)]
    return sorted(out)


def test_exact_search_over_several_shards(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(3).tolist()) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(2000, 2300)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] * 8), (None, rows[0][1]), (5004, [1.0, 2.0]), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as rank")
    got = nearest(vectors, vectors.where("vec_id % 50 = 0 and vec_id < 5000"), shard_rows=300).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == brute(rows, [r for r in rows if r[0] % 50 == 0])
    assert nearest(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("shard_rows", [10, 1000])
def test_ties_go_to_the_smallest_ids(spark, shard_rows):
    """The vectors are different orders of the same numbers, so all are as near to the query."""
    rng = np.random.default_rng(6)
    numbers = rng.normal(size=12)
    rows = [(i, rng.permutation(numbers).tolist()) for i in range(400, 0, -1)] + [(i, (-numbers).tolist()) for i in range(1000, 1300)]
    vectors = spark.createDataFrame([*rows, (0, [1.0] * 12), (2000, [2.0] * 12), (2001, [3.0] * 12)], "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id = 0"), neighbours=7, shard_rows=shard_rows).orderBy("rank").collect()
    cosine = numbers.sum() / np.sqrt(12 * (numbers**2).sum())
    tied = range(1, 6) if cosine > 0 else range(1000, 1005)
    assert [r.vec_id for r in got] == [2000, 2001, *tied]
    assert np.allclose([r.score for r in got], [1, 1, *[abs(cosine)] * 5], atol=1e-14)


def test_a_larger_factor_visits_less_and_still_finds_most():
    rng = np.random.default_rng(1)
    vectors = _unit(rng.normal(size=(4000, 6)))
    order, radius = plant(vectors)
    exact, fast = (Search(vectors[order], radius, vectors[:200], 5, f) for f in (1.0, 1.5))
    truth = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :5]
    assert all(set(order[p]) == set(t) for p, t in zip(exact.place, truth))
    assert fast.visited < exact.visited < 200 * 4000
    assert np.mean([len(set(order[p]) & set(t)) / 5 for p, t in zip(fast.place, truth)]) > 0.9


def test_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = sorted((r.query_id, r.rank, r.vec_id) for r in embedding_neighbours(spark, sf0001).collect())
    assert got == brute(rows, [r for r in rows if r[0] % 50 == 0])
