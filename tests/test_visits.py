"""Pairs of visited and unvisited loans: laws of a maximal pairing, and the whole job."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from repayflow.plans import visits
from repayflow.plans.training import repayment_training_set


@pytest.mark.parametrize("seed", range(3))
def test_pairs_are_near_and_none_is_left_out(spark, seed):
    """Made-up scores, many of them equal or exactly one caliper apart."""
    rng = random.Random(seed)
    score = lambda: rng.choice([rng.random(), rng.random() ** 3, rng.randint(0, 50) / 50, 0.3])
    rows = [(w, lan, int(rng.random() < 0.3), score()) for w in "ab" for lan in range(250)]
    pairs = visits.pair_loans(spark.createDataFrame(rows, "window_key string, lan long, visited int, score double")).collect()
    kind, scores = {(w, i): v for w, i, v, _ in rows}, {(w, i): s for w, i, _, s in rows}
    used = [(p.window_key, i) for p in pairs for i in (p.visited_lan, p.unvisited_lan)]
    assert len(used) == len(set(used)) and pairs
    near = lambda a, b: abs(a - b) <= visits.CALIPER + 1e-12
    for p in pairs:
        assert kind[p.window_key, p.visited_lan] == 1 and kind[p.window_key, p.unvisited_lan] == 0
        assert near(p.visited_score, p.unvisited_score) and p.visited_score == scores[p.window_key, p.visited_lan]
    left = [k for k in kind if k not in set(used)]
    assert not [(a, b) for a in left for b in left if a[0] == b[0] and kind[a] > kind[b] and abs(scores[a] - scores[b]) < visits.CALIPER - 2e-9]


def test_effect_on_the_training_table(spark, sf001):
    rows = repayment_training_set(spark, sf001).select("window_key", "defaulted", (F.coalesce("field_count", F.lit(0)) > 0).alias("v")).collect()
    got = visits.field_visit_effect(spark, sf001).collect()
    assert {r.window_key for r in got} == {r.window_key for r in rows} and len(got) == 6
    for r in got:
        mine = [x for x in rows if x.window_key == r.window_key]
        seen = [x.defaulted for x in mine if x.v]
        assert (r.visited, r.unvisited) == (len(seen), len(mine) - len(seen)) and r.visited_rate == pytest.approx(sum(seen) / len(seen))
        assert 0 < r.pairs <= min(r.visited, r.unvisited) and r.effect == pytest.approx(r.paired_visited_rate - r.paired_unvisited_rate)
