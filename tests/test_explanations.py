"""Risk reasons and feature restatements against the same figures worked out row by row."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from repayflow.plans.explanations import feature_restatements, repayment_risk_reasons
from repayflow.plans.risk_model import FEATURES, repayment_risk_model
from repayflow.plans.training import contact_features_by_window_no_lookahead, dues_features_by_window_no_lookahead, repayment_training_set


@pytest.fixture(scope="module")
def known(spark, sf001):
    return {(r.window_key, r.lan): r for r in repayment_training_set(spark, sf001).collect()}


def test_reasons(spark, sf001, known):
    scores = {(r.window_key, r.lan): r.risk_score for r in repayment_risk_model(spark, sf001).collect()}
    values = defaultdict(list)
    for (window, _), r in known.items():
        for f in FEATURES:
            if r[f] is not None:
                values[window, f].append(float(r[f]))
    typical = {k: sorted(v)[(len(v) - 1) // 2] for k, v in values.items()}
    rows = defaultdict(list)
    for r in repayment_risk_reasons(spark, sf001).orderBy("window_key", "lan", "reason").collect():
        assert r.probability == pytest.approx(scores[r.window_key, r.lan], abs=1e-9) and 0 < r.effect <= r.probability
        value = known[r.window_key, r.lan][r.feature]
        assert r.value == (None if value is None else float(value)) != r.typical_value == typical.get((r.window_key, r.feature))
        rows[r.window_key, r.lan].append((r.reason, -r.effect, r.feature))
    assert rows
    for reasons in rows.values():
        assert [n for n, _, _ in reasons] == list(range(1, len(reasons) + 1)) and len(reasons) <= 4
        assert [r[1:] for r in reasons] == sorted(r[1:] for r in reasons)


def test_effects_are_compiled(spark, sf001):
    """A function with a lambda would have each row's 42 effects interpreted."""
    text = repayment_risk_reasons(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(" in text and "lambda" not in text


def test_restatements(spark, sf001, known):
    settled = defaultdict(dict)
    for job in (dues_features_by_window_no_lookahead, contact_features_by_window_no_lookahead):
        for r in job(spark, sf001).collect():
            settled[r.window_key, r.lan] |= r.asDict()
    got = {(r.window_key, r.feature): r for r in feature_restatements(spark, sf001).collect()}
    assert len(got) == 6 * len(FEATURES) and any(r.changed for r in got.values())
    for (window, f), r in got.items():
        pairs = [(row[f], settled[k].get(f)) for k, row in known.items() if k[0] == window]
        moves = [b - a if abs(b - a) >= 1e-6 else 0 for a, b in pairs if a is not None and b is not None]
        assert (r.loans, r.appeared, r.vanished) == (len(pairs), sum(a is None and b is not None for a, b in pairs), sum(b is None and a is not None for a, b in pairs))
        assert r.changed == sum(m != 0 for m in moves)
        assert r.mean_change == (pytest.approx(math.fsum(moves) / len(moves), abs=1e-9) if moves else None)
