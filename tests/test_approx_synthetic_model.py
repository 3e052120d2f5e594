"""Jobs whose result SQL cannot state exactly: approximate summaries checked
against exact counts, the generator against its own layout, the model for
sanity."""

import math

import pytest

from repayflow.plans import risk_model, training
from repayflow.plans.sql import load
from tests.compare import duck

GAPS_SQL = """
SELECT type, coalesce(time_since_last_call, time_since_last_sms, time_since_last_disposition_event) AS gap
FROM (
{sql}
) WHERE coalesce(time_since_last_call, time_since_last_sms, time_since_last_disposition_event) IS NOT NULL
"""


def test_gap_quantiles_within_rank_tolerance(spark, sf001):
    _, rows = duck(GAPS_SQL.format(sql=load("days_since_last_by_channel")), sf001)
    by_type = {}
    for t, g in rows:
        by_type.setdefault(t, []).append(g)
    got = {r["type"]: r for r in training.approx_contact_gap_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_type)
    for t, gaps in by_type.items():
        gaps.sort()
        n = len(gaps)
        assert got[t]["gaps"] == n
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = got[t][col]
            first = gaps.index(v) + 1
            last = n - gaps[::-1].index(v)
            target = math.ceil(p * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (t, col, v)


def test_distinct_loans_estimates(spark, sf001):
    _, exact = duck(load("window_row_counts"), sf001)
    contacted_sql = load("training_split_contacts")
    _, split = duck(contacted_sql, sf001)
    contacted = {}
    for r in split:
        if r[4] is not None:
            contacted.setdefault(r[0], set()).add(r[4])
    got = {r["window_key"]: r for r in training.approx_distinct_loans_by_window(spark, sf001).collect()}
    assert len(got) == 6
    for key, _start, _end, _dues, _contacts, loans in exact:
        assert abs(got[key]["loans_with_dues"] - loans) <= 0.05 * loans
        c = len(contacted.get(key, ()))
        assert abs(got[key]["loans_contacted"] - c) <= 0.05 * c


def test_risk_model_ranks_unseen_loans(spark, sf001):
    scored = risk_model.repayment_risk_model(spark, sf001)
    rows = scored.collect()
    assert rows and all(0.0 <= r["risk_score"] <= 1.0 for r in rows)
    assert {r["split"] for r in rows} == {"train", "test"}
    unseen = [r for r in rows if r["split"] == "test"]
    assert not {r["lan"] for r in unseen} & {r["lan"] for r in rows if r["split"] == "train"}
    for row in risk_model.evaluate_risk(scored).collect():
        own = [r for r in unseen if r["window_key"] == row["window_key"]]
        bad, good = ([r["risk_score"] for r in own if r["label"] == x] for x in (1, 0))
        assert (row["held_out_loans"], row["held_out_defaults"]) == (len(own), len(bad))
        if bad and good:
            wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
            assert abs(row["auc"] - wins / len(bad) / len(good)) < 1e-9
    bad, good = ([r["risk_score"] for r in unseen if r["label"] == x] for x in (1, 0))
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) > 0.55 * len(bad) * len(good)
