"""Feature screening against counts over all pairs of loans."""

import pytest

from repayflow.plans.screening import screen_features


def test_screening_matches_counts_over_all_pairs(spark):
    rows = []
    for i in range(120):
        window = ("sep_23", "oct_23", "nov_23")[i % 3]
        value = None if i % 7 == 0 else float(i * 13 % 17)
        rows.append((window, int(i % 5 == 0), value, None if window == "sep_23" else i % 2))
    rows.append(("dec_23", 1, 3.0, None))
    df = spark.createDataFrame(rows, "window_key string, defaulted int, a double, b int")
    got = {(r["window_key"], r["feature"]): r for r in screen_features(df, ["a", "b"], "sep_23").collect()}
    assert len(got) == 8
    for (window, feature), r in got.items():
        at = 2 if feature == "a" else 3
        own = [x for x in rows if x[0] == window]
        values = [x[at] for x in own if x[at] is not None]
        first = [x[at] for x in rows if x[0] == "sep_23" and x[at] is not None]
        assert (r["loans"], r["filled"]) == (len(own), len(values))
        bad, good = ([x[at] for x in own if x[1] == d and x[at] is not None] for d in (1, 0))
        if bad and good:
            wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
            assert r["default_auc"] == pytest.approx(wins / len(bad) / len(good))
        else:
            assert r["default_auc"] is None
        if values and first:
            shares = [
                abs(sum(x <= v for x in values) / len(values) - sum(x <= v for x in first) / len(first))
                for v in values + first
            ]
            assert r["drift"] == pytest.approx(max(shares))
        else:
            assert r["drift"] is None


def test_no_rows_give_no_rows(spark):
    df = spark.createDataFrame([], "window_key string, defaulted int, a double")
    assert screen_features(df, ["a"], "sep_23").collect() == []
