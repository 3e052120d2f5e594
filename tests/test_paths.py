"""Common contact paths against an enumeration of all subsequences."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from repayflow.operators.windows import training_windows
from repayflow.plans.paths import LETTERS, common_paths, contact_paths_before_default
from repayflow.plans.training import repayment_training_set
from repayflow.sources import tables


def brute(cases: list[tuple[str, int]], share: float, least: int) -> dict[str, tuple]:
    """``cases`` are histories with their outcome."""
    total, bad = Counter(len(h) for h, _ in cases), Counter()
    for h, d in cases:
        bad[len(h)] += d
    contain = defaultdict(lambda: [0, 0, 0.0])
    for h, d in cases:
        paths = {""}
        for c in h:
            paths |= {p + c for p in paths}
        for p in paths - {""}:
            contain[p] = [a + b for a, b in zip(contain[p], (1, d, bad[len(h)] / total[len(h)]))]
    names = {v: k for k, v in LETTERS.items()}
    least = max(least, share * sum(bad.values()))
    return {" > ".join(names[c] for c in p): tuple(v) for p, v in contain.items() if v[1] >= least}


def check(rows, want):
    got = {r.path: (r.cases, r.defaults, r.expected) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for path, values in want.items():
        assert got[path] == pytest.approx(values)
    assert all(r.lift == pytest.approx(r.defaults / r.expected) for r in rows)


def test_paths_by_enumeration(spark):
    histories = [("CSC", 1), ("CSC", 0), ("SCS", 1), ("", 1), ("CCCC", 0), ("D", 1), ("DC", 0), ("SSC", 1)] * 3
    check(common_paths(spark.createDataFrame(histories, "history string, defaulted int"), 0.3, 2).collect(), brute(histories, 0.3, 2))
    assert common_paths(spark.createDataFrame([], "history string, defaulted int")).count() == 0


def test_table(spark, sf001):
    cases = {(r.window_key, r.lan): r.defaulted for r in repayment_training_set(spark, sf001).collect()}
    ends = {r.window_key: r.window_end for r in training_windows(spark).collect()}
    contacts = {r.contact_id: r for r in tables.read_contacts(spark, sf001).collect() if r.type in LETTERS and r.created_at}
    seen = defaultdict(list)
    for r in sorted(contacts.values(), key=lambda r: (r.created_at, r.contact_id)):
        for key, end in ends.items():
            if (key, r.lan) in cases and r.loaded_at.date() <= end and dt.timedelta(0) <= end - r.created_at.date() <= dt.timedelta(89):
                seen[key, r.lan].append(LETTERS[r.type])
    want = brute([("".join(seen[k]), d) for k, d in cases.items()], 0.05, 10)
    assert want
    check(contact_paths_before_default(spark, sf001).collect(), want)
