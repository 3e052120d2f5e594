"""Figures from daily summaries against those from the contacts themselves."""

from __future__ import annotations

import bisect
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from repayflow.plans.contact_summaries import contact_gap_sketches, summarize
from repayflow.plans.sequences import days_since_last_by_channel
from repayflow.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_every_period(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    gaps = {r.contact_id: next((v for k, v in r.asDict().items() if k.startswith("time_since_last") and v is not None), None) for r in days_since_last_by_channel(spark, path).collect()}
    months = defaultdict(list)
    for r in tables.read_contacts(spark, path).select("contact_id", "lan", "created_at", "type").distinct().collect():
        if r.created_at and r.type in ("CALL", "SMS", "DISPOSITION"):
            months[r.type, r.created_at.year * 12 + r.created_at.month].append((r.lan, gaps.get(r.contact_id)))
    first, last = min(m for _, m in months), max(m for _, m in months)
    got = {(r.type, r.period_start.year * 12 + r.period_start.month, r.period_end.year * 12 + r.period_end.month): r for r in contact_gap_sketches(spark, path).collect()}
    expected = 0
    for kind in ("CALL", "SMS", "DISPOSITION"):
        for start in range(first, last + 1):
            rows = []
            for end in range(start, last + 1):
                rows += months[kind, end]
                if not rows:
                    continue
                expected += 1
                r = got[kind, start, end]
                loans, own = len({lan for lan, _ in rows if lan is not None}), sorted(g for _, g in rows if g is not None)
                assert r.contacts == len(rows) and r.gaps == len(own) and abs(r.loans - loans) <= 0.05 * loans
                for p, q in ((0.5, r.q50), (0.9, r.q90)):
                    assert (q is None) == (not own)
                    assert q is None or bisect.bisect_left(own, q) < math.ceil(p * len(own)) <= bisect.bisect_right(own, q)
    assert expected == len(got)


def test_one_summary_per_day_and_channel(spark, sf0001):
    contacts = tables.read_contacts(spark, sf0001).withColumns({f"time_since_last_{n}": F.lit(None).cast("long") for n in ("call", "sms", "disposition_event")})
    daily = summarize(contacts)
    assert daily.count() == daily.select("day", "type").distinct().count()
