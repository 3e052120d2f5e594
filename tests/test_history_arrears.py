"""Export history, contact attribution, arrears states and survival: reference SQL, laws and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from repayflow.plans import arrears, attribution, core, history
from repayflow.plans.sql import load
from repayflow.sources import tables
from tests.compare import assert_matches

JOBS = [
    (history.due_value_periods, ["due_id", "valid_from"]),
    (attribution.bounce_contact_attribution, ["due_id", "type"]),
    (arrears.default_survival, ["bureau_bucket", "days"]),
    (arrears.arrears_transitions, ["months_ahead", "from_state", "to_state"]),
]


@pytest.mark.parametrize("job,key", JOBS, ids=lambda j: getattr(j, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_reference_sql(spark, folder, job, key):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if os.path.exists(path):
        assert assert_matches(job(spark, path), load(job.__name__), path, key) > 0


def test_history_gives_back_every_past_export(spark, sf0001):
    periods = history.due_value_periods(spark, sf0001)
    raw = tables.read_dues(spark, sf0001)
    for moment in ("2023-09-01", "2024-06-15 12:00:00", "2099-01-01"):
        then = core.latest_snapshot(raw.where(F.col("extracted_at") <= F.lit(moment).cast("timestamp_ntz"))).drop("extracted_at")
        got = history.exported_at(periods, moment).select(then.columns)
        assert got.count() == then.count() and got.exceptAll(then).isEmpty()


def test_values_that_return_start_a_new_period(spark):
    nan = float("nan")
    rows = [(1, 1, nan, "a"), (1, 2, nan, "a"), (1, 2, nan, "a"), (1, 3, None, "a"), (1, 4, None, "a"), (1, 5, nan, "a"), (2, 9, 1.0, None)]
    snaps = spark.createDataFrame([(i, dt.datetime(2024, 1, d), x, t) for i, d, x, t in rows], "due_id long, extracted_at timestamp_ntz, x double, t string")
    got = [(r.due_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshots, str(r.x)) for r in history.value_periods(snaps).orderBy("due_id", "valid_from").collect()]
    assert got == [(1, 1, 3, 2, "nan"), (1, 3, 5, 2, "None"), (1, 5, None, 1, "nan"), (2, 9, None, 1, "1.0")]


def test_credit_by_hand(spark):
    day = lambda d, h=0: dt.datetime(2024, 3, d, h)
    dues = spark.createDataFrame([(1, 7, day(20), 1), (2, 7, None, 0), (3, None, day(20), 0)], "due_id long, lan long, due_date timestamp_ntz, fl_bounce_tp3 int")
    seen = [(1, 7, day(20), "CALL"), (2, 7, day(13), "SMS"), (3, 7, day(6), None), (4, 7, day(5, 23), "CALL"), (5, 7, day(20, 1), "CALL"), (6, 8, day(19), "CALL"), (7, 7, day(13), "SMS")]
    contacts = spark.createDataFrame(seen, "contact_id long, lan long, created_at timestamp_ntz, type string")
    got = {r.type: (r.contacts, r.credit) for r in attribution.attribute(dues, contacts).collect()}
    assert got == {"CALL": (1, pytest.approx(1 / 2.25)), "SMS": (2, pytest.approx(1 / 2.25)), None: (1, pytest.approx(0.25 / 2.25))}


def test_states_by_hand(spark):
    due = lambda lan, m, u=0, b=0, failed=None: (lan, dt.datetime(2024, m, 9), u, b, failed)
    rows = [due(1, 1), due(1, 3, b=1), due(2, 1, u=1), due(2, 1), due(3, 2, failed=dt.date(2024, 4, 30)), due(4, 5, u=None)]
    dues = spark.createDataFrame(rows, "lan long, due_date timestamp_ntz, fl_unresolved int, fl_bounce int, failed date")
    got: dict[int, str] = {}
    for r in arrears.monthly_states(dues).orderBy("lan", "month").collect():
        got[r.lan] = got.get(r.lan, "") + r.state[0]
    assert got == {1: "ccbee", 2: "uuuuu", 3: "cedd", 4: "c"}
