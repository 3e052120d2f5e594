"""Hand-worked cases: nulls, ties, boundaries, literal streak counts and joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from repayflow.operators.windows import split_by_windows, training_windows
from repayflow.plans import core
from repayflow.plans.loan_features import contact_features_of, dues_features_of
from repayflow.plans.sequences import gap_join_back
from repayflow.schemas import CHANNEL_GAPS
from tests import frames


@pytest.fixture(scope="module")
def dues(spark):
    return frames.dues(spark, frames.GOLDEN_DUES)


@pytest.fixture(scope="module")
def contacts(spark):
    return frames.contacts(spark, frames.GOLDEN_CONTACTS)


def by_id(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("slice_rows", [2, 2_000_000])
def test_due_sequence(spark, dues, slice_rows):
    spark.conf.set("spark.repayflow.segmentRows", str(slice_rows))
    try:
        got = by_id(core.enrich_dues(dues), "due_id")
    finally:
        spark.conf.set("spark.repayflow.segmentRows", "25")
    want = {1: (None, 1, 0), 2: (1, 2, 1), 3: (30, 0, 0), 4: (335, 1, 1), 5: (None, 1, 1), 6: (None, 0, 0)}
    for due_id, (gap, streak, end) in want.items():
        r = got[due_id]
        assert (r["time_since_last_due"], r["current_pl_streak"], r["is_pl_streak_end"]) == (gap, streak, end)


def test_due_windows(spark, dues):
    split = split_by_windows(dues, "due_date")
    got = {}
    for r in split.collect():
        got.setdefault(r["due_id"], set()).add(r["window_key"])
    every = {"sep_23", "oct_23", "nov_23", "dec_23", "jan_24", "feb_24"}
    assert 1 not in got
    assert got[2] == {"sep_23"}
    assert got[3] == {"sep_23", "oct_23"}
    assert got[4] == every
    assert got[5] == every - {"sep_23"}
    assert got[6] == {"sep_23", "oct_23", "nov_23"}


def test_dues_rollup(spark, dues):
    got = by_id(dues_features_of(dues), "lan")
    assert got[1]["avg_duration_between_dues"] == 122.0
    assert got[1]["num_pl_streaks"] == 2 and got[1]["avg_pl_streak_length"] == 1.5
    assert got[1]["total_num_dues"] == 4 and got[1]["avg_pre_due_pos"] == 300.0
    assert got[1]["prop_fl_bounce"] == pytest.approx(2 / 3)
    assert got[2]["avg_duration_between_dues"] is None and got[2]["num_pl_streaks"] == 1
    assert got[2]["avg_pre_due_pos"] is None and got[2]["prop_fl_bounce"] == 0.0
    assert got[3]["num_pl_streaks"] == 0 and got[3]["avg_pl_streak_length"] is None
    literal = by_id(dues_features_of(dues, streak_count="rows"), "lan")
    assert [literal[k]["num_pl_streaks"] for k in (1, 2, 3)] == [4, 1, 1]


@pytest.mark.parametrize("slice_rows", [2, 2_000_000])
def test_links_and_gaps(spark, dues, contacts, slice_rows):
    spark.conf.set("spark.repayflow.segmentRows", str(slice_rows))
    try:
        fwd = by_id(core.link_forward(contacts, dues), "contact_id")
        near = by_id(core.link_nearest(contacts, dues), "contact_id")
        gaps = by_id(core.add_gaps(contacts), "contact_id")
    finally:
        spark.conf.set("spark.repayflow.segmentRows", "25")
    assert [fwd[i]["due_id"] for i in range(1, 7)] == [2, 2, 3, 3, None, None]
    assert [near[i]["due_id"] for i in range(1, 7)] == [2, 2, 2, 2, 5, None]
    assert [gaps[i]["time_since_last_contact"] for i in range(1, 7)] == [None, 0, 0, 14, None, None]
    assert [gaps[i]["time_since_last_call"] for i in range(1, 7)] == [None, None, 0, None, None, None]


def test_contact_rollup(spark, contacts):
    got = by_id(contact_features_of(contacts), "lan")
    one = got[1]
    assert (one["call_count"], one["sms_count"], one["field_count"], one["total_contacts"]) == (2, 1, 1, 4)
    assert one["avg_time_between_all"] == pytest.approx(14 / 3) and one["avg_call_duration"] == 30.0
    assert (one["call_frequency"], one["sms_frequency"], one["field_frequency"]) == (0.5, 0.25, 0.25)
    assert one["is_message_only"] == 0
    assert got[2]["is_message_only"] == 1 and got[2]["sms_frequency"] == 1.0
    four = got[4]
    assert four["total_contacts"] == 0 and four["call_frequency"] == 0.0 and four["is_message_only"] == 1


def test_same_date_dues_tie_break(spark):
    dues = frames.dues(spark, [(7, 9, "2024-01-10T00:00:00", "PL only", 0, 1.0), (8, 9, "2024-01-10T00:00:00", "PL only", 1, 1.0)])
    contacts = frames.contacts(spark, [(1, 9, "2024-01-09T00:00:00", "CALL", 1.0), (2, 9, "2024-01-11T00:00:00", "CALL", 1.0)])
    fwd = by_id(core.link_forward(contacts, dues), "contact_id")
    near = by_id(core.link_nearest(contacts, dues), "contact_id")
    assert fwd[1]["due_id"] == 7 and near[2]["due_id"] == 8


def test_forward_link_keeps_null_flag(spark):
    dues = frames.dues(spark, [(1, 5, "2024-01-10T00:00:00", "PL only", 0, 1.0), (2, 5, "2024-02-10T00:00:00", "PL only", 0, 1.0)])
    dues = dues.withColumn("fl_bounce_tp3", F.when(F.col("due_id") == 2, 1))
    contacts = frames.contacts(spark, [(1, 5, "2024-01-01T00:00:00", "CALL", 1.0), (2, 5, None, "CALL", 1.0)])
    fwd = by_id(core.link_forward(contacts, dues), "contact_id")
    assert fwd[1]["due_id"] == 1 and fwd[1]["fl_bounce_tp3"] is None
    assert fwd[2]["due_id"] is None and fwd[2]["created_at"] is None


def test_link_suffixes_on_name_clash(spark, dues, contacts):
    linked = core.link_forward(contacts.withColumn("due_date", F.lit(None).cast("timestamp_ntz")), dues)
    assert "due_date_x" in linked.columns and "due_date_y" in linked.columns


def test_month_end_windows(spark):
    rows = training_windows(spark, "2023-01-31", 2, 1).orderBy("window_start").collect()
    assert [(r.window_key, str(r.window_start), str(r.window_end)) for r in rows] == [
        ("jan_23", "2023-01-31", "2023-02-27"),
        ("feb_23", "2023-02-28", "2023-03-27"),
    ]


def test_window_end_is_inclusive_to_the_last_second(spark):
    dues = frames.dues(spark, [(1, 1, "2024-09-04T23:59:59", "PL only", 0, 1.0), (2, 1, "2023-09-04T23:59:59", "PL only", 0, 1.0)])
    keys = {(r.due_id, r.window_key) for r in split_by_windows(dues, "due_date").collect()}
    assert (1, "sep_23") in keys and not any(d == 2 for d, _ in keys)


def test_gap_join_back_counts_the_rows_of_repeated_joins(spark):
    # Made-up contacts: several share an instant, some lack a time, a loan or a channel.
    days = ["2024-03-01T10:00:00", "2024-03-01T20:00:00", "2024-03-05T10:00:00"]
    rows = [(1, 7, 0, "CALL"), (2, 7, 0, "CALL"), (3, 7, 0, "SMS"), (4, 7, 1, "SMS"), (5, 7, 1, "SMS"), (6, 7, 2, "CALL")]
    rows += [(7, 7, 2, "SMS"), (8, 7, 2, "DISPOSITION"), (9, 7, 2, "DISPOSITION"), (10, 7, 2, None)]
    rows = [(i, lan, days[day], kind, 1.0) for i, lan, day, kind in rows]
    rows += [(11, 7, None, "CALL", 1.0), (12, None, days[0], "CALL", 1.0)]
    contacts = frames.contacts(spark, rows)

    whole_days = {(0, 1): 0, (0, 2): 4, (1, 2): 3}
    frame = [(i, lan, days.index(t) if t else None, kind) for i, lan, t, kind, _ in rows]
    for label in ("CALL", "SMS", "DISPOSITION"):
        own = sorted((r for r in frame if r[3] == label and r[1] and r[2] is not None), key=lambda r: (r[2], r[0]))
        gaps = [(r[2], None if i == 0 else whole_days.get((own[i - 1][2], r[2]), 0)) for i, r in enumerate(own)]
        frame = [(*r, g) for r in frame for g in ([g for t, g in gaps if r[1] and t == r[2]] or [None])]
    want = Counter((r[0], *r[4:]) for r in frame)

    got = gap_join_back(contacts).select("contact_id", *CHANNEL_GAPS.values(), "copies").collect()
    assert {tuple(r)[:4]: r["copies"] for r in got} == want and len(got) == len(want)
