"""Promises, default curves, features as of a date, and the labelled training table."""

from __future__ import annotations

import functools

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repayflow.plans import loan_features, outcomes, training
from repayflow.plans.sql import load
from repayflow.session import SEGMENT_ROWS_CONF
from repayflow.sources import tables
from tests.compare import assert_matches
from tests.frames import CONTACT_SCHEMA, dues, ts


@pytest.mark.parametrize("job,key", [(outcomes.promise_to_pay_followup, ["contact_id"]), (outcomes.vintage_default_curves, ["vintage", "months_since"])])
def test_equals_reference_sql(spark, sf0001, job, key):
    assert assert_matches(job(spark, sf0001), load(job.__name__), sf0001, key) > 0


def test_after_the_last_arrival_nothing_is_missing(spark, sf0001):
    late = loan_features.loan_features_as_of(spark, sf0001, "2099-01-01").drop("as_of")
    assert_matches(late, load("loan_features_full_history"), sf0001, ["lan"])
    early = loan_features.loan_features_as_of(spark, sf0001)
    assert 0 < early.agg(F.sum("total_num_dues")).first()[0] < late.agg(F.sum("total_num_dues")).first()[0]


def test_training_set_sees_only_what_had_arrived(spark, sf0001, tmp_path):
    got = {(r.window_key, r.lan): r for r in training.repayment_training_set(spark, sf0001).collect()}
    assert len({k for k, _ in got}) == 6 and 0 < sum(r.defaulted for r in got.values()) < len(got) / 2
    # The first window again, from tables cut at its last day.
    end = F.lit("2024-09-04").cast("date")
    tables.read_dues(spark, sf0001).where(F.col("extracted_at").cast("date") <= end).write.parquet(f"{tmp_path}/loan_dues.parquet")
    tables.read_contacts(spark, sf0001).where(F.col("loaded_at").cast("date") <= end).write.parquet(f"{tmp_path}/collection_contacts.parquet")
    dues = {(r.window_key, r.lan): r for r in training.dues_features_by_window_no_lookahead(spark, str(tmp_path)).collect()}
    contacts = {(r.window_key, r.lan): r for r in training.contact_features_by_window_no_lookahead(spark, str(tmp_path)).collect()}
    first = {k: r for k, r in got.items() if k[0] == "sep_23"}
    assert first
    for k, r in first.items():
        for side, column in ((dues, "total_num_dues"), (dues, "num_pl_streaks"), (contacts, "total_contacts"), (contacts, "avg_time_between_all")):
            assert r[column] == (side[k][column] if k in side else None), (k, column)


def test_rollups_of_a_loan_meet_in_their_windows(spark):
    windows = {r.window_key: tuple(r) for r in training.training_windows(spark).collect()}
    keys = "window_key string, window_start date, window_end date, lan bigint"
    dues = spark.createDataFrame([(*windows["sep_23"], 1, 10), (*windows["oct_23"], 1, 11), (*windows["oct_23"], 4, 12)], f"{keys}, dues int")
    contacts = spark.createDataFrame([(*windows["oct_23"], 1, 20), (*windows["feb_24"], 2, None)], f"{keys}, contacts int")
    loans = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "lan bigint, outcome string")
    got = training.join_loans(loans, dues, contacts)
    assert got.columns == ["window_key", "window_start", "window_end", "lan", "dues", "contacts", "outcome"]
    assert {tuple(r) for r in got.collect()} == {
        (*windows["sep_23"], 1, 10, None, "a"), (*windows["oct_23"], 1, 11, 20, "a"), (*windows["feb_24"], 2, None, None, "b"),
    }


@pytest.mark.parametrize("slice_rows", ["1", "1000000"])
def test_a_later_snapshot_replaces_a_due_of_another_loan_or_date(spark, tmp_path, slice_rows):
    # Made-up snapshots: due 1 moves from loan 1 to loan 2 and back, due 2 changes its date, due 3 is
    # exported twice alike, due 4 loses its loan, due 5 is replaced within the windows' last month.
    snapshots = [
        (1, 1, "2023-10-01", 10.0, "2023-10-02"), (1, 2, "2023-10-01", 20.0, "2024-09-20"), (1, 1, "2023-10-01", 30.0, "2024-10-20"),
        (2, 1, "2023-11-01", 40.0, "2023-11-02"), (2, 1, "2022-01-01", 50.0, "2024-11-20"),
        (3, 3, "2024-03-01", 60.0, "2024-03-02"), (3, 3, "2024-03-01", 60.0, "2024-03-02"),
        (4, 3, "2024-03-05", 70.0, "2024-03-06"), (4, None, "2024-03-05", 80.0, "2024-12-20"),
        (5, 3, "2024-03-09", 90.0, "2024-03-10"), (5, 3, "2024-03-09", 100.0, "2025-01-20"),
    ]
    frames = [
        dues(spark, [(due, lan, date, "PL only", 1, pos)]).withColumn("extracted_at", F.lit(ts(exported)).cast("timestamp_ntz"))
        for due, lan, date, pos, exported in snapshots
    ]
    functools.reduce(DataFrame.union, frames).write.parquet(f"{tmp_path}/loan_dues.parquet")
    spark.createDataFrame([], f"{CONTACT_SCHEMA}, loaded_at timestamp_ntz").write.parquet(f"{tmp_path}/collection_contacts.parquet")
    outcomes_of = [(lan, None, None) for lan in (1, 2, 3)]
    spark.createDataFrame(outcomes_of, "lan bigint, default_date date, write_off_date date").write.parquet(f"{tmp_path}/loan_outcomes.parquet")

    # By hand: the last snapshot of each due that had arrived by a window's end, if the window holds its date.
    want = {}
    for r in training.training_windows(spark).collect():
        latest = {}
        for due, lan, date, pos, exported in sorted(snapshots, key=lambda s: s[4]):
            if exported <= str(r.window_end):
                latest[due] = (lan, date, pos)
        for lan, date, pos in latest.values():
            if lan and str(r.window_start) <= date <= str(r.window_end):
                want.setdefault((r.window_key, lan), []).append(pos)
    sliced_at = spark.conf.get(SEGMENT_ROWS_CONF)
    spark.conf.set(SEGMENT_ROWS_CONF, slice_rows)
    try:
        got = training.repayment_training_set(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(SEGMENT_ROWS_CONF, sliced_at)
    assert {(r.window_key, r.lan): (r.total_num_dues, r.avg_pre_due_pos) for r in got} == {
        k: (len(v), sum(v) / len(v)) for k, v in want.items()
    }
