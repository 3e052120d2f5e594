"""Physical-plan checks: no Python evaluation, pruned scans, bounded shuffles."""

import re

import pytest

from repayflow.operators import segments
from repayflow.plans import links, loan_features, training
from repayflow.session import SEGMENT_ROWS_CONF, materialize


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_contact_jobs_never_read_the_free_text_note(spark, sf0001):
    for job in (links.asof_forward, loan_features.contact_features, training.loan_window_features):
        for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan(job(spark, sf0001))):
            assert "label:" not in schema


def test_window_split_needs_no_shuffle(spark, sf0001):
    text = plan(training.training_split_dues(spark, sf0001).where("window_key = 'oct_23'"))
    # Only the snapshot dedup shuffles; the split itself is a projection.
    assert text.count("Exchange hashpartitioning") == 1


def test_channel_filter_reaches_the_scan(spark, sf0001):
    text = plan(training.channel_filter(spark, sf0001))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,CALL)]" in text


@pytest.mark.parametrize("job", [links.asof_forward, training.loan_window_features], ids=lambda j: j.__name__)
def test_slices_of_hot_loans_add_at_most_two_scans_of_a_table(spark, sf0001, job):
    def scans(slice_rows):
        spark.conf.set(SEGMENT_ROWS_CONF, slice_rows)
        text = plan(job(spark, sf0001))
        return {t: len(re.findall(rf"Location: [^\n]*{t}", text)) for t in ("loan_dues", "collection_contacts")}

    sliced_at = spark.conf.get(SEGMENT_ROWS_CONF)
    try:
        whole, sliced = scans("1000000"), scans("25")
    finally:
        spark.conf.set(SEGMENT_ROWS_CONF, sliced_at)
    for table, count in whole.items():
        assert count and sliced[table] <= count + 2


@pytest.mark.parametrize("job", [training.repayment_training_set, training.dues_features_by_window_no_lookahead, training.contact_features_by_window_no_lookahead], ids=lambda j: j.__name__)
def test_planning_neither_removes_repeated_rows_nor_splits_windows(spark, sf0001, job, monkeypatch):
    written = []
    monkeypatch.setattr(segments, "materialize", lambda df: written.append(plan(df)) or materialize(df))
    sliced_at = spark.conf.get(SEGMENT_ROWS_CONF)
    spark.conf.set(SEGMENT_ROWS_CONF, "1000000")
    try:
        job(spark, sf0001)
    finally:
        spark.conf.set(SEGMENT_ROWS_CONF, sliced_at)
    assert written and not any("window_" in text or "_id#" in text for text in written)


@pytest.mark.parametrize("job", [training.repayment_training_set, training.dues_features_by_window_no_lookahead, training.contact_features_by_window_no_lookahead], ids=lambda j: j.__name__)
def test_rows_are_copied_into_windows_after_their_shuffle(spark, sf0001, job):
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan(job(spark, sf0001)))
    assert any("_seg#" in keys for keys in shuffles)
    assert not any("window_key#" in keys and ("_seg#" in keys or "_id#" in keys) for keys in shuffles)


def test_contacts_are_sorted_before_they_are_copied_into_windows(spark, sf0001):
    sorts = re.findall(r"Sort \[([^\]]*)\]", plan(training.contact_features_by_window_no_lookahead(spark, sf0001)))
    assert any("created_at#" in order for order in sorts)
    assert not any("window_key#" in order for order in sorts)


def test_training_set_shuffles_a_loans_rows_once(spark, sf0001):
    sliced_at = spark.conf.get(SEGMENT_ROWS_CONF)
    spark.conf.set(SEGMENT_ROWS_CONF, "1000000")
    try:
        text = plan(training.repayment_training_set(spark, sf0001))
    finally:
        spark.conf.set(SEGMENT_ROWS_CONF, sliced_at)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    # Each due's snapshots, then dues and contacts by loan; neither repeated contacts nor features.
    assert shuffles and not any("window_key#" in keys or "contact_id#" in keys for keys in shuffles)


def test_training_set_finds_replaced_snapshots_among_ids_and_times(spark, sf0001):
    optimized = training.repayment_training_set(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    by_due = re.findall(r"Window \[lead\([^\n]*\], \[due_id#[^\n]*\n([^\n]*)", optimized)
    assert by_due and not any("pre_due_pos" in below for below in by_due)
