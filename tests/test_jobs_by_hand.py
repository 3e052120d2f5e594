"""Whole jobs on small made-up tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from repayflow.plans import links, outcomes, upload_jobs
from repayflow.sources import tables


def at(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(text)


DUES = [
    # due_id, lan, due_date, extracted_at, tenor, fl_bounce_tp3
    (1, 1, "2024-01-10", "2024-02-01", "PL only", 0),
    (1, 1, "2024-01-10", "2024-03-01", "PL only", 1),  # the later snapshot counts
    (2, 1, "2024-02-10", "2024-03-01", "pl only", None),
    (3, 1, "2024-02-10", "2024-03-01", "PL only", 0),
    (4, 1, None, "2024-03-01", "PL only", 0),
    (5, 2, "2024-03-05", "2024-04-01", None, 0),
    (6, None, "2024-01-01", "2024-02-01", "PL only", 1),
]
CONTACTS = [
    # contact_id, lan, created_at, type, disp_outcome, disp_outcome_date
    (1, 1, "2024-01-01 09:00", "CALL", "PTP", "2024-01-03 00:00"),
    (2, 1, "2024-01-03 23:00", "SMS", "PAID", None),
    (2, 1, "2024-01-03 23:00", "SMS", "PAID", None),  # delivered twice
    (3, 1, "2024-01-10 00:00", "CALL", "PTP", "2024-01-11 00:00"),
    (4, 1, "2024-01-12 00:00", "CALL", "PAID", None),
    (5, 1, "2024-02-11 00:00", None, "PTP", "2024-09-01 00:00"),
    (6, 2, "2024-02-01 00:00", "SMS", "ptp", "2024-02-02 00:00"),
    (7, None, "2024-02-20 00:00", "SMS", "PTP", "2024-02-21 00:00"),
]
OUTCOMES = [(1, "2024-03-15", "2024-05-01"), (2, None, None), (9, "2024-01-01", None)]
UPLOADS = [
    # source_file, line_number, due_id, extracted_at, fl_bounce_tp3
    ("a.csv", 2, "1", "2024-03-01", "0"),  # as late as the table's row: the line wins
    ("a.csv", 3, "2", "2024-02-01", "1"),  # older than the table's row
    ("a.csv", 4, "77", "2024-02-01", "1"),
    ("b.csv", 2, "77", "2024-02-01", "0"),  # equally late: the greater file name wins
    ("b.csv", 3, "", "2024-02-01", "0"),
]


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("by-hand"))

    def write(name: str, rows: list[dict]) -> None:
        schema = tables.read_table(spark, sf0001, name).schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{base}/{name}.parquet")

    write("loan_dues", [{"due_id": i, "lan": lan, "due_date": at(d), "extracted_at": at(x), "due_level_tenor_type": t, "fl_bounce_tp3": b, "age": 30} for i, lan, d, x, t, b in DUES])
    write("collection_contacts", [
        {"contact_id": i, "lan": lan, "created_at": at(c), "loaded_at": at("2024-06-01"), "type": t, "disp_outcome": o, "disp_outcome_date": at(d)} for i, lan, c, t, o, d in CONTACTS
    ])
    write("loan_outcomes", [{"lan": lan, "default_date": at(d), "write_off_date": at(w)} for lan, d, w in OUTCOMES])
    write("due_uploads", [{"source_file": f, "line_number": n, "due_id": i, "extracted_at": x, "fl_bounce_tp3": b} for f, n, i, x, b in UPLOADS])
    return base


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_merged_uploads(spark, folder):
    got = rows(upload_jobs.merge_due_uploads(spark, folder), "due_id", "source", "fl_bounce_tp3", "age")
    assert got == {1: ("upload", 0, 30), 2: ("table", None, 30), 3: ("table", 0, 30), 4: ("table", 0, 30), 5: ("table", 0, 30), 6: ("table", 1, 30), 77: ("upload", 0, None)}


def test_contacts_and_outcomes_of_dues(spark, folder):
    # Contacts 1 to 3 lead to due 1, contact 4 to due 2, the smaller of two ids on one day.
    assert rows(links.contacts_per_due(spark, folder), "due_id", "contacts", "calls") == {1: (3, 2), 2: (1, 1), 3: (0, 0), 4: (0, 0), 5: (1, 0), 6: (0, 0)}
    got = rows(links.channel_outcome_rates(spark, folder), "type", "contacts", "linked", "bounced_tp3", "tp3_rate")
    assert got == {"CALL": (3, 3, 2, 1.0), "SMS": (3, 2, 1, 0.5), None: (1, 0, 0, None)}


def test_promises(spark, folder):
    # Promise 1 is kept late on its day; promise 3 is paid a day late; promise 5 is still open.
    got = rows(outcomes.promise_to_pay_followup(spark, folder), "contact_id", "paid_at", "kept")
    assert got == {1: (at("2024-01-03 23:00"), 1), 3: (None, 0), 5: (None, None)}


def test_default_curves(spark, folder):
    got = {(r.vintage.month, r.months_since): (r.loans, r.defaulted) for r in outcomes.vintage_default_curves(spark, folder).collect()}
    assert got == {(1, m): (1, int(m >= 2)) for m in range(18)} | {(3, m): (1, 0) for m in range(16)}
