"""Small hand-built frames for golden cases (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repayflow.schemas import DUE_FLAGS, DUE_MEASURES

DUE_SCHEMA = (
    "due_id bigint, lan bigint, due_date timestamp_ntz, due_level_tenor_type string, "
    + ", ".join(f"{m} {'int' if m in ('mob_due', 'due_loan_count') else 'double'}" for m in DUE_MEASURES)
    + ", "
    + ", ".join(f"{f} int" for f in DUE_FLAGS)
    + ", extracted_at timestamp_ntz"
)
CONTACT_SCHEMA = (
    "contact_id bigint, lan bigint, created_at timestamp_ntz, type string, contact_category string, "
    "response_sentiment string, call_duration double"
)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


def dues(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (due_id, lan, due_date, tenor, fl_bounce, pre_due_pos); other measures null."""
    full = []
    for due_id, lan, date, tenor, flag, pos in rows:
        measures = [None] * len(DUE_MEASURES)
        measures[DUE_MEASURES.index("pre_due_pos")] = pos
        flags = [flag, None, None, None, None]
        full.append((due_id, lan, ts(date), tenor, *measures, *flags, ts("2025-01-01T00:00:00")))
    return spark.createDataFrame(full, DUE_SCHEMA)


def contacts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (contact_id, lan, created_at, type, call_duration)."""
    return spark.createDataFrame(
        [(cid, lan, ts(t), typ, None, None, dur) for cid, lan, t, typ, dur in rows], CONTACT_SCHEMA
    )


# Fixture dues: a loan with a streak broken by an EMI due, a lone PL due and
# a due with a null tenor type.
GOLDEN_DUES = [
    (1, 1, "2023-09-04T00:00:00", "PL only", 1, 100.0),
    (2, 1, "2023-09-05T00:00:00", "PL only", 0, 200.0),
    (3, 1, "2023-10-05T00:00:00", "EMI only", None, None),
    (4, 1, "2024-09-04T00:00:00", "PL only", 1, 600.0),
    (5, 2, "2024-09-05T00:00:00", "PL only", None, None),
    (6, 3, "2023-12-01T00:00:00", None, 0, 50.0),
]

# Fixture contacts against those dues: first row, exact match, just after a
# due across midnight, equal distance, after the last due, no dues at all.
GOLDEN_CONTACTS = [
    (1, 1, "2023-09-04T23:00:00", "CALL", 60.0),
    (2, 1, "2023-09-05T00:00:00", "SMS", None),
    (3, 1, "2023-09-05T01:00:00", "CALL", 0.0),
    (4, 1, "2023-09-20T00:00:00", "DISPOSITION", 30.0),
    (5, 2, "2024-09-10T00:00:00", "SMS", None),
    (6, 4, "2023-09-01T00:00:00", None, None),
]
