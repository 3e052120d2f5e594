"""Column names, labels and schema checks shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

LAN = "lan"
DUE_ID = "due_id"
DUE_DATE = "due_date"
CONTACT_ID = "contact_id"
CREATED_AT = "created_at"
TENOR = "due_level_tenor_type"
TYPE = "type"

# Tenor label that marks a pay-later-only instalment (compared exactly).
PL_ONLY = "PL only"

# Channel labels of a contact's `type` (compared exactly) and the gap column
# each one gets: call, message, field visit.
CALL, SMS, FIELD = "CALL", "SMS", "DISPOSITION"
CHANNEL_GAPS = {
    CALL: "time_since_last_call",
    SMS: "time_since_last_sms",
    FIELD: "time_since_last_disposition_event",
}
CONTACT_GAP = "time_since_last_contact"
DUE_GAP = "time_since_last_due"

# Contact outcome labels: reachability and response sentiment.
ANSWERED = "answered/contactable"
NOT_ANSWERED = "not answered/uncontactable"
SENTIMENTS = {
    "pos_response": "positive response",
    "neg_response": "negative response",
    "neu_response": "neutral response",
    "unknown_response": "unclassified_response_sentiment",
}

# The fourteen instalment measures averaged per loan, in output order.
DUE_MEASURES = [
    "mob_due",
    "pre_due_pos",
    "due_loan_count",
    "monthend_pos",
    "bounce_pos",
    "unresolved_pos",
    "current_bounce_pos",
    "current_unresolved_pos",
    "emi_amount_expected_retro",
    "bounce_tp3_pos",
    "bounce_tp5_pos",
    "current_monthend_pos",
    "proportion_of_payment",
    "credit_utilization",
]

# The five 0/1 flags whose share is taken per loan, in output order.
DUE_FLAGS = ["fl_bounce", "fl_unresolved", "fl_current_due", "fl_bounce_tp3", "fl_bounce_tp5"]

# Columns the dues rollup reads.
DUES_REQUIRED = [LAN, DUE_ID, DUE_DATE, TENOR, *DUE_MEASURES, *DUE_FLAGS]
# Columns the contact rollup reads (gaps are derived when absent).
CONTACTS_REQUIRED = [
    LAN,
    CONTACT_ID,
    CREATED_AT,
    TYPE,
    "contact_category",
    "response_sentiment",
    "call_duration",
]

DUES_FEATURE_COLUMNS = [
    "avg_duration_between_dues",
    "num_pl_streaks",
    "avg_pl_streak_length",
    "total_num_dues",
    *[f"avg_{m}" for m in DUE_MEASURES],
    *[f"prop_{f}" for f in DUE_FLAGS],
]

CONTACT_FEATURE_COLUMNS = [
    "call_count",
    "sms_count",
    "field_count",
    "total_contacts",
    "answered",
    "not_answered",
    *SENTIMENTS,
    "avg_time_between_calls",
    "avg_time_between_sms",
    "avg_time_between_field",
    "avg_time_between_all",
    "avg_call_duration",
    "call_frequency",
    "sms_frequency",
    "field_frequency",
    "is_message_only",
]

WINDOW_COLUMNS = ["window_key", "window_start", "window_end"]


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail early, naming every missing column, before any job runs."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
