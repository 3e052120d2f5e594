"""Shared steps of the jobs: current dues and contacts, enrichment, links.

These are DataFrame -> DataFrame functions; the named jobs in the sibling
modules read tables and chain them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow import session
from repayflow.operators.asof import asof_join, row_places
from repayflow.operators.dedup import latest_per_key
from repayflow.operators.sequences import (
    add_contact_gaps,
    add_due_sequence,
    add_group_contact_gaps,
    group_contact_gaps,
)
from repayflow.schemas import (
    CHANNEL_GAPS,
    CONTACT_GAP,
    CONTACTS_REQUIRED,
    DUES_REQUIRED,
    require_columns,
)
from repayflow.sources import tables

# Forward-link payload: the due and its 3- and 5-day bounce outcomes.
LINK_COLUMNS = ["due_id", "due_date", "fl_bounce_tp3", "fl_bounce_tp5"]


def latest_snapshot(dues: DataFrame) -> DataFrame:
    """Current dues: per due_id, the snapshot with the greatest extracted_at."""
    return latest_per_key(dues, ["due_id"], [F.col("extracted_at").desc_nulls_last()])


# Columns the contact rollup reads.
CONTACT_ROLLUP_COLUMNS = CONTACTS_REQUIRED


def distinct_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with repeated deliveries (same contact_id) removed.

    Repeated deliveries are identical copies, so a plain ``distinct`` over
    the needed columns is the same as keeping one row per contact_id, and it
    runs as a hash aggregate with map-side combining."""
    if "contact_id" not in contacts.columns:
        raise ValueError("contacts need contact_id to stay distinct")
    return contacts.distinct()


def current_dues(spark: SparkSession, folder: str) -> DataFrame:
    return latest_snapshot(tables.read_dues(spark, folder))


def current_contacts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct contacts, projected to ``columns`` (all when None) before the
    dedup so that wide free text never enters the shuffle unless asked for."""
    raw = tables.read_contacts(spark, folder)
    if columns is not None:
        raw = raw.select(*dict.fromkeys(["contact_id", *columns]))
    return distinct_contacts(raw)


def due_times(spark: SparkSession, folder: str) -> DataFrame:
    """Loan, due date and id of every raw snapshot: a cheap upper bound of each
    loan's current dues, used only to decide which loans to slice, and where."""
    return tables.read_dues(spark, folder).select("lan", "due_date", "due_id")


def contact_times(spark: SparkSession, folder: str) -> DataFrame:
    """Loan, time and id of every raw contact delivery (see ``due_times``)."""
    return tables.read_contacts(spark, folder).select("lan", "created_at", "contact_id")


def link_places(contacts: DataFrame, dues: DataFrame) -> DataFrame:
    """The places of contacts and dues in the as-of union of both."""
    return row_places(contacts, dues, ["lan"], ["created_at", "contact_id"], ["due_date", "due_id"])


def link_times(spark: SparkSession, folder: str) -> DataFrame:
    """Raw contact and due times per loan, the size of an as-of union."""
    return link_places(contact_times(spark, folder), due_times(spark, folder))


@dataclass(frozen=True)
class HotSources:
    """Cheap per-loan row sources for the hot-loan checks of one pipeline."""

    dues: DataFrame | None = None
    contacts: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "HotSources":
        return cls(due_times(spark, folder), contact_times(spark, folder))

    @classmethod
    def of_frames(cls, dues: DataFrame, contacts: DataFrame) -> "HotSources":
        """Sources taken from a pipeline's inputs, so that the checks of
        later steps refer back to the inputs and not to earlier steps."""
        return cls(dues.select("lan", "due_date", "due_id"), contacts.select("lan", "created_at", "contact_id"))


def enrich_dues(
    dues: DataFrame, keys=("lan",), hot_source: DataFrame | None = None, split=None, all_keyed: bool = False
) -> DataFrame:
    """Dues plus whole-day gap and pay-later streak columns, per key; ``split`` copies
    them into the groups that the other keys name, ``all_keyed`` says that none lacks a loan."""
    require_columns(dues, ["lan", "due_id", "due_date", "due_level_tenor_type"], "dues")
    return add_due_sequence(
        dues,
        keys=keys,
        rows_per_segment=session.segment_rows(dues.sparkSession),
        hot_source=hot_source,
        split=split,
        all_keyed=all_keyed,
    )


def add_gaps(contacts: DataFrame, keys=("lan",), hot_source: DataFrame | None = None) -> DataFrame:
    """Contacts plus the overall and per-channel whole-day gaps, per key."""
    require_columns(contacts, ["lan", "contact_id", "created_at", "type"], "contacts")
    return add_contact_gaps(
        contacts, keys=keys, rows_per_segment=session.segment_rows(contacts.sparkSession), hot_source=hot_source
    )


def add_group_gaps(contacts: DataFrame, groups, hot_source: DataFrame | None = None) -> DataFrame:
    """Contacts copied into the groups that hold them, plus the gaps within each group."""
    require_columns(contacts, ["lan", "contact_id", "created_at", "type"], "contacts")
    return add_group_contact_gaps(
        contacts, groups, rows_per_segment=session.segment_rows(contacts.sparkSession), hot_source=hot_source
    )


def group_gaps_by_loan(contacts: DataFrame, groups, merge, hot_source: DataFrame | None = None) -> list[DataFrame]:
    """``add_group_gaps`` for rows that are summed per loan next: ordinary loans in the first
    frame, those cut into slices, if any, in a second.  ``merge`` removes repeated deliveries
    once a loan's rows are together."""
    require_columns(contacts, ["lan", "contact_id", "created_at", "type"], "contacts")
    return group_contact_gaps(
        contacts,
        groups,
        apart=True,
        rows_per_segment=session.segment_rows(contacts.sparkSession),
        hot_source=hot_source,
        merge=merge,
    )


def ensure_gaps(contacts: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """Uses gap columns a source already brings, else derives all four."""
    needed = [CONTACT_GAP, *CHANNEL_GAPS.values()]
    if all(c in contacts.columns for c in needed):
        return contacts
    return add_gaps(contacts.drop(*[c for c in needed if c in contacts.columns]), hot_source=hot_source)


def link_forward(
    contacts: DataFrame, dues: DataFrame, payload=LINK_COLUMNS, hot_source: DataFrame | None = None
) -> DataFrame:
    """Each contact with the same loan's next due at or after it (and that
    due's outcome flags); null when there is none."""
    return asof_join(
        contacts,
        dues,
        by=["lan"],
        left_on="created_at",
        right_on="due_date",
        left_tie="contact_id",
        right_tie="due_id",
        direction="forward",
        right_columns=list(payload),
        rows_per_segment=session.segment_rows(contacts.sparkSession),
        hot_source=hot_source,
    )


def link_nearest(
    contacts: DataFrame, dues: DataFrame, payload=("due_id", "due_date"), hot_source: DataFrame | None = None
) -> DataFrame:
    """Each contact with the same loan's due closest in time (earlier on a tie)."""
    return asof_join(
        contacts,
        dues,
        by=["lan"],
        left_on="created_at",
        right_on="due_date",
        left_tie="contact_id",
        right_tie="due_id",
        direction="nearest",
        right_columns=list(payload),
        rows_per_segment=session.segment_rows(contacts.sparkSession),
        hot_source=hot_source,
    )


def check_dues(dues: DataFrame) -> DataFrame:
    require_columns(dues, DUES_REQUIRED, "dues")
    return dues


def check_contacts(contacts: DataFrame) -> DataFrame:
    require_columns(contacts, CONTACTS_REQUIRED, "contacts")
    return contacts
