"""Per-loan features over each loan's whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.operators.rollups import contact_rollup, dues_rollup
from repayflow.plans import core
from repayflow.schemas import (
    CHANNEL_GAPS,
    CONTACT_FEATURE_COLUMNS,
    CONTACT_GAP,
    DUE_FLAGS,
    DUE_GAP,
    DUE_MEASURES,
    DUES_FEATURE_COLUMNS,
)
from repayflow.sources import tables


def dues_features_of(
    current: DataFrame, streak_count: str = "streaks", hot_source: DataFrame | None = None
) -> DataFrame:
    """Dues rollup per non-null loan over current dues."""
    enriched = core.enrich_dues(core.check_dues(current), hot_source=hot_source)
    return dues_rollup(enriched.where(F.col("lan").isNotNull()), ["lan"], streak_count)


def contact_features_of(contacts: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """Contact rollup per non-null loan over distinct contacts."""
    gapped = core.ensure_gaps(core.check_contacts(contacts), hot_source=hot_source)
    return contact_rollup(gapped.where(F.col("lan").isNotNull()), ["lan"])


def dues_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: due cadence, pay-later streaks, balance means, flag shares."""
    return dues_features_of(core.current_dues(spark, folder), hot_source=core.due_times(spark, folder))


def dues_features_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The dues rollup with num_pl_streaks counting every due row of the loan."""
    return dues_features_of(
        core.current_dues(spark, folder), streak_count="rows", hot_source=core.due_times(spark, folder)
    )


def _dues_part(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return dues_features(spark, folder).select("lan", *columns)


def _plain_dues_part(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Rollup columns that read no gap or streak: the current dues are rolled up as they are."""
    current = core.check_dues(core.current_dues(spark, folder)).where(F.col("lan").isNotNull())
    unused = {c: F.lit(None).cast("long") for c in (DUE_GAP, "is_pl_streak_end", "current_pl_streak")}
    return dues_rollup(current.withColumns(unused), ["lan"]).select("lan", *columns)


def due_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: mean whole days between consecutive dues, number of dated dues."""
    return _dues_part(spark, folder, ["avg_duration_between_dues", "total_num_dues"])


def streak_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: number of pay-later streaks and their mean length."""
    return _dues_part(spark, folder, ["num_pl_streaks", "avg_pl_streak_length"])


def balance_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: the mean of each of the fourteen instalment measures."""
    return _plain_dues_part(spark, folder, [f"avg_{m}" for m in DUE_MEASURES])


def flag_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: the share of dues with each bounce and arrear flag set."""
    return _plain_dues_part(spark, folder, [f"prop_{f}" for f in DUE_FLAGS])


def contact_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: channel and outcome counts, mean gaps, call duration, shares."""
    return contact_features_of(
        core.current_contacts(spark, folder, core.CONTACT_ROLLUP_COLUMNS), hot_source=core.contact_times(spark, folder)
    )


def _contact_part(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Rollup columns that read no gap: the distinct contacts are rolled up as they are."""
    contacts = core.current_contacts(spark, folder, core.CONTACT_ROLLUP_COLUMNS)
    unused = {c: F.lit(None).cast("long") for c in (CONTACT_GAP, *CHANNEL_GAPS.values())}
    return contact_features_of(contacts.withColumns(unused)).select("lan", *columns)


def channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: call, message and field-visit contacts, and contacts with a channel."""
    return _contact_part(spark, folder, ["call_count", "sms_count", "field_count", "total_contacts"])


def reachability_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: answered and unanswered contacts."""
    return _contact_part(spark, folder, ["answered", "not_answered"])


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: contacts with each of the four response sentiments."""
    return _contact_part(spark, folder, ["pos_response", "neg_response", "neu_response", "unknown_response"])


def contact_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: mean whole days between contacts, overall and per channel, and mean call duration."""
    return contact_features(spark, folder).select(
        "lan",
        "avg_time_between_calls",
        "avg_time_between_sms",
        "avg_time_between_field",
        "avg_time_between_all",
        "avg_call_duration",
    )


def channel_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: shares of call, message and field-visit contacts."""
    return _contact_part(spark, folder, ["call_frequency", "sms_frequency", "field_frequency"])


def message_only_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: 1 when it was never called and never visited."""
    return _contact_part(spark, folder, ["is_message_only"])


def join_sides(dues_side: DataFrame, contact_side: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of a dues rollup and a contact rollup on ``keys``; a
    side without rows for a key is all null.  Both sides are aggregates
    already partitioned by ``keys``, so the join adds no shuffle."""
    joined = dues_side.join(contact_side, keys, "full_outer")
    return joined.select(*keys, *DUES_FEATURE_COLUMNS, *CONTACT_FEATURE_COLUMNS)


def loan_features_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per loan: its dues rollup beside its contact rollup."""
    return join_sides(dues_features(spark, folder), contact_features(spark, folder), ["lan"])


def loan_features_as_of(spark: SparkSession, folder: str, as_of: str = "2024-09-04") -> DataFrame:
    """The feature row of every loan as it would have been computed on ``as_of``.

    Only snapshots exported and contacts loaded up to that calendar date count,
    so the result never changes as later rows arrive.
    """
    day = F.lit(as_of).cast("date")
    dues = tables.read_dues(spark, folder).where(F.col("extracted_at").cast("date") <= day)
    contacts = tables.read_contacts(spark, folder).where(F.col("loaded_at").cast("date") <= day)
    contacts = core.distinct_contacts(contacts.select(*core.CONTACT_ROLLUP_COLUMNS))
    sides = join_sides(
        dues_features_of(core.latest_snapshot(dues), hot_source=dues.select("lan", "due_date", "due_id")),
        contact_features_of(contacts, hot_source=contacts.select("lan", "created_at", "contact_id")),
        ["lan"],
    )
    return sides.select(day.alias("as_of"), *sides.columns)
