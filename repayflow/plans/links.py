"""Contacts linked to dues by time, and reports built on the links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.plans import core


def due_outcome_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The narrow lookup contacts link against: due, loan, date, outcome flags."""
    return core.current_dues(spark, folder).select("due_id", "lan", "due_date", "fl_bounce_tp3", "fl_bounce_tp5")


def _forward(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    contacts = core.current_contacts(spark, folder, ["contact_id", "lan", "created_at", *(extra or [])])
    return core.link_forward(contacts, due_outcome_lookup(spark, folder), hot_source=core.link_times(spark, folder))


def asof_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact with the loan's next due on or after it and its outcomes."""
    return _forward(spark, folder)


def asof_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact with the loan's due closest in time, the earlier on a tie."""
    contacts = core.current_contacts(spark, folder, ["contact_id", "lan", "created_at"])
    dues = core.current_dues(spark, folder).select("due_id", "lan", "due_date")
    return core.link_nearest(contacts, dues, hot_source=core.link_times(spark, folder))


def contacts_per_due(spark: SparkSession, folder: str) -> DataFrame:
    """Per current due: contacts whose forward due it is, and how many were calls."""
    linked = _forward(spark, folder, ["type"]).where(F.col("due_id").isNotNull())
    counts = linked.groupBy("due_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("type") == "CALL").alias("calls")
    )
    dues = core.current_dues(spark, folder).select("due_id", "lan", "due_date", "fl_bounce_tp3")
    return dues.join(counts, "due_id", "left").select(
        "due_id",
        "lan",
        "due_date",
        "fl_bounce_tp3",
        F.coalesce(F.col("contacts"), F.lit(0)).cast("long").alias("contacts"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
    )


def channel_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per contact channel: contacts, linked contacts, and the share whose next
    due was still bounced three days after falling due."""
    linked = _forward(spark, folder, ["type"])
    is_linked = F.col("due_id").isNotNull()
    out = linked.groupBy("type").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(is_linked).alias("linked"),
        F.count_if(is_linked & (F.col("fl_bounce_tp3") == 1)).alias("bounced_tp3"),
        F.count_if(is_linked & F.col("fl_bounce_tp3").isNotNull()).alias("_known"),
    )
    return out.select(
        "type",
        "contacts",
        "linked",
        "bounced_tp3",
        F.try_divide(F.col("bounced_tp3").cast("double"), F.col("_known").cast("double")).alias("tp3_rate"),
    )
