"""Per-row sequence features of dues and contacts, and ordered timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.functions.expressions import indicator
from repayflow.operators.ordering import with_positions
from repayflow.plans import core
from repayflow.schemas import CHANNEL_GAPS, PL_ONLY


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    dues = core.current_dues(spark, folder).select("due_id", "lan", "due_date", "due_level_tenor_type")
    return core.enrich_dues(dues, hot_source=core.due_times(spark, folder))


def days_since_last_due(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days since the same loan's previous due, for every current due."""
    return _enriched(spark, folder).select("due_id", "lan", "due_date", "time_since_last_due")


def pl_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """1 on dues whose tenor type is exactly 'PL only', else 0."""
    dues = core.current_dues(spark, folder)
    return dues.select(
        "due_id", "lan", "due_level_tenor_type", indicator(F.col("due_level_tenor_type") == PL_ONLY).alias("is_pl")
    )


def streak_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers the runs of pay-later and other dues within each loan."""
    return _enriched(spark, folder).select("due_id", "lan", "is_pl", "streak_id")


def current_pl_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each due within its current pay-later streak (0 off-streak)."""
    return _enriched(spark, folder).select("due_id", "lan", "current_pl_streak")


def pl_streak_end(spark: SparkSession, folder: str) -> DataFrame:
    """1 on the due that closes a pay-later streak."""
    return _enriched(spark, folder).select("due_id", "lan", "is_pl_streak_end")


def streak_features(spark: SparkSession, folder: str) -> DataFrame:
    """Streak position and streak-end flag on every due."""
    return _enriched(spark, folder).select(
        "due_id", "lan", "due_date", "due_level_tenor_type", "current_pl_streak", "is_pl_streak_end"
    )


def enriched_dues(spark: SparkSession, folder: str) -> DataFrame:
    """Dues with the whole-day gap and the streak features the rollups read."""
    return _enriched(spark, folder).select(
        "due_id",
        "lan",
        "due_date",
        "due_level_tenor_type",
        "time_since_last_due",
        "current_pl_streak",
        "is_pl_streak_end",
    )


def _gapped(spark: SparkSession, folder: str) -> DataFrame:
    contacts = core.current_contacts(spark, folder, ["contact_id", "lan", "created_at", "type"])
    return core.add_gaps(contacts, hot_source=core.contact_times(spark, folder))


def days_since_last_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days since the same loan's previous contact of any channel."""
    return _gapped(spark, folder).select("contact_id", "lan", "created_at", "time_since_last_contact")


def days_since_last_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days since the loan's previous contact of the same channel."""
    return _gapped(spark, folder).select("contact_id", "lan", "created_at", "type", *CHANNEL_GAPS.values())


def enriched_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts with the nearest due and the four whole-day gap columns."""
    contacts = core.current_contacts(spark, folder, ["contact_id", "lan", "created_at", "type"])
    dues = core.current_dues(spark, folder).select("due_id", "lan", "due_date")
    linked = core.link_nearest(contacts, dues, hot_source=core.link_times(spark, folder))
    return core.add_gaps(linked, hot_source=core.contact_times(spark, folder)).select(
        "contact_id",
        "lan",
        "created_at",
        "type",
        "due_id",
        "due_date",
        "time_since_last_contact",
        *CHANNEL_GAPS.values(),
    )


def sorted_due_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Global position of each due by loan, then due date (missing last), then id."""
    dues = core.current_dues(spark, folder).select("due_id", "lan", "due_date")
    order = [F.col("lan").asc_nulls_last(), F.col("due_date").asc_nulls_last(), F.col("due_id").asc()]
    return with_positions(dues, order).select("due_id", "lan", "due_date", "position")


def sorted_contact_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Global position of each contact by loan, then time (missing last), then id."""
    contacts = core.current_contacts(spark, folder, ["contact_id", "lan", "created_at"])
    order = [F.col("lan").asc_nulls_last(), F.col("created_at").asc_nulls_last(), F.col("contact_id").asc()]
    return with_positions(contacts, order).select("contact_id", "lan", "created_at", "position")


def gap_join_back(contacts: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """What joining each channel's gaps back onto contacts by (lan, created_at) gives.

    Such joins, one channel after the other, multiply contacts that share an
    instant: each gets the gaps of all of them, and the next channel's gaps are
    taken from the multiplied rows.  At one instant a channel has a single gap that
    reaches back to an earlier instant, and all its other gaps are 0.  So this
    returns each contact once per distinct set of gaps, at most eight times, with
    the number of joined rows in ``copies``.  ``add_contact_gaps`` gives the
    version with one row per contact.
    """
    gapped = core.add_gaps(contacts, hot_source=hot_source)
    channels = list(CHANNEL_GAPS.items())
    instants = gapped.where(F.col("type").isin(*CHANNEL_GAPS)).groupBy("lan", "created_at").agg(
        *[F.count_if(F.col("type") == label).alias(f"_n{i}") for i, (label, _) in enumerate(channels)],
        *[
            F.min_by(gap, F.when(F.col("type") == label, F.col("contact_id"))).alias(f"_gap{i}")
            for i, (label, gap) in enumerate(channels)
        ],
    )
    out = gapped.drop(*CHANNEL_GAPS.values()).join(instants, ["lan", "created_at"], "left")
    out = out.withColumn("copies", F.lit(1).cast("long")).withColumn("_rows", F.lit(1).cast("long"))
    for i, (_, name) in enumerate(channels):
        # Rows of this channel at the instant, multiplied by the joins before.
        rows, gap = F.coalesce(F.col(f"_n{i}"), F.lit(0)) * F.col("_rows"), F.col(f"_gap{i}")

        def sets(*pairs):
            return F.array(*[F.struct(g.cast("long").alias(name), n.cast("long").alias("_times")) for g, n in pairs])

        choices = (
            F.when(rows == 0, sets((F.lit(None), F.lit(1))))
            .when((rows == 1) | (gap == 0), sets((gap, rows)))
            .otherwise(sets((gap, F.lit(1)), (F.lit(0), rows - 1)))
        )
        out = out.select("*", F.greatest(rows, F.lit(1)).alias("_next"), F.inline(choices))
        out = out.withColumns({"copies": F.col("copies") * F.col("_times"), "_rows": F.col("_rows") * F.col("_next")})
        out = out.drop("_times", "_next")
    return out.select(*gapped.columns, "copies")


def channel_gap_join_back(spark: SparkSession, folder: str) -> DataFrame:
    """Channel gaps joined back onto contacts by (lan, created_at), with the number
    of copies of each row (see ``gap_join_back``)."""
    contacts = core.current_contacts(spark, folder, ["contact_id", "lan", "created_at", "type", "call_duration"])
    return gap_join_back(contacts, hot_source=core.contact_times(spark, folder))
