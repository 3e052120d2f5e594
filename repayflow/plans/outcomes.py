"""What became of promises and loans: follow-up of promises to pay, default curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow import session
from repayflow.operators.asof import asof_join
from repayflow.plans import core
from repayflow.sources import tables

PROMISED, PAID = "PTP", "PAID"
#: The last month that the outcome table covers.
OUTCOMES_UNTIL = "2025-06-01"


def promise_to_pay_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Every promise to pay with the first payment recorded after it, by the promised day.

    The next payment of the loan decides: if it comes too late, so do all others.
    ``kept`` is null while the promised day has not passed in the data.
    """
    contacts = core.current_contacts(spark, folder, ["lan", "created_at", "disp_outcome", "disp_outcome_date"])
    dated = contacts.where("lan is not null and created_at is not null")
    promises = dated.where((F.col("disp_outcome") == PROMISED) & F.col("disp_outcome_date").isNotNull())
    payments = dated.where(F.col("disp_outcome") == PAID)
    followed = asof_join(
        # A payment at the very instant of the promise does not count.
        promises.withColumn("_after", F.col("created_at") + F.expr("interval 1 microsecond")),
        payments.select("lan", F.col("contact_id").alias("_payment"), F.col("created_at").alias("_paid_at")),
        by=["lan"],
        left_on="_after",
        right_on="_paid_at",
        left_tie="contact_id",
        right_tie="_payment",
        direction="forward",
        right_columns=["_paid_at"],
        rows_per_segment=session.segment_rows(spark),
    )
    promised = F.col("disp_outcome_date").cast("date")
    paid = F.when(F.col("_paid_at").cast("date") <= promised, F.col("_paid_at"))
    last_day = tables.read_contacts(spark, folder).agg(F.max("created_at").cast("date")).first()[0]
    return followed.select(
        "contact_id",
        "lan",
        "created_at",
        "disp_outcome_date",
        paid.alias("paid_at"),
        F.when(paid.isNotNull(), 1).when(promised < F.lit(last_day).cast("date"), 0).cast("int").alias("kept"),
    )


def vintage_default_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative default rate by months since the first due, per starting month."""
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    apart = lambda later, earlier: F.months_between(later, earlier).cast("int")
    starts = core.current_dues(spark, folder).where("lan is not null").groupBy("lan").agg(F.min("due_date").alias("first"))
    outcomes = tables.read_outcomes(spark, folder).select("lan", F.least("default_date", "write_off_date").alias("ended"))
    loans = starts.where("first is not null").join(outcomes, "lan").select(month("first").alias("vintage"), month("ended").alias("ended"))
    counts = loans.groupBy("vintage", F.greatest(apart(F.col("ended"), F.col("vintage")), F.lit(0)).alias("months_since")).agg(
        F.count("*").alias("n"), F.count("ended").alias("ended")
    )
    totals = counts.groupBy("vintage").agg(F.sum("n").alias("loans"))
    last = apart(F.lit(OUTCOMES_UNTIL).cast("date"), F.col("vintage"))
    grid = totals.where(last >= 0).select("vintage", "loans", F.explode(F.sequence(F.lit(0), last)).alias("months_since"))
    so_far = Window.partitionBy("vintage").orderBy("months_since")
    ended = counts.where("ended > 0").select("vintage", "months_since", "ended")
    curve = grid.join(ended, ["vintage", "months_since"], "left").withColumn("defaulted", F.sum(F.coalesce("ended", F.lit(0))).over(so_far))
    return curve.select("vintage", "months_since", "loans", "defaulted", (F.col("defaulted") / F.col("loans")).alias("default_rate"))
