"""How loans move between arrears states, and how long they last before default."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.plans import core
from repayflow.sources import tables

MONTHS_AHEAD = 12
#: The last day on which the outcome table observes loans.
OBSERVED_UNTIL = "2025-06-30"


def _loan_dues(spark: SparkSession, folder: str) -> DataFrame:
    """Dated current dues of the loans whose outcome is known, with the day on which the loan failed."""
    outcomes = tables.read_outcomes(spark, folder).select("lan", F.least("default_date", "write_off_date").cast("date").alias("failed"))
    return core.current_dues(spark, folder).where("due_date is not null").join(outcomes, "lan")


def monthly_states(dues: DataFrame) -> DataFrame:
    """The state of every loan (``lan``) in every ``month`` from its first due to the table's last.

    ``dues`` has ``lan``, ``due_date``, ``fl_unresolved``, ``fl_bounce`` and the loan's ``failed``
    day.  From that month on the loan is in ``default``.  Before it, the worst due of a
    month decides: ``unresolved``, ``bounced`` or ``clear``.  The state lasts until the next
    due; after the last one only ``unresolved`` lasts, and other loans have ``ended``.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    worst = F.max(F.when(F.col("fl_unresolved") == 1, 2).when(F.col("fl_bounce") == 1, 1).otherwise(0))
    state = F.element_at(F.array(*map(F.lit, ("clear", "bounced", "unresolved"))), worst + 1)
    known = dues.groupBy("lan", month("due_date").alias("month")).agg(state.alias("state"), F.min(month("failed")).alias("failed"))
    last = dues.agg(F.max(month("due_date")).alias("last"))  # one row
    following = F.lead("month").over(Window.partitionBy("lan").orderBy("month"))
    spans = known.withColumn("following", following).join(F.broadcast(last))
    until = F.coalesce(F.add_months("following", -1), "last")
    filled = spans.select("*", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("at"))
    ended = F.col("following").isNull() & (F.col("at") > F.col("month")) & (F.col("state") != "unresolved")
    return filled.select("lan", F.col("at").alias("month"), F.when(F.col("failed") <= F.col("at"), "default").when(ended, "ended").otherwise(F.col("state")).alias("state"))


def arrears_transitions(spark: SparkSession, folder: str, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Monthly moves between arrears states, and where loans are expected up to ``months_ahead`` months on.

    Moves are counted by Spark; the driver gets one number per pair of the five states
    and multiplies that table with itself.
    """
    states = monthly_states(_loan_dues(spark, folder))
    moves = states.withColumn("to_state", F.lead("state").over(Window.partitionBy("lan").orderBy("month")))
    counts = {(r.state, r.to_state): r["count"] for r in moves.groupBy("state", "to_state").count().collect()}
    names = sorted({name for pair in counts for name in pair if name})
    table = np.array([[counts.get((a, b), 0) for b in names] for a in names], float).reshape(len(names), len(names))
    idle = table.sum(axis=1) == 0
    table[idle, idle] = 1
    step = table / table.sum(axis=1, keepdims=True)
    now, ahead, rows = [counts.get((a, None), 0) for a in names], np.eye(len(names)), []
    for months in range(1, months_ahead + 1):
        ahead = ahead @ step
        rows += [(months, a, b, float(ahead[i, j]), float(ahead[i, j] * now[i])) for i, a in enumerate(names) for j, b in enumerate(names)]
    return spark.createDataFrame(rows, "months_ahead int, from_state string, to_state string, probability double, expected_loans double")


def default_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans of each bureau bucket that had not defaulted after so many days (Kaplan-Meier).

    A loan without a default counts as long as it was observed and then leaves the loans at risk.
    """
    start = F.min(F.struct("due_date", "due_id", "bureau_bucket")).alias("start")
    loans = _loan_dues(spark, folder).groupBy("lan").agg(start, F.min("failed").alias("failed"))
    observed = F.coalesce("failed", F.lit(OBSERVED_UNTIL).cast("date"))
    days = F.greatest(F.date_diff(observed, F.col("start.due_date").cast("date")), F.lit(0))
    # From here on one row per bucket and day.
    ends = loans.groupBy(F.col("start.bureau_bucket").alias("bureau_bucket"), days.alias("days")).agg(F.count("*").alias("loans"), F.count("failed").alias("defaults"))
    later, earlier = Window.partitionBy("bureau_bucket").orderBy(F.desc("days")), Window.partitionBy("bureau_bucket").orderBy("days")
    risk = ends.withColumn("at_risk", F.sum("loans").over(later)).where("defaults > 0")
    survival = F.product(1 - F.col("defaults") / F.col("at_risk")).over(earlier)
    return risk.select("bureau_bucket", "days", "at_risk", "defaults", survival.alias("survival"))
