"""Which contacts stand behind an instalment's outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.functions.expressions import MICROS_PER_DAY, epoch_micros
from repayflow.plans import core

REACH_DAYS, HALF_LIFE_DAYS = 14, 7


def attribute(dues: DataFrame, contacts: DataFrame, reach_days: int = REACH_DAYS, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Shares each due out among the types of the contacts up to ``reach_days`` before it.

    A contact's weight halves with every ``half_life_days`` before the due.  Contacts are
    never paired with dues.  Time is cut into spans as long as the reach, so the contacts
    that count for a due are the last ones of the span before its own and the first ones
    of its own.  Both are running sums, within one loan, span and type, which also
    splits the rows of very large loans.
    """
    reach = reach_days * MICROS_PER_DAY

    def span(at: Column) -> Column:
        return at - F.pmod(at, F.lit(reach))

    def growth(since: Column) -> Column:
        return F.pow(F.lit(2.0), since / (half_life_days * MICROS_PER_DAY))

    copied = ["due_id", "due_date", "fl_bounce_tp3"]
    seen = contacts.where("lan is not null and created_at is not null").select("lan", "type", epoch_micros("created_at").alias("at"))
    seen = seen.withColumn("span", span(F.col("at")))
    due = dues.where("lan is not null and due_date is not null").select("lan", *copied, epoch_micros("due_date").alias("due"))
    ends = due.select("*", F.explode(F.array(F.lit(0), F.lit(reach))).alias("back")).withColumn("at", F.col("due") - F.col("back"))
    ends = ends.withColumn("span", span(F.col("at"))).join(seen.select("lan", "span", "type").distinct(), ["lan", "span"])
    rows = seen.withColumn("weight", growth(F.col("at") - F.col("span"))).unionByName(ends, allowMissingColumns=True)

    group = Window.partitionBy("lan", "span", "type")
    # At one instant contacts come before dues, both ways: the ends of the reach are part of it.
    first, last = group.orderBy("at", F.col("due").isNotNull()), group.orderBy(F.desc("at"), F.col("due").isNotNull())
    both = [f(c).over(w.rowsBetween(Window.unboundedPreceding, 0)) for w in (first, last) for f, c in ((F.count, "weight"), (F.sum, "weight"))]
    summed = rows.select("*", *[c.alias(n) for c, n in zip(both, ("n_first", "w_first", "n_last", "w_last"))]).where("due is not null")
    own = F.col("back") == 0
    counted = summed.select(
        "lan", *copied, "type",
        F.when(own, F.col("n_first")).otherwise(F.col("n_last")).alias("contacts"),
        (F.when(own, F.col("w_first")).otherwise(F.col("w_last")) / growth(F.col("due") - F.col("span"))).alias("weight"),
    ).where("contacts > 0")
    by_type = counted.groupBy("due_id", "type").agg(*[F.first(c).alias(c) for c in ("lan", *copied[1:])], F.sum("contacts").alias("contacts"), F.sum("weight").alias("weight"))
    credit = F.col("weight") / F.sum("weight").over(Window.partitionBy("due_id"))
    return by_type.select("due_id", "type", "lan", "due_date", "fl_bounce_tp3", "contacts", credit.alias("credit"))


def bounce_contact_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Shares out each instalment's three-day outcome among the channels that contacted its loan before it."""
    return attribute(core.current_dues(spark, folder), core.current_contacts(spark, folder, ["lan", "created_at", "type"]))
