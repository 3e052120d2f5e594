"""The export history of instalments, as periods in which their values held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.session import fresh_folder
from repayflow.sources import tables
from repayflow.sources.published import publish, read_published

PERIOD = ["valid_from", "valid_to", "snapshots"]


def value_periods(snapshots: DataFrame) -> DataFrame:
    """One row per longest run of a due's consecutive snapshots with equal values.

    ``valid_to`` is the start of the due's next period, null for the latest.  Null
    equals null and NaN equals NaN.  Exact copies count once; they are folded before
    the rows are put in order.  A due has one snapshot per export, so its rows fit a task.
    """
    values = [c for c in snapshots.columns if c not in ("due_id", "extracted_at")]
    order = Window.partitionBy("due_id").orderBy("extracted_at")
    held = F.struct(*values)
    number = F.row_number().over(order)
    rows = snapshots.distinct().select(
        "*",
        number.alias("_number"),
        F.count("*").over(Window.partitionBy("due_id")).alias("_all"),
        ((number > 1) & F.lag(held).over(order).eqNullSafe(held)).alias("_same"),
    )
    after = F.lead("_number").over(order)
    return rows.where(~F.col("_same")).select(
        "due_id",
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(order).alias("valid_to"),
        (F.coalesce(after, F.col("_all") + 1) - F.col("_number")).cast("long").alias("snapshots"),
        *values,
    )


def exported_at(periods: DataFrame, moment: str) -> DataFrame:
    """The values of every due as exported up to ``moment``: what the export then looked like."""
    at = F.lit(moment).cast("timestamp_ntz")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return periods.where(holds).drop(*PERIOD)


def due_value_periods(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Writes the history of all instalments to ``table`` (a new folder by default) and returns it."""
    table = table or fresh_folder(spark, "due-history")
    publish(value_periods(tables.read_dues(spark, folder)), table)
    return read_published(spark, table)
