"""Daily summaries of collection contacts that can be merged for any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.plans import core
from repayflow.schemas import CHANNEL_GAPS
from repayflow.session import fresh_folder
from repayflow.sources.published import publish, read_published

#: Size of the sketches of distinct loans, as a power of two; the estimate is off by about 0.8%.
SKETCH_BITS = 14


def summarize(gapped: DataFrame) -> DataFrame:
    """One row per ``day`` and ``type``: ``contacts``, a sketch of the ``loans``, and how often each gap occurred.

    ``gapped`` has contacts with their channel gaps.  Gaps are whole days, so a summary
    lists at most as many as the history has days, however many contacts it covers.
    """
    gap = F.coalesce(*[F.when(F.col("type") == name, F.col(column)) for name, column in CHANNEL_GAPS.items()])
    rows = gapped.where(F.col("type").isin(*CHANNEL_GAPS) & F.col("created_at").isNotNull()).select(F.col("created_at").cast("date").alias("day"), "type", "lan", gap.alias("gap"))
    counts = rows.groupBy("day", "type", "gap").agg(F.count("*").alias("n"), F.hll_sketch_agg("lan", F.lit(SKETCH_BITS)).alias("loans"))
    return counts.groupBy("day", "type").agg(
        F.sum("n").alias("contacts"), F.hll_union_agg("loans").alias("loans"), F.collect_list(F.when(F.col("gap").isNotNull(), F.struct("gap", "n"))).alias("gaps")
    )


def by_period(summaries: DataFrame) -> DataFrame:
    """Figures for every run of whole months that the summaries cover, from the summaries alone.

    ``contacts`` and ``gaps`` are exact, ``loans`` is estimated, and ``q50`` and ``q90`` are the
    gaps that half and nine tenths of all gaps don't exceed.
    """
    daily = summaries.withColumn("month", F.trunc("day", "month"))
    step = F.expr("interval 1 month")
    span = daily.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    starts = span.select(F.explode(F.sequence("first", "last", step)).alias("start"), "last")
    periods = starts.select("start", F.explode(F.sequence("start", "last", step)).alias("end"))
    covered = periods.select("start", "end", F.explode(F.sequence("start", "end", step)).alias("month"))

    months = daily.groupBy("month", "type").agg(F.sum("contacts").alias("contacts"), F.hll_union_agg("loans").alias("loans"))
    totals = covered.join(months, "month").groupBy("start", "end", "type").agg(F.sum("contacts").alias("contacts"), F.hll_sketch_estimate(F.hll_union_agg("loans")).alias("loans"))

    gaps = daily.select("month", "type", F.inline("gaps")).groupBy("month", "type", "gap").agg(F.sum("n").alias("n"))
    gaps = covered.join(gaps, "month").groupBy("start", "end", "type", "gap").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("start", "end", "type")
    gaps = gaps.select("*", F.sum("n").over(whole.orderBy("gap")).alias("upto"), F.sum("n").over(whole).alias("all"))
    quantile = lambda p: F.min(F.when(F.col("upto") >= F.ceil(F.col("all") * p), F.col("gap")))
    gaps = gaps.groupBy("start", "end", "type").agg(F.sum("n").alias("gaps"), quantile(0.5).alias("q50"), quantile(0.9).alias("q90"))
    return totals.join(gaps, ["start", "end", "type"], "left").select(
        F.col("start").alias("period_start"), F.last_day("end").alias("period_end"), "type", "contacts",
        F.coalesce("loans", F.lit(0)).cast("double").alias("loans"), F.coalesce("gaps", F.lit(0)).alias("gaps"), "q50", "q90",
    )


def contact_gap_sketches(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """How many loans were contacted, and how far apart, in every run of months.

    The daily summaries are written to ``table`` (a new folder by default), and every period is answered from them.
    """
    contacts = core.current_contacts(spark, folder, ["lan", "created_at", "type"])
    table = table or fresh_folder(spark, "contact-summaries")
    publish(summarize(core.add_gaps(contacts, hot_source=core.contact_times(spark, folder))), table)
    return by_period(read_published(spark, table))
