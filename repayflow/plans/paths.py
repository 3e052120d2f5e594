"""Sequences of contact channels that are common before a default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.operators.windows import window_array
from repayflow.plans.core import distinct_contacts
from repayflow.plans.training import repayment_training_set
from repayflow.session import materialize
from repayflow.sources import tables

#: One letter for each channel that counts.
LETTERS = {"CALL": "C", "SMS": "S", "DISPOSITION": "D"}
HISTORY_DAYS = 90
#: A path is common if this share of all defaulting cases contain it, and so many at least.
MIN_SHARE, MIN_DEFAULTS = 0.05, 10


def contact_histories(cases: DataFrame, contacts: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """``cases`` (``window_key``, ``lan``, ``defaulted``) with ``history``: one letter per contact, in order.

    A window knows the contacts that had been loaded by its last day, and a history holds
    those made in the ``days`` days up to it.  Cases without any have an empty one.
    """
    age = lambda w: F.date_diff(w["window_end"], F.col("created_at").cast("date"))
    windows = F.filter(window_array(), lambda w: (F.col("loaded_at").cast("date") <= w["window_end"]) & (age(w) >= 0) & (age(w) < days))
    seen = contacts.where(F.col("type").isin(*LETTERS)).select("contact_id", "lan", "created_at", "loaded_at", "type")
    seen = distinct_contacts(seen.select(F.inline(windows), "lan", "created_at", "contact_id", "type"))
    letter = F.element_at(F.create_map(*[F.lit(x) for pair in LETTERS.items() for x in pair]), F.col("type"))
    placed = seen.join(cases, ["window_key", "lan"]).groupBy("window_key", "lan").agg(F.array_sort(F.collect_list(F.struct("created_at", "contact_id", letter.alias("letter")))).alias("c"))
    histories = placed.select("window_key", "lan", F.array_join("c.letter", "").alias("history"))
    return cases.join(histories, ["window_key", "lan"], "left").na.fill("", ["history"])


def common_paths(histories: DataFrame, min_share: float = MIN_SHARE, min_defaults: int = MIN_DEFAULTS) -> DataFrame:
    """All common paths of ``histories``, with the defaults that followed and those expected.

    A case contains a path when its history has the path's channels in this order,
    whatever stands between.  Paths grow by one channel in each step, and only common ones
    grow on, as no path is more common than its beginning.  A step keeps what follows the
    path in each history, and equal remainders are merged, so rows get fewer as paths get longer.
    """
    bad = F.sum("defaulted").alias("defaults")
    whole = materialize(histories.groupBy("history").agg(F.count("*").alias("cases"), bad))
    rates = whole.groupBy(F.length("history").alias("n")).agg((F.sum("defaults") / F.sum("cases")).alias("rate"))
    least = max(min_defaults, min_share * (whole.agg(F.sum("defaults")).first()[0] or 0))
    live = whole.withColumn("n", F.length("history")).join(rates, "n")
    live = live.select(F.lit("").alias("path"), F.col("history").alias("rest"), "cases", "defaults", (F.col("cases") * F.col("rate")).alias("expected"))
    sums = [F.sum(c).alias(c) for c in ("cases", "defaults", "expected")]
    found = []
    while True:
        grown = live.withColumn("next", F.explode(F.array(*map(F.lit, LETTERS.values())))).withColumn("at", F.instr(F.col("rest"), F.col("next")))
        grown = grown.where("at > 0").select(F.concat("path", "next").alias("path"), F.expr("substring(rest, at + 1)").alias("rest"), "cases", "defaults", "expected")
        grown = materialize(grown.groupBy("path", "rest").agg(*sums))
        common = materialize(grown.groupBy("path").agg(*sums).where(F.col("defaults") >= least))
        found.append(common)
        if common.isEmpty():
            break
        live = grown.join(common.select("path"), "path", "left_semi")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    names = F.create_map(*[F.lit(x) for name, letter in LETTERS.items() for x in (letter, name)])
    path = F.array_join(F.transform(F.split("path", "(?<=.)(?=.)"), lambda c: F.element_at(names, c)), " > ")
    return every.select(path.alias("path"), "cases", "defaults", "expected", (F.col("defaults") / F.col("expected")).alias("lift"))


def contact_paths_before_default(spark: SparkSession, folder: str) -> DataFrame:
    """Common channel sequences before a default, and how much more often defaults follow them than others as long."""
    cases = materialize(repayment_training_set(spark, folder).select("window_key", "lan", "defaulted"))
    return common_paths(contact_histories(cases, tables.read_contacts(spark, folder)))
