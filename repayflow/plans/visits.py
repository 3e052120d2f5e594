"""Whether field visits prevent defaults, judged on pairs of similar loans."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.plans.training import repayment_training_set
from repayflow.schemas import DUES_FEATURE_COLUMNS
from repayflow.session import fresh_folder, materialize

#: Greatest difference between the scores of a pair.
CALIPER = 0.02
#: Scores are compared in whole steps of this size, so that the caliper is exact.
STEP = 1e-9


def visit_scores(rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``, each loan's probability of being visited.

    A logistic regression on the dues features alone, fitted within every window.
    ``rows`` has ``window_key``, ``visited`` (0 or 1) and the features; a missing one counts as 0.
    """
    inputs = rows.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_{c}") for c in DUES_FEATURE_COLUMNS])
    steps = [
        VectorAssembler(inputCols=[f"_{c}" for c in DUES_FEATURE_COLUMNS], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="visited", probabilityCol="_probability", maxIter=30, regParam=0.001),
    ]
    parts = []
    for row in rows.select("window_key").distinct().orderBy("window_key").toLocalIterator():
        own = inputs.where(F.col("window_key") == row.window_key)
        scored = Pipeline(stages=steps).fit(own).transform(own)
        parts.append(scored.select(*rows.columns, vector_to_array("_probability")[1].alias("score")))
    return reduce(DataFrame.union, parts) if parts else rows.withColumn("score", F.lit(0.0))


def _ranked(loans: DataFrame, group: Column, order: Column) -> DataFrame:
    return loans.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("window_key", "group", "visited").orderBy(order, "lan")))


def pair_loans(scored: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Pairs of a visited and an unvisited loan of one window whose scores differ by ``caliper`` at most.

    Columns: ``window_key``, ``visited_lan``, ``unvisited_lan`` and both scores.  No loan is in
    two pairs, and no two loans are left over that could form one.  The scale of scores is
    cut into cells as wide as the caliper.  Within a cell all loans fit each other, so they
    are paired by rank and one kind is left.  Then neighbouring cells are paired, nearest
    loans first: once a pair is too far apart, so are all that follow.
    """
    width = round(caliper / STEP)
    free = materialize(scored.select("window_key", "lan", "visited", "score", F.round(F.col("score") / STEP).cast("long").alias("at")))
    cell, pairs = F.floor(F.col("at") / width), []
    for shift in (None, 0, 1):
        if shift is None:
            ranked = _ranked(free, cell, F.col("at"))
        else:
            # Cells 2k + shift and 2k + shift + 1 meet; distance is measured from their common border.
            group = F.floor((cell - shift) / 2)
            ranked = _ranked(free, group, F.abs(F.col("at") + F.lit(0.5) - (group * 2 + shift + 1) * width))
        one, other = (ranked.where(F.col("visited") == v).select("window_key", "group", "rank", F.col("lan").alias(f"{n}_lan"), F.col("score").alias(f"{n}_score"), F.col("at").alias(f"{n}_at")) for v, n in ((1, "visited"), (0, "unvisited")))
        near = one.join(other, ["window_key", "group", "rank"]).where(F.abs(F.col("visited_at") - F.col("unvisited_at")) <= width)
        found = materialize(near.select("window_key", "visited_lan", "unvisited_lan", "visited_score", "unvisited_score"))
        pairs.append(found)
        taken = found.select("window_key", F.explode(F.array("visited_lan", "unvisited_lan")).alias("lan"))
        free = materialize(free.join(taken, ["window_key", "lan"], "left_anti"))
    return reduce(DataFrame.union, pairs)


def visit_effect(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per window: default rates of visited and unvisited loans, of all and of paired ones."""
    visited, bad = F.col("visited") == 1, F.col("defaulted").cast("double")
    every = rows.groupBy("window_key").agg(
        F.count_if(visited).alias("visited"), F.count_if(~visited).alias("unvisited"),
        F.avg(F.when(visited, bad)).alias("visited_rate"), F.avg(F.when(~visited, bad)).alias("unvisited_rate"),
    )
    members = pairs.select("window_key", F.explode(F.array("visited_lan", "unvisited_lan")).alias("lan"))
    paired = rows.join(members, ["window_key", "lan"]).groupBy("window_key").agg(
        F.count_if(visited).alias("pairs"), F.avg(F.when(visited, bad)).alias("paired_visited_rate"), F.avg(F.when(~visited, bad)).alias("paired_unvisited_rate")
    )
    effect = (F.col("paired_visited_rate") - F.col("paired_unvisited_rate")).alias("effect")
    return every.join(paired, "window_key", "left").na.fill(0, ["pairs"]).select("*", effect)


def field_visit_effect(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Compares visited loans with unvisited ones that were as likely to be visited.

    The pairs, with both scores, are written to ``table`` (a new folder by default).
    """
    features = repayment_training_set(spark, folder)
    visited = (F.coalesce("field_count", F.lit(0)) > 0).cast("int").alias("visited")
    rows = materialize(features.select("window_key", "lan", visited, "defaulted", *DUES_FEATURE_COLUMNS))
    table = table or fresh_folder(spark, "visit-pairs")
    pair_loans(visit_scores(rows)).write.parquet(table)
    return visit_effect(rows, spark.read.parquet(table))
