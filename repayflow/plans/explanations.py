"""Why a loan's risk is what it is, and how far its features were known in time."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.plans.risk_model import FEATURES, SIDE_FLAGS, fit_risk
from repayflow.plans.screening import running_counts
from repayflow.plans.training import contact_features_by_window_no_lookahead, dues_features_by_window_no_lookahead, repayment_training_set
from repayflow.session import materialize

MOST_REASONS = 4
#: Values that differ by less are equal.
TOLERANCE = 1e-6


def typical_values(table: DataFrame, features: list[str]) -> DataFrame:
    """Per ``window_key``, the lower median of each feature; null for one without values.

    Values are counted and sorted over many partitions, so medians are exact at any size.
    """
    windows = sorted(r.window_key for r in table.select("window_key").distinct().collect())
    counts = [f"n{i}" for i in range(len(windows))]
    values = table.select("window_key", *[F.col(f).cast("double") for f in features]).unpivot("window_key", features, "feature", "value").where("value is not null")
    values = values.groupBy("feature", "value").agg(*[F.count_if(F.col("window_key") == w).alias(c) for w, c in zip(windows, counts)])
    ranked = running_counts(values, counts)
    median = lambda c: F.min(F.when((F.col(c) > 0) & (F.col(f"upto_{c}") * 2 >= F.col(f"all_{c}")), F.col("value")))
    medians = ranked.groupBy("feature").agg(F.array(*[F.struct(F.lit(w).alias("window_key"), median(c).alias("typical")) for w, c in zip(windows, counts)]).alias("m"))
    return medians.select("feature", F.inline("m")).groupBy("window_key").agg(*[F.max(F.when(F.col("feature") == f, F.col("typical"))).alias(f) for f in features])


def risk_reasons(table: DataFrame) -> DataFrame:
    """The features that raise each row's predicted risk most, against the window's typical value.

    Trains the risk model on ``table``.  A feature's effect is the row's probability less
    the one that the model gives with only this feature set to its typical value.  Up to
    four effects above 0 are listed, greatest first, ties by name.
    """
    table = materialize(table)
    if table.isEmpty():
        return table.sparkSession.createDataFrame([], "window_key string, lan bigint, reason int, feature string, value double, typical_value double, probability double, effect double")
    model = fit_risk(table)[0].stages[-1]
    weights = dict(zip([*SIDE_FLAGS, *FEATURES], model.coefficients.toArray().tolist()))
    flag_of = {feature: flag for flag, feature in SIDE_FLAGS.items()}

    def part(feature: str, value: Column) -> Column:
        """What one feature, and the flag that depends on it, add to the log-odds."""
        own = F.lit(weights[feature]) * F.coalesce(value, F.lit(0.0))
        return own + F.lit(weights[flag_of[feature]]) * value.isNotNull().cast("double") if feature in flag_of else own

    def chance(odds: Column) -> Column:
        return 1 / (1 + F.exp(-odds))

    typical = typical_values(table, FEATURES).select("window_key", F.struct(*FEATURES).alias("typical"))  # one row per window
    rows = table.select("window_key", "lan", *[F.col(f).cast("double").alias(f) for f in FEATURES]).join(F.broadcast(typical), "window_key")
    odds = functools.reduce(operator.add, [part(f, F.col(f)) for f in FEATURES], F.lit(float(model.intercept)))
    rows = rows.withColumn("odds", odds)
    effects = []
    for f in FEATURES:
        usual = F.col(f"typical.{f}")
        effect = chance(F.col("odds")) - chance(F.col("odds") + (part(f, usual) - part(f, F.col(f))))
        effect = F.when(~F.col(f).eqNullSafe(usual), effect).otherwise(0.0)
        effects.append(F.struct((-effect).alias("order"), F.lit(f).alias("feature"), F.col(f).alias("value"), usual.alias("typical_value")))
    # Effects above 0 come first.  Functions that take a lambda would keep Spark from compiling all this.
    best = F.slice(F.sort_array(F.array(*effects)), 1, MOST_REASONS)
    reasons = rows.select("window_key", "lan", chance(F.col("odds")).alias("probability"), F.posexplode(best).alias("place", "e"))
    return reasons.where(F.col("e.order") < 0).select(
        "window_key", "lan", (F.col("place") + 1).alias("reason"), "e.feature", "e.value", "e.typical_value", "probability", (-F.col("e.order")).alias("effect")
    )


def repayment_risk_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The main reasons for each loan's predicted default risk."""
    return risk_reasons(repayment_training_set(spark, folder))


def restatements(known: DataFrame, settled: DataFrame, features: list[str]) -> DataFrame:
    """Per window and feature, how values changed between two versions of a feature table.

    Rows are matched on ``window_key`` and ``lan``; only those of ``known`` count.
    """
    both = known.select("window_key", "lan", *features).join(settled.select("window_key", "lan", *[F.col(f).alias(f"_{f}") for f in features]), ["window_key", "lan"], "left")

    def figures(f: str) -> Column:
        before, after = F.col(f).cast("double"), F.col(f"_{f}").cast("double")
        change = F.when(F.abs(after - before) < TOLERANCE, 0.0).otherwise(after - before)
        return F.struct(
            F.lit(f).alias("feature"), F.count("*").alias("loans"), F.count_if(before.isNull() & after.isNotNull()).alias("appeared"),
            F.count_if(before.isNotNull() & after.isNull()).alias("vanished"), F.count_if(change != 0).alias("changed"), F.avg(change).alias("mean_change"),
        )

    return both.groupBy("window_key").agg(F.array(*map(figures, features)).alias("f")).select("window_key", F.inline("f"))


def feature_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far the features that the model learned from differ from what all rows that ever arrived give."""
    dues, contacts = dues_features_by_window_no_lookahead(spark, folder), contact_features_by_window_no_lookahead(spark, folder)
    settled = dues.join(contacts.drop("window_start", "window_end"), ["window_key", "lan"], "full")
    return restatements(repayment_training_set(spark, folder), settled, FEATURES)
