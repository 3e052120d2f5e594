"""Screens the risk model's features before they are trusted.

Per training window and feature: how many loans have a value, how well the value
alone separates loans that default, and how far its distribution has moved since
the first window.  All three are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.operators.windows import DEFAULT_START, training_windows
from repayflow.plans.training import repayment_training_set
from repayflow.schemas import LAN, WINDOW_COLUMNS
from repayflow.session import materialize


def running_counts(values: DataFrame, counts: list[str]) -> DataFrame:
    """Adds per count its sum up to each value of the feature (``upto_``) and over
    all values (``all_``).

    Values are sorted over many partitions, summed within each, and shifted by the
    totals of the partitions before it, so no task sees a whole feature."""
    placed = materialize(values.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    parts = placed.groupBy("feature", "part").agg(*[F.sum(c).alias(c) for c in counts])
    parts = parts.select(
        "feature",
        "part",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in counts],
        *[F.sum(c).over(feature).alias(f"all_{c}") for c in counts],
    )
    return placed.join(parts, ["feature", "part"]).select(
        "*", *[(F.col(f"before_{c}") + F.sum(c).over(within)).alias(f"upto_{c}") for c in counts]
    )


def screen_features(rows: DataFrame, features: list[str], first_window: str) -> DataFrame:
    """One row per window of ``rows`` and feature.

    ``rows`` has one row per ``window_key`` and loan, numeric ``features`` and
    ``defaulted`` (0 or 1).  Values are compared after rounding to nine decimals.

    * ``loans``, ``filled``: rows of the window, and those with a value.
    * ``default_auc``: how often a defaulting loan has the greater value than another
      one, equal values counting half; null if the window lacks either kind.
    * ``drift``: greatest distance between the cumulative distributions of this
      window and ``first_window``; null if either has no values.
    """
    rows = materialize(rows.select("window_key", "defaulted", *[F.col(f).cast("double") for f in features]))
    filled = rows.groupBy("window_key").agg(F.count("*").alias("loans"), *[F.count(f).alias(f) for f in features])
    filled = filled.unpivot(["window_key", "loans"], features, "feature", "filled")
    windows = sorted(r["window_key"] for r in rows.select("window_key").distinct().collect())
    if not windows:
        return filled.select("*", *[F.lit(None).cast("double").alias(c) for c in ("default_auc", "drift")])

    def count(i: int, defaulted: int):
        return F.count_if((F.col("window_key") == windows[i]) & (F.col("defaulted") == defaulted))

    values = rows.unpivot(["window_key", "defaulted"], features, "feature", "value").where("value is not null")
    values = values.groupBy("feature", F.round("value", 9).alias("value")).agg(
        *[count(i, 1).alias(f"bad{i}") for i in range(len(windows))],
        *[count(i, 0).alias(f"good{i}") for i in range(len(windows))],
    )
    ranked = running_counts(values, [f"{kind}{i}" for kind in ("bad", "good") for i in range(len(windows))])

    def share(i: int):
        def of(part: str):
            return F.col(f"{part}_bad{i}") + F.col(f"{part}_good{i}")

        return F.try_divide(of("upto"), of("all"))

    measures = []
    for i, window in enumerate(windows):
        wins = F.sum(F.col(f"bad{i}") * (F.col(f"upto_good{i}") - F.col(f"good{i}") / 2))
        pairs = F.max(F.col(f"all_bad{i}").cast("double") * F.col(f"all_good{i}"))
        moved = F.max(F.abs(share(i) - share(windows.index(first_window)))) if first_window in windows else F.lit(None)
        measures.append(
            F.struct(
                F.lit(window).alias("window_key"),
                F.try_divide(wins, pairs).alias("default_auc"),
                moved.cast("double").alias("drift"),
            )
        )
    measured = ranked.groupBy("feature").agg(F.array(*measures).alias("_measures")).select("feature", F.inline("_measures"))
    return filled.join(measured, ["window_key", "feature"], "left").select(
        "window_key", "feature", "loans", "filled", "default_auc", "drift"
    )


def feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Screens every feature of the repayment model's training table."""
    rows = repayment_training_set(spark, folder)
    features = [c for c in rows.columns if c not in (*WINDOW_COLUMNS, LAN, "defaulted")]
    first = training_windows(spark, DEFAULT_START, 1).first()["window_key"]
    return screen_features(rows, features, first)
