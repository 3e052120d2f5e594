"""A loan-default classifier on the features known when a training window closed.

It learns from ``repayment_training_set``: features that use only rows which had
arrived by the window's last day, and whether the loan defaulted or was written
off in the 90 days after.  A loan is held out or trained on in all windows alike.
Missing features count as 0, with a flag for each side that a loan lacks; a
logistic regression from Spark ML (standardised internally) gives probabilities.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.plans.training import repayment_training_set
from repayflow.schemas import CONTACT_FEATURE_COLUMNS, DUES_FEATURE_COLUMNS, WINDOW_COLUMNS
from repayflow.session import materialize

#: Loans out of ten that are never trained on.
HELD_OUT_TENTHS = 3


FEATURES = [*DUES_FEATURE_COLUMNS, *CONTACT_FEATURE_COLUMNS]
#: The feature whose presence tells that a loan has a side, by that side's flag.
SIDE_FLAGS = {"has_dues": "total_num_dues", "has_contacts": "total_contacts"}


def fit_risk(table: DataFrame, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """The model trained on the labelled table, and its input rows, held-out ones included.

    The fit makes several passes over ``table``, so it should be a stored one."""
    held_out = F.pmod(F.xxhash64("lan", F.lit(seed)), F.lit(10)) < HELD_OUT_TENTHS
    rows = table.select(
        *WINDOW_COLUMNS,
        "lan",
        F.when(held_out, "test").otherwise("train").alias("split"),
        F.col("defaulted").cast("double").alias("label"),
        *[F.col(c).isNotNull().cast("double").alias(flag) for flag, c in SIDE_FLAGS.items()],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*SIDE_FLAGS, *FEATURES], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(rows.where(F.col("split") == "train")), rows


def score_risk(table: DataFrame, seed: int = 7) -> DataFrame:
    """Trains on the labelled table and gives every row a probability of default."""
    model, rows = fit_risk(materialize(table), seed)
    return model.transform(rows).select(*WINDOW_COLUMNS, "lan", "split", "label", vector_to_array("probability")[1].alias("risk_score"))


def repayment_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of default for every window and loan of the training table."""
    return score_risk(repayment_training_set(spark, folder))


def evaluate_risk(scored: DataFrame) -> DataFrame:
    """Per window: ranking quality and calibration on the held-out loans.

    Figures over nothing are null, and so is ``auc`` without both outcomes.
    """
    scored = materialize(scored)
    test = F.col("split") == "test"
    figures = scored.groupBy(*WINDOW_COLUMNS).agg(
        F.count("*").alias("loans"),
        F.sum("label").cast("long").alias("defaults"),
        F.count_if(test).alias("held_out_loans"),
        F.count_if(test & (F.col("label") == 1)).alias("held_out_defaults"),
        F.avg(F.when(test, F.col("risk_score"))).alias("predicted_rate"),
        F.avg(F.when(test, F.col("label"))).alias("observed_rate"),
        F.avg(F.when(test, F.pow(F.col("risk_score") - F.col("label"), 2))).alias("brier_score"),
    )
    # Exact area under the curve; equal scores count half.
    ranking = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label", numBins=0)
    auc = F.lit(None).cast("double")
    for row in figures.where("held_out_defaults > 0 and held_out_defaults < held_out_loans").select("window_key").toLocalIterator():
        own = F.col("window_key") == row.window_key
        auc = F.when(own, ranking.evaluate(scored.where(test & own))).otherwise(auc)
    return figures.select(
        *WINDOW_COLUMNS, "loans", "defaults", "held_out_loans", "held_out_defaults", auc.alias("auc"),
        "predicted_rate", "observed_rate", "brier_score",
    )


def repayment_risk_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the risk model per training window, on loans it never saw."""
    return evaluate_risk(repayment_risk_model(spark, folder))
