"""Per-loan (or per window and loan) rollups of dues and contacts.

Both are one ``groupBy(...).agg(...)`` of built-in aggregates, so Spark
aggregates partially before the shuffle and a loan with very many rows costs
no more than any other.  Labels are compared exactly; means skip nulls and
NaN; ratios over zero are 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from repayflow.functions.expressions import indicator, safe_ratio, without_nan
from repayflow.schemas import (
    ANSWERED,
    CALL,
    CHANNEL_GAPS,
    CONTACT_FEATURE_COLUMNS,
    CONTACT_GAP,
    DUE_FLAGS,
    DUE_GAP,
    DUE_MEASURES,
    DUES_FEATURE_COLUMNS,
    FIELD,
    NOT_ANSWERED,
    SENTIMENTS,
    SMS,
)

STREAK_COUNTS = ("streaks", "rows")


def _mean(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        c = without_nan(c)
    return F.avg(c)


def dues_rollup(df: DataFrame, keys: Sequence[str] = ("lan",), streak_count: str = "streaks") -> DataFrame:
    """Dues features from enriched dues (gap and streak columns present).

    ``num_pl_streaks`` counts streak ends; ``streak_count="rows"`` instead
    counts every due row of the group, which is what a plain count of the
    never-null streak-end flag gives.
    """
    if streak_count not in STREAK_COUNTS:
        raise ValueError(f"streak_count must be one of {STREAK_COUNTS}")
    end = F.col("is_pl_streak_end") == 1
    streaks = F.count_if(end) if streak_count == "streaks" else F.count(F.lit(1))
    aggs = [
        F.avg(DUE_GAP).alias("avg_duration_between_dues"),
        streaks.alias("num_pl_streaks"),
        F.avg(F.when(end, F.col("current_pl_streak"))).alias("avg_pl_streak_length"),
        F.count("due_date").alias("total_num_dues"),
        *[_mean(df, m).alias(f"avg_{m}") for m in DUE_MEASURES],
        *[
            F.coalesce(F.try_divide(F.count_if(F.col(f) == 1).cast("double"), F.count(f).cast("double")), F.lit(0.0)).alias(
                f"prop_{f}"
            )
            for f in DUE_FLAGS
        ],
    ]
    return df.groupBy(*keys).agg(*aggs).select(*keys, *DUES_FEATURE_COLUMNS)


def contact_rollup(df: DataFrame, keys: Sequence[str] = ("lan",)) -> DataFrame:
    """Contact features from contacts with their four gap columns."""
    t = F.col("type")
    aggs = [
        F.count_if(t == CALL).alias("call_count"),
        F.count_if(t == SMS).alias("sms_count"),
        F.count_if(t == FIELD).alias("field_count"),
        F.count("type").alias("total_contacts"),
        F.count_if(F.col("contact_category") == ANSWERED).alias("answered"),
        F.count_if(F.col("contact_category") == NOT_ANSWERED).alias("not_answered"),
        *[F.count_if(F.col("response_sentiment") == label).alias(name) for name, label in SENTIMENTS.items()],
        F.avg(CHANNEL_GAPS[CALL]).alias("avg_time_between_calls"),
        F.avg(CHANNEL_GAPS[SMS]).alias("avg_time_between_sms"),
        F.avg(CHANNEL_GAPS[FIELD]).alias("avg_time_between_field"),
        F.avg(CONTACT_GAP).alias("avg_time_between_all"),
        _mean(df, "call_duration").alias("avg_call_duration"),
    ]
    return with_channel_shares(df.groupBy(*keys).agg(*aggs), keys)


def with_channel_shares(counts: DataFrame, keys: Sequence[str] = ("lan",)) -> DataFrame:
    """Completes counts and means of contacts to the full set of contact features."""
    out = counts.select(
        "*",
        safe_ratio("call_count", "total_contacts").alias("call_frequency"),
        safe_ratio("sms_count", "total_contacts").alias("sms_frequency"),
        safe_ratio("field_count", "total_contacts").alias("field_frequency"),
        indicator((F.col("call_count") == 0) & (F.col("field_count") == 0)).alias("is_message_only"),
    )
    return out.select(*keys, *CONTACT_FEATURE_COLUMNS)
