"""Scalar column expressions that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def days_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``: the floor of elapsed time.

    23:00 to 01:00 the next day is 0 days, unlike a calendar-date difference.
    Null when either side is null.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def indicator(condition: Column) -> Column:
    """1 where the condition holds, else 0 (also when it is null)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")),
        F.lit(0.0),
    )


def without_nan(c: Column | str) -> Column:
    """The value with NaN turned into null, so that means skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
