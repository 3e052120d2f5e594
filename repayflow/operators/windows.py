"""Overlapping calendar-month training windows and the range split into them.

Window ``i`` (0-based) starts ``i`` calendar months after ``start`` and ends
``months`` calendar months after its own start, less one day; both ends are
inclusive and only the calendar date of a row's time counts.  The label is
the lower-case English month abbreviation and two-digit year of the start
(``sep_23``).  Spark's ``window()`` takes fixed durations only, so the bounds
are ``add_months`` expressions that Catalyst folds into one literal array.

The split copies each row into every window holding its date with
``inline(filter(windows, contains))``: one pass over the data, no join and no
shuffle, and at most ``min(count, months)`` copies per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The training-set layout: six windows of twelve months, monthly step.
DEFAULT_START = "2023-09-05"
DEFAULT_COUNT = 6
DEFAULT_MONTHS = 12


def _start(start: str | dt.date) -> Column:
    return F.lit(str(start)).cast("date")


def window_struct(start: str | dt.date, i: int, months: int) -> Column:
    lo = F.add_months(_start(start), i)
    hi = F.date_sub(F.add_months(lo, months), 1)
    key = F.lower(F.date_format(lo, "MMM_yy"))
    return F.struct(key.alias("window_key"), lo.alias("window_start"), hi.alias("window_end"))


def window_structs(start: str | dt.date = DEFAULT_START, count: int = DEFAULT_COUNT, months: int = DEFAULT_MONTHS) -> list[Column]:
    return [window_struct(start, i, months) for i in range(count)]


def window_array(start: str | dt.date = DEFAULT_START, count: int = DEFAULT_COUNT, months: int = DEFAULT_MONTHS) -> Column:
    return F.array(*window_structs(start, count, months))


def training_windows(
    spark: SparkSession,
    start: str | dt.date = DEFAULT_START,
    count: int = DEFAULT_COUNT,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """The windows as a small table: window_key, window_start, window_end."""
    return spark.range(1).select(F.inline(window_array(start, count, months))).select(
        "window_key", "window_start", "window_end"
    )


def in_date_range(time: Column | str, lo: Column, hi: Column) -> Column:
    t = F.col(time) if isinstance(time, str) else time
    d = t.cast("date")
    return (d >= lo) & (d <= hi)


def filter_dates(df: DataFrame, time: str, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Rows whose calendar date lies in ``[lo, hi]``; null times are dropped."""
    return df.where(in_date_range(time, _start(lo), _start(hi)))


def split_by_windows(
    df: DataFrame,
    time: str,
    start: str | dt.date = DEFAULT_START,
    count: int = DEFAULT_COUNT,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """One row per (window, input row) with the row's date in the window,
    window columns first.  Empty windows give no rows."""
    windows = F.filter(
        window_array(start, count, months),
        lambda w: in_date_range(time, w["window_start"], w["window_end"]),
    )
    return df.select(F.inline(windows), *[F.col(c) for c in df.columns])
