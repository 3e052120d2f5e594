"""Slices for hot keys, so one huge key never lands in one task.

Sequence features (gaps, streaks, as-of carries) are window functions over a
key's rows in order.  Partitioning such a window by the key alone sends every
row of a key to one task; a house account holding a third of all rows would then
be sorted by a single task.  Here each key with more than ``rows_per_segment``
rows is cut into consecutive slices of at most that many rows (``_seg`` = 0, 1,
...), while ordinary keys keep ``_seg`` null and stay whole.  Windows partition by
``(key..., _seg)``; what a slice needs from earlier or later slices of the same
key (the previous time, a running count, the last match) is computed on a small
per-slice summary and joined back.

The slice borders are found once, by sorting the hot keys' times and ids, and
stored in the checkpoint folder as one row per hot key.  They take a few bytes per
slice, so they grow as rows divided by slice size, and Spark broadcasts them only
while the stored table is small enough for it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from repayflow.functions.expressions import epoch_micros
from repayflow.session import materialize

SEG = "_seg"


def _place(time_col: str, ties: Sequence[str]) -> Column:
    """A row's place in its key: by time, missing times last, then by ``ties``."""
    moment = F.coalesce(epoch_micros(F.col(time_col)), F.lit((1 << 63) - 1))
    return F.struct(moment.alias("moment"), *ties)


def _slice_borders(rows: DataFrame, keys: list[str], rows_per_segment: int) -> DataFrame:
    """Per key, the places at which a new slice starts, as a list of equal runs.

    The places are those of every ``rows_per_segment``-th row of each sorted
    partition, its first included.  Runs of about the square root of their number
    let ``_slice_of`` skip most of them.
    """
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    starts = rows.orderBy(*keys, "_place").withColumn("_row", in_partition).where(F.col("_row") % rows_per_segment == 0)
    width = F.ceil(F.sqrt(F.size("_all"))).cast("int")
    runs = F.transform(
        F.sequence(F.lit(0), F.ceil(F.size("_all") / width).cast("int") - 1),
        lambda i: F.slice("_all", i * width + 1, width),
    )
    return starts.groupBy(*keys).agg(F.array_sort(F.collect_set("_place")).alias("_all")).select(*keys, runs.alias("_runs"))


def _slice_of(runs: Column, place: Column) -> Column:
    """How many slice starts lie at or before ``place``."""
    run = F.size(F.filter(runs, lambda r: r[0] <= place))
    within = F.size(F.filter(F.get(runs, run - 1), lambda start: start <= place))
    return F.when(run == 0, F.lit(0)).otherwise((run - 1) * F.size(F.get(runs, F.lit(0))) + within)


def add_segments(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str],
    rows_per_segment: int,
    scatter: Column | None = None,
    hot_source: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Adds ``_seg``: null for ordinary keys, a slice number for hot keys.

    Slices follow the order (time, missing times last; ``ties``), so rows at one
    instant and rows without a time are split like all others.  Rows that belong
    to no sequence (a null key, or ``scatter``) get a negative ``_seg`` hashed
    from ``ties``, which spreads them over tasks instead of forming one giant null
    group; callers null their derived values.

    ``hot_source`` (the key columns, ``time_col`` and ``ties``) may stand in for
    ``df`` when rows are counted and borders are sought: where the borders lie
    never changes results, so the raw table before deduplication serves, and it
    spares recomputing ``df``'s upstream.  It may lack some of the keys: groups are then
    cut where the rows of the other keys are, which gives them no larger slices.

    Returns the frame and whether any key is hot.  That check is one small
    aggregate job; when no key is hot the caller's plan is a plain window per
    key, with no slice summaries and no carry join at all.
    """
    keys, ties = list(keys), list(ties)
    outside = F.lit(False) if scatter is None else scatter
    for k in keys:
        outside = outside | F.col(k).isNull()
    scattered = -1 - F.pmod(F.xxhash64(*ties), F.lit(1 << 30))

    source = df if hot_source is None else hot_source
    shared = [k for k in keys if k in source.columns]
    source = source.dropna(subset=shared)
    hot = materialize(source.groupBy(*shared).count().where(F.col("count") > rows_per_segment).select(*shared))
    if hot.isEmpty():
        return df.withColumn(SEG, F.when(outside, scattered).cast("long")), False

    places = source.join(hot, shared, "left_semi").select(*shared, _place(time_col, ties).alias("_place"))
    borders = materialize(_slice_borders(places, shared, rows_per_segment))
    seg = (
        F.when(outside, scattered)
        .when(F.col("_runs").isNotNull(), _slice_of(F.col("_runs"), _place(time_col, ties)))
        .cast("long")
    )
    return df.join(borders, shared, "left").withColumn(SEG, seg).drop("_runs"), True


def add_split_segments(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str],
    rows_per_segment: int,
    split: Callable[[DataFrame], DataFrame] | None,
    hot_source: DataFrame | None = None,
    all_keyed: bool = False,
) -> tuple[DataFrame, bool]:
    """``add_segments`` for rows that ``split`` copies into groups, adding some of the keys.

    Rows are shuffled by the keys they have, and copied after that, so the shuffle does
    not grow with the number of copies (see ``gather_slices``).
    """
    if split is None:
        return add_segments(df, keys, time_col, ties, rows_per_segment, hot_source=hot_source)
    own = [k for k in keys if k in df.columns]
    seg, sliced = add_segments(df, own, time_col, ties, rows_per_segment, hot_source=hot_source)
    return split(gather_slices(seg, own, all_keyed and not sliced)), sliced


def gather_slices(df: DataFrame, keys: Sequence[str], whole: bool) -> DataFrame:
    """Shuffles rows that are copied or widened later, so that each slice lies in one partition.

    The partitions are not merged into fewer, as they grow again after the shuffle.
    ``whole`` says that no key is sliced and no row lacks one: rows then lie by ``keys``
    alone, and later sums per key need no second shuffle.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys, *([] if whole else [SEG]))


def slice_window(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    """Window over one slice of one key, in the given order."""
    return Window.partitionBy(*keys, SEG).orderBy(*order)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def hot_rows(df: DataFrame) -> DataFrame:
    """Rows of hot keys only.  ``_seg`` is a window partition column, so this
    filter is pushed below any window and the slice summaries never sort
    ordinary keys."""
    return df.where(F.col(SEG) >= 0)


def slice_order(keys: Sequence[str]) -> WindowSpec:
    """Window over the slices of one key, in slice order."""
    return Window.partitionBy(*keys).orderBy(F.col(SEG))


def attach_carry(df: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins the per-slice carry values back onto the rows (null for ordinary
    keys).  There is one carry row per slice, so Spark sends them to all tasks and the
    rows stay where they are."""
    return df.join(F.broadcast(carry), [*keys, SEG], "left")
