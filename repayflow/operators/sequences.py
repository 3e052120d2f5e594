"""Sequence features over each key's rows in time order.

* ``add_due_sequence``: whole days since the previous due, and pay-later
  streaks (run ids, position in the current streak, streak ends).
* ``add_contact_gaps``: whole days since the previous contact of any channel
  and since the previous contact of the same channel.

Rows are ordered by ``(time ascending, nulls last; tie-breaker id)`` within
their key.  Each job is one shuffle by key (plus time slice for hot keys, see
``segments``) and one sort; all values come from running window frames, never
from a frame that reaches to the end of the partition.  Rows with a null key
belong to no sequence and get null derived values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repayflow.functions.expressions import days_between, indicator
from repayflow.operators.segments import (
    SEG,
    add_segments,
    add_split_segments,
    attach_carry,
    before,
    gather_slices,
    hot_rows,
    running,
    slice_order,
    slice_window,
)
from repayflow.schemas import CHANNEL_GAPS, CONTACT_GAP, DUE_GAP, PL_ONLY


def _null_when_outside(keys: Sequence[str], value):
    outside = F.lit(False)
    for k in keys:
        outside = outside | F.col(k).isNull()
    return F.when(outside, F.lit(None)).otherwise(value)


def add_due_sequence(
    df: DataFrame,
    *,
    keys: Sequence[str] = ("lan",),
    time: str = "due_date",
    tie: str = "due_id",
    tenor: str = "due_level_tenor_type",
    pl_value: str = PL_ONLY,
    rows_per_segment: int,
    gap_col: str = DUE_GAP,
    hot_source: DataFrame | None = None,
    split: Callable[[DataFrame], DataFrame] | None = None,
    all_keyed: bool = False,
) -> DataFrame:
    """Adds ``time_since_last_due``, ``is_pl``, ``streak_id``,
    ``current_pl_streak`` and ``is_pl_streak_end``.

    A due is PL when its tenor equals ``pl_value`` exactly.  A streak is a
    maximal run of consecutive PL dues; ``current_pl_streak`` is the 1-based
    position in it (0 on other dues), ``is_pl_streak_end`` is 1 on a PL due
    that is its key's last or is followed by a non-PL due, and ``streak_id``
    numbers the runs of either value 1, 2, 3... per key.  ``split`` may copy the
    rows into groups first, adding keys that ``df`` lacks.  With ``all_keyed``, no row of
    ``df`` lacks a key, which can spare later sums per key a shuffle.
    """
    keys = list(keys)
    order = [F.col(time).asc_nulls_last(), F.col(tie).asc()]
    base = df.withColumn("is_pl", indicator(F.col(tenor) == F.lit(pl_value)))
    seg, sliced = add_split_segments(base, keys, time, [tie], rows_per_segment, split, hot_source, all_keyed)
    columns = [c for c in seg.columns if c not in ("is_pl", SEG)]
    w = slice_window(keys, order)
    loc = (
        seg.withColumn("_rn", F.row_number().over(w))
        .withColumn("_prev_t", F.lag(time).over(w))
        .withColumn("_prev_pl", F.lag("is_pl").over(w))
        .withColumn("_next_pl", F.lead("is_pl").over(w))
    )
    loc = loc.withColumn(
        "_nonpl_rn", F.max(F.when(F.col("is_pl") == 0, F.col("_rn"))).over(running(w))
    ).withColumn(
        "_chg",
        F.sum(
            F.when((F.col("_rn") > 1) & (F.col("is_pl") != F.col("_prev_pl")), F.lit(1)).otherwise(F.lit(0))
        ).over(running(w)),
    )

    if not sliced:
        out = _no_carry(loc, ["c_prev_t", "c_next_pl", "c_offset", "c_chg", "c_last_nonpl"], {"c_prev_t": time})
    else:
        out = attach_carry(loc, _due_carry(loc, keys, time), keys)
    offset = F.coalesce(F.col("c_offset"), F.lit(0))
    prev_t = F.when(F.col("_rn") == 1, F.col("c_prev_t")).otherwise(F.col("_prev_t"))
    next_pl = F.coalesce(F.col("_next_pl"), F.col("c_next_pl"))
    last_nonpl = F.coalesce(F.col("_nonpl_rn") + offset, F.col("c_last_nonpl"))
    position = F.col("_rn") + offset
    out = out.select(
        *columns,
        _null_when_outside(keys, days_between(prev_t, F.col(time))).cast("long").alias(gap_col),
        F.col("is_pl"),
        _null_when_outside(keys, 1 + F.coalesce(F.col("c_chg"), F.lit(0)) + F.col("_chg"))
        .cast("long")
        .alias("streak_id"),
        _null_when_outside(
            keys, F.when(F.col("is_pl") == 1, position - F.coalesce(last_nonpl, F.lit(0))).otherwise(F.lit(0))
        )
        .cast("int")
        .alias("current_pl_streak"),
        _null_when_outside(keys, indicator((F.col("is_pl") == 1) & (F.coalesce(next_pl, F.lit(0)) == 0)))
        .cast("int")
        .alias("is_pl_streak_end"),
    )
    return out


def _no_carry(df: DataFrame, names: list[str], like: dict[str, str] | None = None) -> DataFrame:
    """Null carry columns for plans without hot keys."""
    like = like or {}
    cols = [
        (F.lit(None).cast(df.schema[like[n]].dataType) if n in like else F.lit(None).cast("long")).alias(n)
        for n in names
    ]
    return df.select("*", *cols)


def _due_carry(loc: DataFrame, keys: list[str], time: str) -> DataFrame:
    """What each slice of a hot key needs from the slices before and after it."""
    sw = slice_order(keys)
    summary = (
        hot_rows(loc)
        .groupBy(*keys, SEG)
        .agg(
            F.count(F.lit(1)).alias("_cnt"),
            F.max(time).alias("_last_t"),
            F.min_by("is_pl", "_rn").alias("_first_pl"),
            F.max_by("is_pl", "_rn").alias("_last_pl"),
            F.max("_chg").alias("_inner_chg"),
            F.max("_nonpl_rn").alias("_max_nonpl"),
        )
    )
    carry = (
        summary.withColumn("c_prev_t", F.lag("_last_t").over(sw))
        .withColumn("c_prev_pl", F.lag("_last_pl").over(sw))
        .withColumn("c_next_pl", F.lead("_first_pl").over(sw))
        .withColumn("c_offset", F.coalesce(F.sum("_cnt").over(before(sw)), F.lit(0)).cast("long"))
    )
    carry = carry.withColumn(
        "_bchg",
        F.when(
            F.col("c_prev_pl").isNotNull() & (F.col("_first_pl") != F.col("c_prev_pl")), F.lit(1)
        ).otherwise(F.lit(0)),
    )
    carry = carry.withColumn(
        "c_chg",
        F.coalesce(F.sum(F.col("_inner_chg") + F.col("_bchg")).over(before(sw)), F.lit(0)) + F.col("_bchg"),
    ).withColumn(
        "c_last_nonpl",
        F.last(
            F.when(F.col("_max_nonpl").isNotNull(), F.col("_max_nonpl") + F.col("c_offset")), ignorenulls=True
        ).over(before(sw)),
    )
    return carry.select(*keys, SEG, "c_prev_t", "c_next_pl", "c_offset", "c_chg", "c_last_nonpl")


def add_contact_gaps(
    df: DataFrame,
    *,
    keys: Sequence[str] = ("lan",),
    time: str = "created_at",
    tie: str = "contact_id",
    type_col: str = "type",
    channels: Mapping[str, str] = CHANNEL_GAPS,
    gap_col: str = CONTACT_GAP,
    rows_per_segment: int,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Adds the whole days since the key's previous contact (any channel) and,
    on rows of each channel in ``channels``, since its previous contact of the
    same channel.  Contacts sharing an instant keep one row each."""
    keys = list(keys)
    order = [F.col(time).asc_nulls_last(), F.col(tie).asc()]
    seg, sliced = add_segments(df, keys, time, [tie], rows_per_segment, hot_source=hot_source)
    w = slice_window(keys, order)
    labels = list(channels)
    loc = seg.withColumn("_rn", F.row_number().over(w)).withColumn("_prev_t", F.lag(time).over(w))
    for i, label in enumerate(labels):
        loc = loc.withColumn(
            f"_p{i}",
            F.last(F.when(F.col(type_col) == F.lit(label), F.col(time)), ignorenulls=True).over(before(w)),
        )

    carry_names = ["c_prev_t", *[f"c_p{i}" for i in range(len(labels))]]
    if not sliced:
        out = _no_carry(loc, carry_names, {n: time for n in carry_names})
    else:
        out = attach_carry(loc, _gap_carry(seg, keys, time, type_col, labels), keys)
    prev_t = F.when(F.col("_rn") == 1, F.col("c_prev_t")).otherwise(F.col("_prev_t"))
    cols = [F.col(c) for c in seg.columns if c != SEG]
    cols.append(_null_when_outside(keys, days_between(prev_t, F.col(time))).cast("long").alias(gap_col))
    for i, label in enumerate(labels):
        prev_c = F.coalesce(F.col(f"_p{i}"), F.col(f"c_p{i}"))
        cols.append(
            _null_when_outside(
                keys, F.when(F.col(type_col) == F.lit(label), days_between(prev_c, F.col(time)))
            )
            .cast("long")
            .alias(channels[label])
        )
    return out.select(*cols)


def _gap_carry(seg: DataFrame, keys: list[str], time: str, type_col: str, labels: list[str]) -> DataFrame:
    """Per hot slice: the previous slice's last time, and per channel the
    last time of that channel in any earlier slice."""
    sw = slice_order(keys)
    summary = (
        hot_rows(seg)
        .groupBy(*keys, SEG)
        .agg(
            F.max(time).alias("_last_t"),
            *[F.max(F.when(F.col(type_col) == F.lit(label), F.col(time))).alias(f"_l{i}") for i, label in enumerate(labels)],
        )
    )
    carry = summary.select(
        *keys,
        SEG,
        F.lag("_last_t").over(sw).alias("c_prev_t"),
        *[F.last(f"_l{i}", ignorenulls=True).over(before(sw)).alias(f"c_p{i}") for i in range(len(labels))],
    )
    return carry


def add_group_contact_gaps(df: DataFrame, groups: Sequence[tuple[Column, Column]], **options) -> DataFrame:
    """The rows of ``group_contact_gaps`` in one frame, those without a key included."""
    return group_contact_gaps(df, groups, apart=False, **options)[0]


def group_contact_gaps(
    df: DataFrame,
    groups: Sequence[tuple[Column, Column]],
    *,
    apart: bool,
    keys: Sequence[str] = ("lan",),
    time: str = "created_at",
    tie: str = "contact_id",
    type_col: str = "type",
    channels: Mapping[str, str] = CHANNEL_GAPS,
    gap_col: str = CONTACT_GAP,
    rows_per_segment: int,
    hot_source: DataFrame | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> list[DataFrame]:
    """Copies each contact into the groups that hold it, with the gaps of
    ``add_contact_gaps`` among the contacts of that group alone.

    ``groups`` pairs a struct, whose fields become the copies' first columns, with the
    condition under which a row belongs to the group.  The latest earlier time is kept
    per group and channel while the rows pass once in order.  They are copied last, so
    that no shuffle grows with the number of groups.  What is kept per group does widen the
    rows that a task sorts, so slices have fewer rows the more groups there are.

    ``merge`` may make one row of repeated ones, with the same columns.  It gets the rows
    after their shuffle, with the slice as one more column to group by, so that a grouping
    by all columns that place a row needs no shuffle of its own.

    With ``apart``, ordinary keys come in a frame of their own, whose rows lie by ``keys``, so
    that later sums per key need no second shuffle.  If any key is sliced, those keys follow
    in a second frame.  Rows without a key are left out.
    """
    keys = list(keys)
    slice_rows = max(1, rows_per_segment // max(1, len(groups)))
    seg, sliced = add_segments(df, keys, time, [tie], slice_rows, hot_source=hot_source)
    if apart:
        parts = [(seg.where(F.col(SEG).isNull()), False), *([(hot_rows(seg), True)] if sliced else [])]
        # Shuffled here, so that the columns made for each group aren't.
        parts = [(gather_slices(part, keys, not cut), cut) for part, cut in parts]
    else:
        parts = [(gather_slices(seg, keys, False), sliced)]
    names = {"time": time, "tie": tie, "type_col": type_col, "channels": channels, "gap_col": gap_col}
    return [_gaps_in_groups(part, df.columns, groups, keys, cut, merge, **names) for part, cut in parts]


def _gaps_in_groups(
    seg: DataFrame,
    columns: list[str],
    groups: Sequence[tuple[Column, Column]],
    keys: list[str],
    sliced: bool,
    merge: Callable[[DataFrame], DataFrame] | None,
    *,
    time: str,
    tie: str,
    type_col: str,
    channels: Mapping[str, str],
    gap_col: str,
) -> DataFrame:
    """The copies and gaps of ``group_contact_gaps`` for rows that lie by slice."""
    held = [f"_in{g}" for g in range(len(groups))]
    if merge is not None:
        seg = merge(seg)
    seg = seg.select("*", *[F.coalesce(c, F.lit(False)).alias(name) for name, (_, c) in zip(held, groups)])
    w = slice_window(keys, [F.col(time).asc_nulls_last(), F.col(tie).asc()])
    times = {}
    for name in held:
        times[f"{name}_any"] = F.when(F.col(name), F.col(time))
        for i, label in enumerate(channels):
            times[f"{name}_{i}"] = F.when(F.col(name) & (F.col(type_col) == F.lit(label)), F.col(time))
    out = seg.select("*", *[F.last(t, ignorenulls=True).over(before(w)).alias(n) for n, t in times.items()])
    if sliced:
        slices = hot_rows(seg).groupBy(*keys, SEG).agg(*[F.max(t).alias(n) for n, t in times.items()])
        earlier = before(slice_order(keys))
        carry = slices.select(*keys, SEG, *[F.last(n, ignorenulls=True).over(earlier).alias(f"c{n}") for n in times])
        out = attach_carry(out, carry, keys)

    def gap(name: str) -> Column:
        previous = F.coalesce(F.col(name), F.col(f"c{name}")) if sliced else F.col(name)
        return _null_when_outside(keys, days_between(previous, F.col(time))).cast("long")

    copies = []
    for name, (group, _) in zip(held, groups):
        gaps = [gap(f"{name}_any").alias(gap_col)]
        for i, (label, column) in enumerate(channels.items()):
            gaps.append(F.when(F.col(type_col) == F.lit(label), gap(f"{name}_{i}")).alias(column))
        copies.append(F.when(F.col(name), F.struct(group.alias("_group"), *gaps)))
    out = out.select(F.inline(F.array_compact(F.array(*copies))), *columns)
    return out.select("_group.*", *columns, gap_col, *channels.values())


__all__ = ["add_contact_gaps", "add_due_sequence", "add_group_contact_gaps", "group_contact_gaps"]
