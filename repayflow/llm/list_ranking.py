"""Places in a linked list and running totals along places, for lists of any length.

No step needs the whole list, or a large part of it, in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repayflow.llm.storage import stored

#: A list of up to this many elements is ordered by one task.
SHORT = 20_000
#: Places that one task adds up.
BLOCK = 20_000


def _order(table: pa.Table) -> pa.Table:
    """Places of a short list, by doubling the hops of all elements together."""
    ids, hop = table.column("id").to_numpy(), table.column("hop").to_numpy()
    following = table.column("next").fill_null(-1).to_numpy()
    by_id = np.argsort(ids)
    end = len(ids)
    last = following < 0
    at = np.append(np.where(last, end, by_id[np.minimum(np.searchsorted(ids, following, sorter=by_id), end - 1)]), end)
    left = np.append(np.where(last, 0, hop), 0)
    while (at != end).any():
        left, at = left + left[at], at[at]
    return pa.table({"id": ids, "place": left[:-1].max(initial=0) - left[:-1]})


def ranked(links: DataFrame, short: int = SHORT) -> DataFrame:
    """The ``place`` of every ``id`` in one linked list, from 0.

    ``links`` has the columns ``id`` and ``next``, whole numbers from 0; the last
    element's ``next`` is null.  In each round every element draws a coin, and one that
    drew heads takes in a follower that drew tails, so about a quarter of the list goes.
    What is left in the end is short and ordered at once; then the rounds are undone,
    latest first, each element standing behind the one that took it in.
    """
    live, rounds = stored(links.select(F.col("id").cast("long"), F.col("next").cast("long"), F.lit(1).cast("long").alias("hop")), "list"), []
    while live.count() > short:
        heads = lambda c: F.pmod(F.xxhash64(F.lit(len(rounds)), c), F.lit(2)) == 1
        takes = F.col("next").isNotNull() & heads("id") & ~heads("next")
        takers = live.where(takes).select(F.col("id").alias("by"), F.col("next").alias("id"), F.col("hop").alias("ahead"))
        tails = live.where(~heads("id")).join(takers, "id", "left")
        others = live.where(heads("id") & ~takes).select("*", F.lit(None).cast("long").alias("by"), F.lit(None).cast("long").alias("ahead"))
        step = stored(tails.select(others.columns).union(others), "list")
        rounds.append(step.where("by is not null").select("id", "by", "ahead"))
        live = step.select(F.coalesce("by", "id").alias("id"), "next", (F.col("hop") + F.coalesce("ahead", F.lit(0))).alias("hop"))
    places = stored(live.groupBy().applyInArrow(_order, "id bigint, place bigint"), "places")
    for taken in reversed(rounds):
        behind = taken.join(places.select(F.col("id").alias("by"), "place"), "by").select("id", (F.col("place") + F.col("ahead")).alias("place"))
        places = places.union(stored(behind, "places"))
    return places


def running(rows: DataFrame, place: str, values: Sequence[str], fold: Callable[[str], Column] = F.sum, join: Callable[[Column, Column], Column] = lambda a, b: a + b, block: int = BLOCK) -> DataFrame:
    """``rows`` with each of ``values`` folded up to and including the row, in order of ``place``.

    Places are distinct and dense, so that every block of them has as many rows.
    ``fold`` aggregates a column without nulls, with 0 for nothing; ``join`` joins two results.
    """
    rows = rows.withColumn("_block", F.floor(F.col(place) / block))
    # One row per block.
    blocks = rows.groupBy("_block").agg(*[fold(v).alias(f"_{v}") for v in values])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", *[F.coalesce(fold(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy("_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({v: fold(v).over(inside) for v in values}).join(blocks, "_block")
    return rows.withColumns({v: join(F.col(v), F.col(f"_{v}")) for v in values}).drop("_block", *[f"_{v}" for v in values])
