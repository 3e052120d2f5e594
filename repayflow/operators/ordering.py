"""Global 1-based positions in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark (``orderBy`` samples
the sort key, so even one huge key is spread over many tasks), each row takes
its partition number and index from ``monotonically_increasing_id``, the
result is checkpointed so those numbers are fixed, and a per-partition count
(one row per partition) gives each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repayflow import session

_PART_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: the row's 1-based place under ``order`` (a total order)."""
    session.checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    tagged = tagged.withColumn("_part", part).withColumn(
        "_idx", F.col("_mid") - F.shiftleft(F.col("_part"), _PART_BITS)
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long")).drop(
        "_mid", "_part", "_idx", "_offset"
    )
