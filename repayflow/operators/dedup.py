"""Keeping one row per id: latest snapshot, or one of identical copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (put the winner first).

    ``row_number() ... = 1`` lets Spark insert a partial per-key limit before
    the shuffle, so repeated snapshots are cut map-side; one shuffle by key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
