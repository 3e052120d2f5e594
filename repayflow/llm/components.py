"""Connected components of a link table, entirely in joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repayflow.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """Maps every linked node to the smallest node of its component.

    ``links`` has the columns ``a`` and ``b``; the result ``node`` and ``root``,
    with one row per node that has a link to another.  Each step hangs nodes
    onto the smallest neighbour, first the larger neighbours and then the
    smaller ones, which at least halves long chains.  Nodes with many links are
    reduced by aggregation, never gathered.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        hung = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = hung.where("a <> b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = stored(moved.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
