"""Intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repayflow.session import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to a new folder below ``spark.checkpoint.dir`` and reads it back.

    The result no longer depends on earlier shuffles, so a lost executor costs
    only the tasks that were running, and its size on disk tells Spark which
    joins may broadcast it.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
