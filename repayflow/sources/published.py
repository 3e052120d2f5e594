"""Result tables that jobs renew as a whole while others read them."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(df: DataFrame, table: str) -> None:
    """Makes the rows of ``df`` the content of ``table``, a folder.

    Each run writes a folder of its own and is announced once it is complete, so
    readers never see half a table, a run that fails leaves the last one in place,
    and repeating a run leaves the same rows.  Earlier runs are kept.
    """
    run = time.time_ns()
    df.write.parquet(f"{table}/data/run={run}")
    df.sparkSession.range(run, run + 1, numPartitions=1).toDF("run").write.mode("append").parquet(f"{table}/runs")


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The rows that were published last."""
    run = spark.read.parquet(f"{table}/runs").agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{table}/data/run={run}")
