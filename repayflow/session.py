"""Session-level settings the library reads: checkpoint folder and slice size."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session setting that caps the rows one task sorts for one loan.
SEGMENT_ROWS_CONF = "spark.repayflow.segmentRows"
DEFAULT_SEGMENT_ROWS = 2_000_000


def segment_rows(spark: SparkSession, override: int | None = None) -> int:
    """Rows per time slice of a hot loan; a loan with more rows is split."""
    if override is not None:
        return int(override)
    return int(spark.conf.get(SEGMENT_ROWS_CONF, str(DEFAULT_SEGMENT_ROWS)))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins.  Only a local-mode session without the
    setting gets a fresh folder of its own, so tests and laptops work; on a
    cluster a missing setting is an error rather than a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs "
                "that checkpoint"
            )
        configured = tempfile.mkdtemp(prefix="repayflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder below the checkpoint folder for one run's tables.

    Spark creates the folder when it first writes there.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to a new folder below the checkpoint folder and reads it back.

    This cuts the lineage of rows that a job reads several times, and the size on
    disk tells Spark which joins may broadcast them."""
    path = fresh_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
