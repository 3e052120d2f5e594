"""Published tables hold exactly the rows of the last complete run."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repayflow.plans.core import latest_snapshot
from repayflow.sources.published import publish, read_published
from tests import frames


def test_a_repeated_run_leaves_the_same_table(spark, tmp_path):
    table = str(tmp_path / "current_dues")
    dues = latest_snapshot(frames.dues(spark, frames.GOLDEN_DUES))
    for _ in range(2):
        publish(dues, table)
        got = read_published(spark, table)
        assert got.columns == dues.columns
        assert sorted(got.collect()) == sorted(dues.collect())


def test_failed_and_empty_runs(spark, tmp_path):
    table = str(tmp_path / "numbers")
    publish(spark.range(3), table)
    before = read_published(spark, table)
    with pytest.raises(PySparkException):
        publish(spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")), table)
    assert read_published(spark, table).count() == 3
    publish(spark.range(0), table)
    assert read_published(spark, table).count() == 0
    assert before.count() == 3
