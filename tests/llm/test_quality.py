"""Quality grades: accuracy on documents that the model did not see."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from repayflow.llm.quality import grade, graded_labels, train


@pytest.fixture(scope="module")
def graded(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rated = graded_labels(labels).where("grade is not null")
    seen = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    model = train(docs, rated.where(seen))
    return grade(docs, model).join(rated.where(~seen), "doc_id").toPandas(), model


def test_unseen_documents(graded):
    rows, model = graded
    assert (rows.selected == (rows.grade == 2)).mean() > 0.9
    assert rows[rows.grade == 0].expected_grade.mean() + 1 < rows[rows.grade == 2].expected_grade.mean()
    assert model.thresholds[0] <= model.thresholds[1]


def test_odd_rows(spark, graded):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "the and of")], "doc_id long, text string").selectExpr("*", "1 as selected")
    got = grade(docs, graded[1]).collect()
    assert len(got) == 4 and not any(r.selected for r in got if r.doc_id)
    nothing = train(docs.limit(0), spark.createDataFrame([], "doc_id long, grade int"))
    assert grade(docs, nothing).count() == 4
