"""Text quality on an ordered scale: cumulative-link regression over hashed text.

Documents are rated 0 (toxic), 1 (poor) or 2 (good).  One weight per hashed
feature is shared by all grades, and ordered thresholds cut the resulting score
into grades.  The model gives each text an expected grade and the probability
of reaching a chosen grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.words import IS_SIGN, IS_WORD, slices, split_words

GRADES = 3
BUCKETS = 1 << 18
#: Expected number of rated documents that the model is fitted on.
RATED_DOCS = 20_000
#: Rated documents that must hold a feature before it gets a weight.
MIN_DOCS = 5
#: ``CALM`` damps the first steps of a weight, so that rare features stay near zero.
EPOCHS, BATCH, RATE, SHRINK, CALM = 20, 128, 0.5, 1e-3, 1e-2


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, and their texts: words, runs of signs,
    and words repeated at once."""
    found, owner = [], []
    for salt, inside in ((0, IS_WORD), (1, IS_SIGN)):
        runs = split_words(column, inside)
        own = runs.owners()
        found.append((runs.hashes >> np.uint64(20)) + np.uint64(salt))
        owner.append(own)
        again = np.flatnonzero((np.diff(runs.hashes) == 0) & (np.diff(own) == 0))
        found.append(np.full(len(again), 2 + salt, np.uint64))
        owner.append(own[again])
    key = np.concatenate(found) % np.uint64(BUCKETS) + np.concatenate(owner).astype(np.uint64) * np.uint64(BUCKETS)
    key = np.unique(key)
    return (key % np.uint64(BUCKETS)).astype(np.int64), (key // np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class GradeModel:
    """Weights per feature and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, feature: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Probability of each text to reach grade 1, 2, ... (one column per grade)."""
        score = np.bincount(owner, self.weights[feature], texts)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit(feature: np.ndarray, owner: np.ndarray, grades: np.ndarray, levels: int = GRADES) -> GradeModel:
    """Fits by stochastic gradient steps with a step size per weight.

    ``feature`` and ``owner`` are ordered by text; rare features keep weight zero.
    """
    common = np.bincount(feature, minlength=BUCKETS) >= MIN_DOCS
    feature, owner = feature[common[feature]], owner[common[feature]]
    first = np.searchsorted(owner, np.arange(len(grades) + 1))
    shares = np.array([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, levels)]).clip(0.001, 0.999)
    model = GradeModel(np.zeros(BUCKETS), -np.log(shares / (1 - shares)))
    speed, pace = np.full(BUCKETS, CALM), np.full(levels - 1, CALM)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(grades))
        for start in range(0, len(order), BATCH):
            docs = order[start : start + BATCH]
            size = first[docs + 1] - first[docs]
            at = np.repeat(first[docs] - np.cumsum(size) + size, size) + np.arange(size.sum())
            own = np.repeat(np.arange(len(docs)), size)
            # Likelihood of the observed grade is the difference of two neighbouring tail probabilities.
            tail = np.hstack([np.ones((len(docs), 1)), model.reach(feature[at], own, len(docs)), np.zeros((len(docs), 1))])
            row, grade = np.arange(len(docs)), grades[docs]
            slope = tail * (1 - tail)
            chance = np.maximum(tail[row, grade] - tail[row, grade + 1], 1e-9)
            push = (slope[row, grade] - slope[row, grade + 1]) / chance
            used, place = np.unique(feature[at], return_inverse=True)
            step = np.bincount(place, push[own], len(used)) / len(docs) - SHRINK * model.weights[used]
            speed[used] += step * step
            model.weights[used] += RATE * step / np.sqrt(speed[used])
            cut = np.zeros(levels + 1)
            np.add.at(cut, grade, -slope[row, grade] / chance)
            np.add.at(cut, grade + 1, slope[row, grade + 1] / chance)
            cut = cut[1:levels] / len(docs)
            pace += cut * cut
            model.thresholds = np.maximum.accumulate(model.thresholds + RATE * cut / np.sqrt(pace))
    return model


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", rated_docs: int = RATED_DOCS) -> GradeModel:
    """Fits on about ``rated_docs`` rated documents, drawn by a hash of their id.

    ``ratings`` has ``id_col`` and ``grade_col`` (0 to 2); rows with a null in either
    are left out, and of several ratings of one document the lowest counts.
    """
    rated = ratings.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull()).groupBy(id_col).agg(F.min(grade_col).alias("grade"))
    share = min(1.0, rated_docs / max(1, rated.count()))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("rated")), F.lit(1 << 30)) / float(1 << 30)
    drawn = F.broadcast(rated.where(draw < share).select(F.col(id_col).alias("id"), "grade"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(drawn, "id").select("id", "text", "grade")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                feature, owner = features(batch.column(1))
                parts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(parts), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.int32()), lists], ["id", "grade", "features"])

    id_type = texts.schema["id"].dataType.simpleString()
    table = texts.mapInArrow(describe, f"id {id_type}, grade int, features array<int>").toArrow().sort_by("id")
    lists = table.column("features").combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.zeros(0, int)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return fit(flat, np.repeat(np.arange(len(size)), size), table.column("grade").to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text", least: int = 2, chance: float = 0.5) -> DataFrame:
    """One row per document: ``id_col``, ``expected_grade``, ``tail_probability``, ``selected``.

    ``tail_probability`` is the chance of grade ``least`` or better; documents with
    ``chance`` or more are selected.  A null or empty text has no features and gets
    the grade of an average one, but is never selected.  Repeated rows and null ids
    keep their rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                feature, owner = features(batch.column(1))
                reach = shared.value.reach(feature, owner, batch.num_rows)
                some = np.bincount(owner, minlength=batch.num_rows) > 0
                tail = reach[:, least - 1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(reach.sum(axis=1)), pa.array(tail), pa.array(some & (tail >= chance))],
                    ["id", "expected_grade", "tail_probability", "selected"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(rate, f"id {id_type}, expected_grade double, tail_probability double, selected boolean").withColumnRenamed("id", id_col)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2 out of the flags ``toxic`` and ``quality``; null where they don't tell."""
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.when(F.col("quality") == 1, 2).when(F.col("quality") == 0, 1))
    return labels.select("doc_id", rating.alias("grade"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade and selection of every document, learned from the ``labels`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return grade(docs, train(docs, graded_labels(spark.read.parquet(f"{tables}/labels.parquet"))))
