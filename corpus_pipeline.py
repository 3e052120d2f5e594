"""Prepares a document table for language-model training, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a table.  All but the
last return documents with the columns they came with; the last returns the place
of every document in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repayflow.llm import contamination, language_id, near_duplicates, packing, secret_scan
from repayflow.llm.storage import stored


def recognised_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without a recognisable language."""
    return language_id.keep_identified(docs, language_id.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return contamination.remove_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Masks secrets in the texts; every document stays."""
    return secret_scan.redact_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("languages", recognised_languages),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Runs all stages on the ``documents`` table, storing the result of each."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
