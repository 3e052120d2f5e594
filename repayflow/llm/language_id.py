"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters and single blanks for everything else.
Runs of one, two and three characters are hashed into buckets.  Counts per
language come from a bounded sample of labelled documents; the resulting matrix
of log probabilities is small and is broadcast, and texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.words import slices

#: Expected number of labelled documents per language that the model learns from.
DOCS_PER_LANGUAGE = 5_000
#: Cells of the log-probability matrix; more languages get fewer buckets each.
MAX_CELLS = 1 << 22
MAX_BUCKETS = 1 << 16
UNKNOWN = "und"
_BLANK = 32
#: Characters that are hashed at once, which bounds memory for very long texts.
_PIECE = 1 << 19


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a blank if it is no letter."""
    table = np.full(0x110000, _BLANK, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _grams(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text of every n-gram that holds a letter, in pieces."""
    joined = "".join(f"{t or ''}\n" for t in texts)  # every text ends with a blank
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
    for start in range(0, len(codes), _PIECE):
        # Each piece also sees the two characters after it, so that no n-gram is lost.
        own = codes[start : start + _PIECE + 2]
        text = np.searchsorted(ends, np.arange(start, start + len(own)), "right")
        key, letter = np.zeros(len(own), np.uint64), np.zeros(len(own), bool)
        for size in (1, 2, 3):
            n = len(own) - size + 1
            if n <= 0:
                break
            key = key[:n] * np.uint64(0x9E3779B97F4A7C15) + own[size - 1 :] + np.uint64(1)
            letter = letter[:n] | (own[size - 1 :] != _BLANK)
            kept = np.flatnonzero(letter[:_PIECE] & (text[:n] == text[size - 1 :])[:_PIECE])
            mixed = key[kept]
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            yield ((mixed >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64), text[kept]


@dataclass
class LanguageModel:
    """Languages and, per language, log prior and log probabilities of the buckets."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability.

        A null text, or one without a letter, is unknown with probability 0.
        """
        scores = np.zeros((len(self.languages), len(texts)))
        seen = np.zeros(len(texts), bool)
        for bucket, text in _grams(texts, self.weights.shape[1]):
            if not len(text):
                continue
            first = np.flatnonzero(np.diff(text, prepend=-1))
            seen[text[first]] = True
            for row, weights in zip(scores, self.weights):
                row[text[first]] += np.add.reduceat(weights[bucket], first)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores += self.prior[:, None]
        best = scores.argmax(axis=0)
        certainty = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, seen)], np.where(seen, certainty, 0.0)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learns from documents that have a text and a language.

    About ``per_language`` documents of each language are read, drawn by a hash of
    their text; languages with fewer give all.  Ties between equal scores go to
    the language that sorts first.  Without labelled documents the model knows none.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = sorted((r.lang, r["count"]) for r in labelled.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1)))
    buckets = MAX_BUCKETS
    while buckets > 256 and buckets * len(sizes) > MAX_CELLS:
        buckets //= 2
    share = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    index = {lang: i for i, (lang, _) in enumerate(sizes)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in slices(whole, 0, 1 << 19):
                langs = batch.column(1).to_pylist()
                texts = batch.column(0).to_pylist()
                for lang in set(langs):
                    own = totals.setdefault(lang, np.zeros(buckets, np.int64))
                    for bucket, _ in _grams([t for t, k in zip(texts, langs) if k == lang], buckets):
                        own += np.bincount(bucket, minlength=buckets)
        for lang, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([index[lang]] * len(used), pa.int32()), pa.array(used), pa.array(own[used])], ["lang", "bucket", "n"])

    counted = labelled.where(draw < F.element_at(share, F.col("lang"))).mapInArrow(count, "lang int, bucket bigint, n bigint")
    counts = np.full((len(sizes), buckets), 0.5)
    for r in counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.lang, r.bucket] += r.n
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    prior = np.log(np.array([n for _, n in sizes]) / sum(n for _, n in sizes))
    return LanguageModel([lang for lang, _ in sizes], prior, weights)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred`` and ``score``, its probability.

    Only the text is looked at.  Repeated rows and null ids keep their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1, 1 << 19):
                langs, scores = shared.value.predict(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with ``min_score`` or more, all columns kept.

    A model that knows no language can reject none: then every text with a letter stays.
    """
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, place, 1 << 19):
                langs, scores = shared.value.predict(batch.column(place).to_pylist())
                yield batch.filter(pa.array((np.array(langs) != UNKNOWN) & (scores >= min_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: one in five, by its id (never without one)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every text of the ``documents`` table.

    The model learns from the documents that are not held out.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(docs.where(~held_out()).where("doc_id is not null"))
    return identify(docs, model).withColumn("held_out", held_out()).select("doc_id", "held_out", "lang_pred", "score")
