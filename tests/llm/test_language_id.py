"""Held-out accuracy of language identification, and its odd rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from repayflow.llm.language_id import MAX_BUCKETS, document_languages, identify, keep_identified, train


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    got = document_languages(spark, sf001)
    judged = got.join(truth, "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert len(judged) > 100
    assert sum(r.lang == r.lang_pred for r in judged) / len(judged) > 0.97


def grams(text):
    """Runs of one to three characters that hold a letter; all other signs count as blanks."""
    plain = "".join(c.lower() if c.isalpha() else " " for c in text) + " "
    return [g for n in (1, 2, 3) for i in range(len(plain) - n + 1) if (g := plain[i : i + n]).strip()]


def test_scores_equal_plain_bayes(spark):
    learned = [("en", "the cat and the dog"), ("en", "and of the house"), ("de", "der Hund und die Katze"), ("fr", "le chat, la maison"), ("fr", "où est-il ?")]
    texts = ["the Hund", "la la la", "und of", "xyz", "où", "Die 3 Katzen!"]
    model = train(spark.createDataFrame(learned, "lang string, text string"))
    got = identify(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()
    counts = {lang: Counter(g for k, t in learned if k == lang for g in grams(t)) for lang, _ in learned}
    for r in got:
        logs = {}
        for lang, own in counts.items():
            total = own.total() + 0.5 * MAX_BUCKETS
            logs[lang] = math.log(sum(k == lang for k, _ in learned) / len(learned)) + sum(math.log((own[g] + 0.5) / total) for g in grams(texts[r.doc_id]))
        best = max(logs, key=logs.get)
        assert r.lang_pred == best
        assert r.score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), abs=1e-9)


def test_odd_rows(spark):
    rows = [(1, "the and of", "en"), (2, "der die das", "de"), (3, None, "de"), (4, "???", None), (None, "und das", None), (5, "", "en"), (5, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    model = train(docs)
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in identify(docs, model).collect()))
    assert got == [(0, "de"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "und")]
    assert sorted(r.doc_id or 0 for r in keep_identified(docs, model).collect()) == [0, 1, 2]
    nobody = train(docs.limit(0))
    assert {r.lang_pred for r in identify(docs, nobody).collect()} == {"und"}
    assert sorted(r.doc_id or 0 for r in keep_identified(docs, nobody).collect()) == [0, 1, 2]
