"""Benchmark windows in documents against a plain search of the same words."""

from __future__ import annotations

import hashlib
import random
import re

from repayflow.llm.contamination import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        target = words(item)
        size = min(13, len(target))
        grams = {tuple(target[i : i + size]) for i in range(len(target) - size + 1)} if target else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in grams:
                hit.update(range(i, i + size))
                found.add("" if name is None else str(name))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


def sample():
    """Made-up texts of few different words, so that windows recur, overlap and nearly match."""
    rng = random.Random(5)

    def text(n):
        return " ".join(rng.choice(["a", "B,", "é", "cd.", "日本", "x-y"]) for _ in range(n))

    items = [(1, text(30)), (2, text(13)), (3, text(4)), (10, "..."), (None, text(20)), (4, None), (5, text(9)), (5, text(9))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)]
    docs += [(200, f"Start {items[0][1]} END"), (201, items[1][1].upper()), (202, None), (202, None), (None, ""), (203, "z " * 900 + items[0][1])]
    return docs, items


def test_hits_items_and_decision(spark):
    docs, items = sample()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(((d, *expected(t, items)) for d, t in docs), key=str)
    for block in (8 << 20, 40):
        got = find_contamination(frame, bench, block_bytes=block).drop("items", "runs").collect()
        assert sorted(map(tuple, got), key=str) == want


def test_removal_keeps_clean_documents_and_all_columns(spark):
    docs, items = sample()
    items = items[:2]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    kept = remove_contamination(frame, bench).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(((*d, 1) for d in docs if not expected(d[1], items)[-1]), key=str)
    cut = {r.doc_id: r.text for r in remove_contamination(frame, bench, passages=True).collect()}
    assert len(cut) == len({d for d, _ in docs})
    assert words(cut[200]) == ["start", "end"] and words(cut[201]) == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).first().n_hit == 0
    assert find_contamination(docs.limit(0), none).count() == 0
