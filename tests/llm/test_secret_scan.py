"""Secrets against a plain regular-expression search, and the ledger's behaviour."""

from __future__ import annotations

import hashlib
import random
import re

from repayflow.llm.secret_scan import RULES, Rule, redact_secrets, scan_secrets

PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def plain(text):
    spans = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [s for _, _, s in sorted(spans)]


def documents():
    """Made-up texts with invented credentials, some of them overlapping or too short."""
    rng = random.Random(11)
    bits = ["token", "=", ": ", '"', "api_key", "APIKEY", "password", " ", "AKIA", "ABCDEFGH12345678", "ab12" * 6, "é😀", "x", "12345", "secret", "\n", "fe" * 5]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(300)]
    return [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, texts[5]), (902, texts[5]), (None, texts[7]), (903, "word " * 20000 + "token=abcdef1")]


def test_spans_equal_a_plain_search(spark):
    rows = documents()
    got = scan_secrets(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")).collect()
    want = []
    for doc, text in rows:
        spans = plain(text)
        counts = [sum(s.startswith(k) for s in spans) for k in PATTERNS]
        want.append((doc, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest(), ",".join(spans)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_ledger_scans_only_what_is_new(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = spark.createDataFrame(documents(), "doc_id long, text string")
    first = sorted(map(tuple, scan_secrets(docs.limit(100), ledger=ledger).collect()), key=str)
    recorded = spark.read.parquet(ledger).count()
    assert sorted(map(tuple, scan_secrets(docs.limit(100), ledger=ledger).collect()), key=str) == first
    assert spark.read.parquet(ledger).count() == recorded
    whole = sorted(map(tuple, scan_secrets(docs, ledger=ledger).collect()), key=str)
    assert whole == sorted(map(tuple, scan_secrets(docs).collect()), key=str)
    recorded = spark.read.parquet(ledger).count()
    newer = (*RULES[:2], Rule("hex", "[0-9a-f]{12,}", version=2))
    again = scan_secrets(docs, rules=newer, ledger=ledger).collect()
    assert sum(r.n_hex for r in again) > sum(r[3] for r in whole)
    assert spark.read.parquet(ledger).where("tags = array('hex@2')").count() == recorded


def test_redaction(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    for doc, text in documents():
        if plain(text):
            assert "[secret]" in clean[doc]
            assert "ab12" * 6 not in clean[doc]
        else:
            assert clean[doc] == text
