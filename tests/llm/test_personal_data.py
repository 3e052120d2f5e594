"""Personal data against plain regular expressions, and what contexts add."""

from __future__ import annotations

import hashlib
import random
import re

from repayflow.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [s for _, _, s in sorted(found)]


def test_pattern_spans_equal_a_plain_search(spark):
    """The texts and the data in them are made up."""
    rng = random.Random(8)
    bits = ["ab@cd.ef", "@", ".", "1.2.3.4", "300.1.1.1", "0001", "4111 1111 1111 1111", "+49 (30) 1234-5678", " ", "-", "x", "é", "12", "+1", "a.b-c", "\n", "256", "00000000000000"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(1500)] + ["a" * 50000 + "@", "1" * 20000, "+1" + " " * 20000]
    rows = [*enumerate(texts), (9000, None), (9001, ""), (9001, ""), (None, texts[4])]
    got = find_personal_data(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, base int"), min_seeds=10**6).collect()
    want = []
    for doc, text in rows:
        spans = plain(text)
        want.append((doc, *(sum(s.startswith(k) for s in spans) for k in PLAIN), hashlib.sha256(",".join(spans).encode()).hexdigest(), ",".join(spans)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_contexts_reveal_numbers_that_no_pattern_finds(spark):
    """Made-up phone numbers; some lack the country code that the pattern needs."""
    rows = [(i, f"word{i} please call me: +49 30 55500{i:03d} soon") for i in range(40)]
    rows += [(100, "now call me: 030/5550999 soon"), (101, "order number 5550999888 soon"), (102, "nothing here")]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == "phone:13:24" and got[101] == "" and got[102] == "" and got[3].startswith("phone:")


def test_learned_values_teach_further_contexts(spark):
    """Made-up numbers and addresses; "own fax:" never stands before anything that a pattern finds."""
    rows = [(i, f"word{i} please call me: +49 30 55500{i:03d} soon") for i in range(60)]
    rows += [(100 + i, f"now call me: 030 555 1{i:03d} soon") for i in range(8)] + [(200 + i, f"my own fax: 030 555 1{i:03d}, thanks") for i in range(8)]
    rows += [(300, "my own fax: 555 123 4567 is new"), (301, "order number 555 123 4567 soon"), (302, "my own fax: none")]
    rows += [(400 + i, f"please write to: user{i}@example.org today") for i in range(30)] + [(500, "then write to: name[at]example.org today")]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == "phone:13:25" and got[300] == "phone:12:24" and got[500] == "email:15:34"
    assert got[301] == "" and got[302] == ""


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
