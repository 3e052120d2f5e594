"""Licences by the digest of whole texts and lines."""

from __future__ import annotations

import random
import re
import textwrap

from repayflow.llm.licence_scan import SPELLINGS, find_licences, known_texts


def wrapped(text, width):
    """The text with its paragraphs filled anew, but for those that show a copyright line."""
    return "\n\n".join(p if re.search(r"(?i)copyright\s*([(<[]|\d)", p) else textwrap.fill(p, width, break_long_words=False) for p in text.split("\n\n"))


def test_whole_texts_and_notices(spark):
    mit = dict(known_texts())["MIT"]
    rows = [
        (1, mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 Somebody Else")),
        (2, "Some text.\nReleased under the MIT licence!\nMore text.\nlicensed under CC BY-NC 4.0"),
        (3, mit + "\nplus another clause"),
        (4, None), (5, ""), (6, "Copyright 2020 Somebody"), (7, "released under the MIT License at last"), (None, "GPLv3"), (2, "no licence"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as licence")
    got = sorted(((r.doc_id or 0, r.licence, r.notices) for r in find_licences(docs).collect()), key=str)
    assert [g for g in got if g[0] != 3 and g[0] != 1] == sorted([
        (0, "GPL-3.0", ["GPL-3.0"]), (2, None, ["CC-BY-NC-4.0", "MIT"]), (2, None, []), (4, None, []), (5, None, []), (6, None, []), (7, None, []),
    ], key=str)
    assert [g[1] for g in got if g[0] == 1] == ["MIT"] and [g[1] for g in got if g[0] == 3] == [None]
    assert find_licences(docs.limit(0)).count() == 0


def test_line_breaks_do_not_hide_a_licence(spark):
    rows = [(name, wrapped(dict(known_texts())[name], width)) for name, text in known_texts() if len(text) > 500 for width in range(40, 101)]
    rows = list(dict.fromkeys(rows))
    rows += [("ISC", dict(known_texts())["ISC"].replace("<year> <owner>", holder)) for holder in ("The Example Authors", "2020 Somebody", "(c) Somebody", "jExample")]
    found = find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [r for r in found if r.licence != r.doc_id] == []


def test_full_texts_are_known_with_and_without_title(spark):
    names = ["Apache-2.0", "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0"]
    whole = {name: text for name, text in known_texts() if len(text) > 500}
    assert sorted(whole) == names
    rows = [(name, text) for name, text in whole.items()] + [(name, text.strip().partition("\n\n")[2]) for name, text in whole.items()]
    rows.append(("BSD-3-Clause", whole["BSD-3-Clause"].replace("<owner>", "Somebody\nAll rights reserved.")))
    found = find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [r.doc_id for r in found if r.licence != r.doc_id] == []


def test_lookup_equals_a_plain_search(spark):
    """Made-up licences, and texts put together from their pieces and from copyright lines."""
    known = [("A", "You may use this work."), ("B", "Use it\nas authorized"), ("C", "share alike"), ("D", "Share alike!")]

    def reduced(text):
        lines = [[SPELLINGS.get(w, w) for w in re.findall("[0-9a-z\x80-\U0010ffff]+", line.lower())] for line in text.split("\n")]
        notice = lambda w: w[0] in ("copyright", "©") or w[:2] == ["c", "copyright"] or w == ["all", "rights", "reserved"]
        return [w for w in lines if w and not notice(w)]

    names = {tuple(sum(reduced(text), [])): name for name, text in reversed(known)}
    rng = random.Random(3)
    bits = ["you may use", "this work", "You may use this work", "use it", "as authorised", "SHARE alike", "Copyright 2020 X", "(c) Copyright Y", "© Z", "All rights reserved.", "c", "--", "", "all rights reserved here"]
    texts = ["".join(rng.choice(bits) + rng.choice(["\n", "\n", " "]) for _ in range(rng.randrange(5))) for _ in range(4000)]
    got = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), known).collect()
    assert len(got) == len(texts) and len({r.licence for r in got}) == 4
    for r in got:
        lines = reduced(texts[r.doc_id])
        assert r.licence == names.get(tuple(sum(lines, [])))
        assert r.notices == sorted({names[tuple(w)] for w in lines if tuple(w) in names})
