"""Near-duplicate groups against all pairs, and the signature's promise."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from repayflow.llm import near_duplicates
from repayflow.llm.near_duplicates import keep_one_per_group, near_duplicate_groups, signatures


def bag(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def overlap(a, b):
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def family():
    """Made-up texts: copies with a few words changed, repeated lines, and strangers."""
    rng, docs = random.Random(2), []
    for base in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(250)]
        for _ in range(12):
            copy = words.copy()
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(250)] = f"x{rng.randrange(9999)}"
            docs.append(" ".join(copy))
    line = "one line that is said again "
    return docs + [line * 40, line * 44, line * 10, "short text", "Short text.", "a b c d e f"]


def test_groups_equal_those_of_all_pairs(spark):
    texts = family()
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    root = list(range(len(texts)))
    bags = [bag(t.replace(".", "")) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if overlap(bags[i], bags[j]) >= 0.8:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    assert got == dict(enumerate(root))


def test_pairs_inside_a_template_are_found(spark):
    """Made-up texts that share 174 words: 0.79 overlap at most, but each has a copy that overlaps by 0.81 or more."""
    rng, docs = random.Random(5), []
    for own in range(300):
        words = [f"b{i}" for i in range(174)] + [f"o{own}x{i}" for i in range(23)]
        copy = words.copy()
        for at in rng.sample(range(2, 192, 6), 4):
            copy[at] = f"x{rng.randrange(10**9)}"
        docs += [" ".join(words), " ".join(copy)]
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert [r for r in got if r.group_id != r.doc_id - r.doc_id % 2 or r.group_size != 2] == []


def test_shared_sentences_do_not_multiply_the_pairs(spark, monkeypatch):
    """Made-up texts of 20 sentences out of 60 shared ones; every tenth text has a near copy."""
    counts, tested = [], near_duplicates._tested

    def counted(pairs, texts, label):
        counts.append(pairs.count())
        return tested(pairs, texts, label)

    monkeypatch.setattr(near_duplicates, "_tested", counted)
    rng, texts = random.Random(11), 1600
    sentences = [" ".join(f"w{rng.randrange(3000)}" for _ in range(10)) for _ in range(60)]
    docs = [" ".join(rng.sample(sentences, 20)) for _ in range(texts)]
    docs += [text + " with an end of its own" for text in docs[::10]]
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    groups = {r.doc_id: r.group_id for r in got.collect()}
    assert all(groups[texts + i] == groups[i * 10] for i in range(texts // 10))
    from_bands, from_rare_shingles = counts
    assert from_bands < 3 * texts and from_rare_shingles < texts / 10


def test_registers_agree_as_often_as_the_weighted_overlap():
    a, b = np.repeat(np.arange(300), 1 + np.arange(300) % 7), np.repeat(np.arange(40, 330), 1 + np.arange(290) % 5)
    scrambled = np.random.default_rng(0).integers(0, 2**63, 330, dtype=np.uint64)
    hashes, owner = np.concatenate([scrambled[a], scrambled[b]]), np.repeat([0, 1], [len(a), len(b)])
    one, two = signatures(hashes, owner, 2, 4096)
    assert abs((one == two).mean() - overlap(Counter(a.tolist()), Counter(b.tolist()))) < 0.03


def test_odd_rows(spark):
    rows = [(1, "same words here", 1), (2, "Same words, here!", 2), (2, "Same words, here!", 2), (3, None, 3), (4, None, 4), (5, "", 5), (6, "", 6), (7, "?!", 7), (None, "other", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted(((r.doc_id or 0, r.group_id, r.group_size) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == [(0, None, 1), (1, 1, 3), (2, 1, 3), (2, 1, 3), (3, 3, 1), (4, 4, 1), (5, 5, 2), (6, 5, 2), (7, 7, 1)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 7]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_under_one_id_or_none_are_told_apart(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(1, long), (None, long + " end"), (None, long + " end"), (5, long + " tail"), (5, "quite another text"), (5, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.group_id, r.group_size) for r in near_duplicate_groups(docs).collect()))
    assert got == [(0, 1, 4), (0, 1, 4), (1, 1, 4), (5, 1, 4), (5, 5, 2), (5, 5, 2)]
    kept = sorted((r.doc_id or 0, r.text) for r in keep_one_per_group(docs).collect())
    assert kept == [(0, long + " end"), (0, long + " end"), (1, long), (5, "quite another text")]
