"""The trie of conversation beginnings against one built in a dictionary, and its list ranking."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from repayflow.llm.conversation_trie import build_trie, with_end_digests
from repayflow.llm.list_ranking import ranked, running


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """One tuple per node: all columns but its number, and the digest of its ends."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[: len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("n,short", [(1, 5), (300, 50), (700, 10_000)])
def test_ranking(spark, n, short):
    order = random.Random(n).sample(range(5 * n), n)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    assert {r.id: r.place for r in ranked(links, short).collect()} == {x: i for i, x in enumerate(order)}


def test_running_totals_cross_blocks(spark):
    rows = spark.range(100).select("id", (F.col("id") * 7 % 11).alias("x"))
    got = running(rows, "id", ["x"], block=9).orderBy("id").collect()
    assert [r.x for r in got] == [sum(i * 7 % 11 for i in range(n + 1)) for n in range(100)]


def test_equals_a_trie_in_memory(spark):
    """Made-up turns from few texts, so that many beginnings are shared; some conversations are long."""
    rng = random.Random(8)
    texts = ["", "a", "é", "hello", "a b"]
    conversations = {c: [(rng.choice(["user", "bot"][: 1 + d % 2]), rng.choice(texts[: 2 + d])) for d in range(rng.randint(0, 7))] for c in range(3, 250)}
    conversations |= {c: conversations[9] for c in range(1000, 2300)} | {400: [("user", "a")] * 300, 401: [("user", "a")] * 299 + [("usera", "")]}
    rows = [(c, None if d == 0 else d, r or None, t or None, "x") for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "a", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None, 5]], "conv_id long")
    got = with_end_digests(build_trie(turns, everyone)).drop("node").collect()
    assert set(map(tuple, got)) == brute(conversations) and len(got) == len(set(got))


def test_repeated_rows_own_token_counts_and_nothing(spark):
    rows = [(1, 1, "u", "a", 5), (1, 1, "u", "a", 5), (2, 1, "u", "a", 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, tokens long")
    trie = build_trie(turns, tokens_col="tokens")
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in trie.nodes.collect()) == [(0, 1, 2, 5), (1, 1, 2, 5), (2, 1, 1, 0)]
    assert with_end_digests(build_trie(turns.limit(0))).count() == 0
