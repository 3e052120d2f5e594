"""Packing: every token placed once, nothing overlapping, little padding."""

from __future__ import annotations

import numpy as np

from repayflow.llm.packing import best_fit, pack


def test_best_fit_places_every_piece_once():
    sizes = np.random.default_rng(1).integers(1, 4097, 3000)
    sequence, offset, length = best_fit(sizes)
    for s in range(len(length)):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert (offset[own] == np.cumsum(sizes[own]) - sizes[own]).all()
        assert sizes[own].sum() <= length[s]
        assert length[s] == 512 or sizes[own].sum() > length[s] // 2
    assert length.sum() < 1.03 * sizes.sum()


def plain_best_fit(sizes, lengths, cost):
    """Looks at every open sequence for every piece; returns contents and length of each sequence."""
    rest, opened = sorted(sizes, reverse=True), []
    while rest:
        size = rest.pop(0)
        fitting = [s for s in opened if s["room"] >= size]
        if not fitting:
            spare = sum(s["room"] for s in opened)

            def price(length):
                small = sum(n for n in sizes if n <= length - size)
                waiting = sum(rest) if length - size >= size else min(sum(rest), small)
                return (length + cost) / (size + min(length - size, max(0, waiting - spare)))

            fitting = [{"room": min((c for c in lengths if c >= size), key=lambda c: (price(c), c)), "sum": 0}]
            opened += fitting
        best = min(reversed(fitting), key=lambda s: s["room"])  # of equal ones the last changed
        opened = [s for s in opened if s is not best] + [best]
        best["room"] -= size
        best["sum"] += size
    return sorted((s["sum"], min(c for c in lengths if c >= s["sum"])) for s in opened)


def test_best_fit_equals_a_plain_search():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 7, 40, 150):
        for lengths in ((16,), (8, 16, 40), (5, 64)):
            sizes = rng.integers(1, max(lengths) + 1, n)
            sequence, _, length = best_fit(sizes, lengths, 2)
            contents = np.bincount(sequence, sizes, minlength=len(length)).astype(int)
            assert sorted(zip(contents.tolist(), length.tolist())) == plain_best_fit(sizes.tolist(), lengths, 2)


def test_small_packing_by_hand():
    sequence, offset, length = best_fit(np.array([5, 3, 2]), (4, 10), 0)
    assert sequence.tolist() == [0, 0, 0] and offset.tolist() == [0, 5, 8] and length.tolist() == [10]
    sequence, _, length = best_fit(np.array([4, 4]), (4, 10), 0)
    assert length.tolist() == [4, 4]


def test_documents_keep_all_their_tokens(spark):
    rows = [(1, 9000), (1, 9000), (2, 0), (3, None), (None, 700), (4, 4096), (5, 1)] + [(i, i % 800) for i in range(10, 400)]
    got = pack(spark.createDataFrame(rows, "doc_id long, n_tokens int"), shard_docs=50).collect()
    assert sum(r.n_tokens for r in got) == sum(n or 0 for _, n in rows)
    assert {r.doc_id for r in got} == {d for d, _ in rows}
    assert all((r.sequence_id is None) == (r.n_tokens == 0) for r in got)
    used = {}
    for r in got:
        if r.n_tokens:
            used.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.offset + r.n_tokens))
    for (_, length), spans in used.items():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= length
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_copies_of_one_row_are_spread_over_shards(spark):
    rows = spark.range(4000).selectExpr("7L as doc_id", "100 as n_tokens", "'x' as sequence_id", "1 as row", "2 as shard")
    got = pack(rows, shard_docs=500)
    assert got.columns == ["doc_id", "first_token", "n_tokens", "sequence_id", "sequence_length", "offset"]
    shards = got.selectExpr("sequence_id >> 32 as shard").groupBy("shard").count().collect()
    assert len(shards) == 8 and max(r["count"] for r in shards) < 700 and sum(r["count"] for r in shards) == 4000
    assert pack(rows.limit(0)).count() == 0
