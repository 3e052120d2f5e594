"""Token counts against the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from repayflow.llm.token_counts import count_tokens, token_counter, vocabulary_path

# Texts made up to reach odd paths of the split and of the merges.
ODD = ["", "a", "aaaa", "ab" * 300, " " * 101, "x<|endoftext|>y<|endoftext|>", "\n\n \t  a", "日本語テキスト😀😀",
       "don't I'LL we've 's", "\x00\x01\x1c \x1d", "\x85\xa0\x85 a", "½² ³x", "0" * 999, "é́ ñ ß", "一二 3"]


def test_counts_equal_the_library():
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab \n'éª²日😀0-<|\x1c\xa0", k=rng.randint(1, 80))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoinshrdlu", k=5000))]
    library = Tokenizer.from_file(vocabulary_path())
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counter(vocabulary_path()).counts(texts).tolist() == expected


def test_rows_nulls_and_clashing_columns(spark):
    rows = [(1, "hello world", 5), (1, "hello world", 5), (2, None, 6), (None, "", None)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 11, 2, False), (1, 11, 2, False), (2, 0, 0, False), (None, 0, 0, False)], key=str
    )
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
