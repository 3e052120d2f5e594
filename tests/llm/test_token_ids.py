"""Token ids against the tokenizers library, and the way back to the text."""

from __future__ import annotations

import hashlib
import json
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from repayflow.llm.token_counts import vocabulary_path
from repayflow.llm.token_ids import Codec, Vocabulary, codec, decode_texts, document_token_ids, encode_texts
from tests.llm.test_token_counts import ODD


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_ids_and_texts_equal_the_library():
    """The texts are drawn at random, to reach odd borders between tokens."""
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("ab \n'éª²日😀0-<|\x1c\xa0", k=rng.randint(1, 80))) for _ in range(2000)]
    texts += ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 40))) for _ in range(20000)]
    texts += ["".join(rng.choices("aAbBn", k=60)) for _ in range(2000)] + [c * n for c in "ae-=* \n" for n in range(1, 140)]
    library, own = Tokenizer.from_file(vocabulary_path()), codec(vocabulary_path())
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        packed = own.encode(text)
        assert ids(packed) == expected.ids, text
        assert own.decode(packed) == text == library.decode(expected.ids, skip_special_tokens=False)


def test_any_ids_decode_as_the_library_does():
    """Ids in random order mostly aren't valid UTF-8."""
    rng = np.random.default_rng(2)
    library, own = Tokenizer.from_file(vocabulary_path()), codec(vocabulary_path())
    for _ in range(300):
        some = rng.integers(0, 50257, 12)
        assert own.decode(some.astype("<u4").tobytes()) == library.decode(some.tolist(), skip_special_tokens=False)


def test_time_grows_with_the_length_of_a_run_of_letters():
    rng = random.Random(1)
    text = "".join(rng.choices("etaoinshrdlu", k=400_000))
    own = Codec(vocabulary_path())
    began = time.process_time()
    own.encode(text[:100_000])
    middle = time.process_time()
    own.encode(text)
    assert time.process_time() - middle < 12 * (middle - began)


def test_a_vocabulary_whose_merges_are_out_of_order_is_refused(tmp_path):
    spec = {"model": {"vocab": {"a": 0, "b": 1, "ab": 2, "aba": 3}, "merges": ["ab a", "a b"]}}
    (tmp_path / "v.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="before its halves"):
        Vocabulary(str(tmp_path / "v.json"))


def test_rows_nulls_and_clashing_columns(spark):
    rows = [(1, "hello world", 5), (1, "hello world", 5), (2, None, 6), (None, "", None), (3, "Zoë 日本" * 5, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = encode_texts(docs)
    got = decode_texts(encoded).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert {r.doc_id: r.n_tokens for r in got}[1] == 2
    assert decode_texts(encode_texts(docs.limit(0))).count() == 0


def test_table(spark, sf0001):
    library = Tokenizer.from_file(vocabulary_path())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = document_token_ids(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(expected)
        assert r.ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
