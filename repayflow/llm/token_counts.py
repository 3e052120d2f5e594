"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are split into pre-tokens, and every pre-token that a task has not met
before waits in a batch.  The batch is one ragged numpy array of symbols.  In
each step every pre-token merges all occurrences of its own lowest-ranked pair
at once, until no pair of the vocabulary is left; the surviving symbols are its
tokens.  Counts equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.words import slices

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512



def _pre_tokens(letters: str, numbers: str, spaces: str) -> str:
    """How byte-level BPE splits text before merging: letters, contractions,
    numbers and other signs with one leading space, then white space."""
    return (
        f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


PRE_TOKEN = regex.compile(_pre_tokens(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
#: The same split for texts of Latin-1 characters, with the classes spelled out, which is faster.
LATIN_PRE_TOKEN = re.compile(_pre_tokens("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"))
BEYOND_LATIN = re.compile(r"[^\x00-\xff]")

#: Known pre-tokens that a task keeps; beyond it the table starts afresh.
KNOWN = 1_000_000
_NONE = np.iinfo(np.int32).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """The merges of a byte-level BPE file, as arrays to look pairs up in."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(ids.values()) + 1
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in _byte_letters().items():
            self.byte_ids[byte] = ids[letter]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; the largest int32 where there is none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE)

    def count(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols that each pre-token ends with."""
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        counts = lengths.copy()
        symbols = self.byte_ids[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), lengths)
        while len(symbols) > 1:
            ranks = np.full(len(symbols), _NONE, np.int32)
            ranks[:-1] = np.where(owner[:-1] == owner[1:], self.rank(symbols[:-1], symbols[1:]), _NONE)
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(ranks, first)
            sizes = np.diff(np.append(first, len(symbols)))
            done = lowest == _NONE
            counts[owner[first[done]]] = sizes[done]
            merge = (ranks == np.repeat(lowest, sizes)) & (ranks != _NONE)
            # In a run of overlapping pairs (one symbol repeated) every other pair merges, from the left.
            at = np.flatnonzero(merge)
            if not len(at):
                break
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            kept = ~np.repeat(done, sizes)
            kept[at + 1] = False
            symbols, owner = symbols[kept], owner[kept]
            if not len(symbols):
                break
            if len(symbols) == 1:
                counts[owner[0]] = 1
        else:
            counts[owner] = 1
        return counts


class TokenCounter:
    """Counts tokens of texts, remembering the pre-tokens it has merged."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self.known: dict[str, int] = {}
        self.special = regex.compile("|".join(map(regex.escape, self.table.special)) or r"(?!)")

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text (null: none); a special token inside a text is one token."""
        if len(self.known) > KNOWN:
            self.known.clear()
        split, totals = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = self.special.split(text or "") if self.special.search(text or "") else [text or ""]
            totals[i] = len(parts) - 1
            find = (PRE_TOKEN if BEYOND_LATIN.search(text or "") else LATIN_PRE_TOKEN).findall
            split.append(find(parts[0]) if len(parts) == 1 else [t for part in parts for t in find(part)])
        new = list(set().union(*split).difference(self.known))
        if new:
            self.known.update(zip(new, self.table.count([t.encode() for t in new]).tolist()))
        for i, tokens in enumerate(split):
            totals[i] += sum(map(self.known.__getitem__, tokens))
        return totals


_counters: dict[str, TokenCounter] = {}


def vocabulary_path(name: str = VOCABULARY) -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counter(path: str) -> TokenCounter:
    """One counter per Python process and vocabulary, so that tasks share its known pre-tokens."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: its size in bytes and tokens, and whether it exceeds ``limit``.

    Columns: ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``.  A null text
    counts as empty.  Repeated rows and null ids keep their rows; other columns
    are ignored.  ``vocabulary`` is a file that every executor can read.
    """
    path = vocabulary or vocabulary_path()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for whole in batches:
            for batch in slices(whole, 1):
                texts = batch.column(1).to_pylist()
                sizes = pa.array([len((t or "").encode()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counter.counts(texts))], ["id", "n_bytes", "n_tokens"])

    return source.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every text of the ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"))
