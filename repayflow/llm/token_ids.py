"""Token ids of whole texts under a byte-level BPE vocabulary, and texts from ids.

The encoder never merges.  An Aho-Corasick automaton finds every token that occurs
in a pre-token, and the encoder walks from left to right with the longest one at each
place.  Two tokens may stand side by side only if merging would have left the border
between them alone; that is worked out once per pair and kept.  Where a token doesn't
fit, the next shorter one is tried, and a place from which nothing fits is never
entered again, so the time grows with the length of the text.  Exactly one sequence
of tokens fits at every border, and it is the one that merging by rank gives.

The decoder looks bytes up in one table with an offset for each token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.token_counts import BEYOND_LATIN, LATIN_PRE_TOKEN, PRE_TOKEN, vocabulary_path
from repayflow.llm.words import slices

#: Pre-tokens and pairs that a process remembers; beyond it the tables start afresh.
REMEMBERED = 1_000_000
#: Longer pre-tokens are rare and not remembered.
REMEMBERED_LENGTH = 64
#: Bytes of token ids that are decoded at a time.
DECODED_BYTES = 2 << 20
_NEVER = np.iinfo(np.int64).max


def _letter_bytes() -> dict[str, str]:
    """The byte (as the character of that number) behind each letter of a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class Vocabulary:
    """The tokens of a byte-level BPE file: how they merge, border on each other and read."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _letter_bytes()
        self.ids: dict[str, int] = {"".join(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if set(t) <= letters.keys()}
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_at: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = ("".join(map(letters.__getitem__, t)) for t in pair)
            halves, whole = (self.ids[left], self.ids[right]), self.ids[left + right]
            if whole in self.made_at or any(len(t) > 1 and self.made_at.get(i, _NEVER) > rank for t, i in zip((left, right), halves)):
                raise ValueError(f"merge {rank} of {path} makes a token again or before its halves")
            self.halves[whole], self.merge_rank[halves], self.made_at[whole] = halves, rank, rank
        self._borders: dict[tuple[int, int], bool] = {}
        self._index()
        self._read_table()

    def _index(self) -> None:
        """The automaton of all tokens that merging can produce, and the next shorter token at the start of each."""
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}
        self.length: dict[int, int] = {}
        reachable: dict[str, int] = {}
        for token, i in sorted(self.ids.items(), key=lambda item: (len(item[0]), item[1])):
            if i in self.halves:
                left, right = self.halves[i]
                if not (left in self.length and right in self.length and self._apart(left, right, self.made_at[i])):
                    continue
            elif len(token) != 1:
                continue
            self.shorter[i] = next((reachable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in reachable), -1)
            self.length[i] = len(token)
            reachable[token] = i
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()

    def _read_table(self) -> None:
        texts = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        sizes = np.zeros(max(texts) + 2, np.int64)
        for i, t in texts.items():
            sizes[i + 1] = len(t)
        self.offsets = np.cumsum(sizes)
        self.bytes = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)

    def _apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether merging leaves the border between two tokens alone, looking at merges before ``until``.

        Undoes the merges that made both tokens, latest first.  At every stage the two
        parts at the border exist side by side until one of them is used up; a merge of
        the two that ranks before that moment would have joined the tokens.  Of equal
        merges the left one comes first.
        """
        left_ends, right_ends = until, until
        while True:
            joined = self.merge_rank.get((left, right), _NEVER)
            if joined < left_ends and (joined <= right_ends if right_ends != until else joined < until):
                return False
            left_made, right_made = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            # The part made last is taken apart; of two made by equal merges, the right one was made last.
            if left_made > right_made:
                left_ends, left = left_made, self.halves[left][1]
            else:
                right_ends, right = right_made, self.halves[right][0]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side."""
        pair = (left, right)
        known = self._borders.get(pair)
        if known is None:
            if len(self._borders) > REMEMBERED:
                self._borders.clear()
            known = self._borders[pair] = self._apart(left, right)
        return known

    def encode(self, token: bytes) -> list[int]:
        """Ids of one pre-token."""
        text = token.decode("latin-1")
        longest = [-1] * len(text)
        for end, (size, i) in self.automaton.iter(text):
            if longest[end + 1 - size] < 0 or size > self.length[longest[end + 1 - size]]:
                longest[end + 1 - size] = i
        out: list[int] = []
        dead = bytearray(len(text) + 1)
        at, candidate = 0, longest[0]
        while at < len(text):
            while candidate >= 0:
                if not dead[at + self.length[candidate]] and (not out or self.fits(out[-1], candidate)):
                    break
                candidate = self.shorter[candidate]
            if candidate >= 0:
                out.append(candidate)
                at += self.length[candidate]
                candidate = longest[at] if at < len(text) else -1
            else:
                dead[at] = 1
                last = out.pop()
                at -= self.length[last]
                candidate = self.shorter[last]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes behind a run of ids; an unknown id has none."""
        ids = ids[ids < len(self.offsets) - 1]
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


class _PreTokens(dict):
    """Packed ids of the pre-tokens met so far; encodes a new one when it is looked up."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, token: str) -> bytes:
        packed = np.array(self.vocabulary.encode(token.encode()), "<u4").tobytes()
        if len(token) <= REMEMBERED_LENGTH:
            self[token] = packed
        return packed


class Codec:
    """Encodes whole texts to packed ids and back."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.known = _PreTokens(self.vocabulary)
        special = self.vocabulary.special
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")" if special else "((?!))")

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids; a special token's string inside the text is that token."""
        text = text or ""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        find = (PRE_TOKEN if BEYOND_LATIN.search(text) else LATIN_PRE_TOKEN).findall
        parts = self.special.split(text)
        packed = [b"".join(map(self.known.__getitem__, find(part))) if n % 2 == 0 else self.vocabulary.special[part].to_bytes(4, "little") for n, part in enumerate(parts)]
        return b"".join(packed)

    def decode(self, packed: bytes | None) -> str:
        """The text behind packed ids; bytes that aren't UTF-8 become replacement characters."""
        packed = packed or b""
        pieces = (packed[at : at + DECODED_BYTES] for at in range(0, len(packed), DECODED_BYTES))
        return b"".join(self.vocabulary.decode(np.frombuffer(p, "<u4").astype(np.int64)) for p in pieces).decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """One codec per Python process and vocabulary, so that tasks share what it remembers."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the layout
    that training jobs map into memory.  A null text counts as empty and has no ids.
    Repeated rows and null ids keep their rows; other columns are ignored.
    ``vocabulary`` is a file that every executor can read.
    """
    path = vocabulary or vocabulary_path()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(path)
        for whole in batches:
            for batch in slices(whole, 1):
                packed = [encoder.encode(t) for t in batch.column(1).to_pylist()]
                counts = pa.array([len(p) // 4 for p in packed], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(packed, pa.binary())], ["id", "n_tokens", "token_ids"])

    return source.mapInArrow(encode, f"id {id_type}, n_tokens bigint, token_ids binary").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, ids_col: str = "token_ids", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the text behind ``ids_col`` as ``text_col``, which it replaces if there is one.

    Null ids give an empty text.  All other columns stay.
    """
    path = vocabulary or vocabulary_path()
    kept = encoded.drop(text_col)
    place = kept.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec(path)
        for whole in batches:
            for batch in slices(whole, place):
                texts = pa.array([decoder.decode(p) for p in batch.column(place).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text_col])

    return kept.mapInArrow(decode, kept.withColumn(text_col, F.lit("")).schema)


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the token ids of every text of ``documents``, and of the text that they decode to.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    decoded = decode_texts(encode_texts(spark.read.parquet(f"{tables}/documents.parquet")), text_col="decoded")
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
