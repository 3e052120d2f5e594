"""Words and word windows of whole Arrow text columns, hashed with numpy.

A word is a run of letters, digits and non-ASCII characters, compared with A-Z
in lower case.  All work is done on the UTF-8 bytes of many texts at once.
Hashes are polynomial sums modulo 2**64, so the hash of any window comes from
two prefix sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that make up words, and those of other visible signs.
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True
IS_SIGN = ~IS_WORD
IS_SIGN[:33] = IS_SIGN[127] = False

_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, step: int):
        self.step, self.inverse = step, pow(step, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = np.ones(size, np.uint64), np.ones(size, np.uint64)
            self.up[1:], self.down[1:] = self.step, self.inverse
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the offsets of each text in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    if not len(column) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str | int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about ``size`` bytes (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of several texts: word ``i`` of text ``d`` is at ``first[d] + i``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def sums(self) -> np.ndarray:
        """Prefix sums from which ``window`` takes the hash of any run of words."""
        up, _ = _WORDS.to(len(self.hashes) + 1)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up[:-1], dtype=np.uint64)])


def window(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words from ``starts`` up to ``stops``."""
    _, down = _WORDS.to(len(sums))
    return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def split_words(column: pa.Array, members: np.ndarray = IS_WORD) -> Words:
    """Finds and hashes the words (or other runs of ``members``) of every text of a column."""
    data, offsets = text_bytes(column)
    inside = members[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    up, down = _BYTES.to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[:-1], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text of each.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    owner = words.owners()
    at = np.arange(len(owner))
    first, last = words.first[owner], words.first[owner + 1]
    kept = (at + size <= last) | (at == first)
    at, stop = at[kept], np.minimum(at + size, last)[kept]
    return window(words.sums(), at, stop), owner[kept]
