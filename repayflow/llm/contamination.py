"""Benchmark passages inside training documents.

A benchmark item is cut into windows of 13 consecutive words (an item with
fewer words is one window).  Every document word that lies in an occurrence of a
window is a hit.  Windows are held as a sorted set of hashes that is broadcast;
each document text is scanned once, and a hash hit is then verified word by
word.  A benchmark larger than the broadcast bound is scanned in several blocks,
one after the other, without a shuffle; each is released before the next is built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.storage import stored
from repayflow.llm.words import Words, slices, split_words, window

WINDOW_WORDS = 13
#: A document is contaminated when one word in so many, or more, is a hit.
WORDS_PER_HIT = 20
#: Bytes of benchmark text whose windows are broadcast together.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22


class Windows:
    """The windows of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW_WORDS):
        words = split_words(pa.array([text for _, text in items], pa.string()))
        owner = words.owners()
        at = np.arange(len(owner))
        first, last = words.first[owner], words.first[owner + 1]
        kept = (at + size <= last) | (at == first)
        at, stop = at[kept], np.minimum(at + size, last)[kept]
        keys = window(words.sums(), at, stop)
        order = np.argsort(keys, kind="stable")
        self.items = [name for name, _ in items]
        self.keys, self.starts, self.lengths, self.owner = keys[order], at[order], (stop - at)[order], owner[at][order]
        self.words = words.hashes
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in the texts: first word, number of words and item of each."""
        sums, owner = words.sums(), words.owners()
        room = words.first[1:][owner] - np.arange(len(owner))
        found = [np.zeros((3, 0), np.int64)]
        for length in np.unique(self.lengths):
            at = np.flatnonzero(room >= length)
            keys = window(sums, at, at + length)
            likely = self.filter[keys & np.uint64((1 << _FILTER_BITS) - 1)]
            at, keys = at[likely], keys[likely]
            low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
            copies = high - low
            row = np.repeat(low - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
            at = np.repeat(at, copies)
            same = self.lengths[row] == length
            at, row = at[same], row[same]
            for i in range(int(length)):
                same = words.hashes[at + i] == self.words[self.starts[row] + i]
                at, row = at[same], row[same]
            found.append(np.stack([at, np.full(len(at), length), self.owner[row]]))
        return tuple(np.concatenate(found, axis=1))


def _hits(words: Words, windows: Windows, runs: list[list[int]] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the words of a slice: whether each is hit; and the distinct (text, item) pairs."""
    start, length, item = windows.find(words)
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + length, -1)
    for text, run in enumerate(runs or []):
        edge[words.first[text] + np.array(run[::2], np.int64)] += 1
        edge[words.first[text] + np.array(run[1::2], np.int64)] -= 1
    hit = np.cumsum(edge)[:-1] > 0
    text = np.searchsorted(words.first, start, "right") - 1
    pairs = np.unique(np.stack([text, item]), axis=1)
    return hit, pairs[0], pairs[1]


def _runs(words: Words, hit: np.ndarray, text: int) -> np.ndarray:
    """Starts and ends, in turn, of the runs of hit words of one text."""
    own = hit[words.first[text] : words.first[text + 1]].astype(np.int8)
    return np.flatnonzero(np.diff(own, prepend=0, append=0))


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> list[Callable[[], Windows]]:
    """Functions that build the benchmark's windows, one for each of as many blocks as its size needs.

    An item without an id is named by an empty string; one without words has no windows.
    Items repeated with their text count once.
    """
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    place = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return [lambda b=b: Windows([tuple(r) for r in items.where(place == b).collect()]) for b in range(blocks)]


def _cut(words: Words, row: int, runs: np.ndarray) -> str:
    """One text without its runs of hit words."""
    at, kept = words.offsets[row], []
    for start, stop in (runs + words.first[row]).reshape(-1, 2):
        kept.append(words.data[at : words.starts[start]].tobytes())
        at = words.ends[stop - 1]
    return b"".join([*kept, words.data[at : words.offsets[row + 1]].tobytes()]).decode()


def _scanned(docs: DataFrame, benchmark: DataFrame, text_col: str, block_bytes: int, cut: bool = False) -> DataFrame:
    """Each document as one struct ``row``, with ``runs``, ``items``, ``n_words``,
    ``n_hit`` and, where ``cut`` asks for it, the text without its hits.

    Columns of the documents stay inside the struct, so their names cannot clash.
    """
    spark = docs.sparkSession
    place = docs.columns.index(text_col)
    rows = docs.select(F.struct("*").alias("row"))
    row_type = rows.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, runs array<int>, items array<string>, n_words bigint, n_hit bigint, cut string"
    shared = None
    for build in benchmark_blocks(benchmark, block_bytes=block_bytes):
        if shared:
            # Only one block is held at a time: its hits are stored before it makes way for the next.
            rows = stored(rows, "scanned-documents")
            shared.destroy()
        shared = spark.sparkContext.broadcast(build())

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            windows = shared.value
            for whole in batches:
                texts = pc.struct_field(whole.column(0), place)
                whole = pa.RecordBatch.from_arrays([*whole.columns[:3], texts], [*whole.schema.names[:3], "text"])
                for batch in slices(whole, "text"):
                    words = split_words(batch.column("text"))
                    earlier = batch.num_columns > 2
                    hit, text, item = _hits(words, windows, batch.column(1).to_pylist() if earlier else None)
                    items = batch.column(2).to_pylist() if earlier else [[] for _ in range(batch.num_rows)]
                    for t, i in zip(text.tolist(), item.tolist()):
                        items[t].append(windows.items[i])
                    counted = np.concatenate([[0], np.cumsum(hit)])
                    n_hit = counted[words.first[1:]] - counted[words.first[:-1]]
                    runs = [_runs(words, hit, t) if n else np.zeros(0, int) for t, n in enumerate(n_hit)]
                    texts = [_cut(words, t, run) if cut and len(run) else None for t, run in enumerate(runs)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0),
                            pa.array([r.tolist() for r in runs], pa.list_(pa.int32())),
                            pa.array(items, pa.list_(pa.string())),
                            pa.array(words.counts),
                            pa.array(n_hit),
                            pa.array(texts, pa.string()),
                        ],
                        ["row", "runs", "items", "n_words", "n_hit", "cut"],
                    )

        rows = rows.mapInArrow(scan, schema)
    enough = (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))
    return rows.withColumns({"items": F.array_sort(F.array_distinct("items")), "contaminated": enough})


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with its hit words and the benchmark items found in it.

    Columns: ``id_col``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of
    the sorted, comma-joined item ids), ``contaminated``, ``items`` and ``runs``
    (first and last + 1 word of each run of hits, in turn).  A null text has no
    words; repeated rows and null ids keep their rows; other columns are ignored.
    """
    rows = _scanned(docs.select(id_col, text_col), benchmark, text_col, block_bytes)
    return rows.select(
        F.col("row")[id_col].alias(id_col),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "items",
        "runs",
    )


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", passages: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without contaminated ones, or, with ``passages``, without their hit passages.

    All columns stay as they are, also those derived from a text that is cut.
    Documents below the contamination threshold are never touched.
    """
    rows = _scanned(docs, benchmark, text_col, block_bytes, cut=passages)
    if not passages:
        return rows.where(~F.col("contaminated")).select("row.*")
    text = F.when(F.col("contaminated"), F.col("cut")).otherwise(F.col("row")[text_col])
    return rows.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
