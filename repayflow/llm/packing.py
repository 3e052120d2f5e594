"""Best-fit packing of documents into training sequences of several lengths.

Documents go to sequences whole; one longer than the longest sequence is cut,
and its full pieces fill sequences of their own.  The rest is packed longest
first, each piece into the open sequence that it fills best.  If none has room,
a new sequence opens with the length that costs least per token it can expect
to hold, and in the end every sequence shrinks to the shortest permitted length
that holds its contents.

Documents are numbered and dealt by a hash of their number into shards of bounded
size, packed independently, so only the last sequences of a shard can be emptier
than in one large packing.  Copies of one row are dealt like any other rows.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.storage import stored
from repayflow.llm.token_counts import count_tokens

#: Permitted sequence lengths, in tokens.
LENGTHS = (512, 1024, 2048, 4096)
#: Cost of one sequence beyond its length, in tokens; favours fewer, longer ones.
SEQUENCE_COST = 32
SHARD_DOCS = 20_000


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS, cost: int = SEQUENCE_COST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packs pieces of 1 to ``max(lengths)`` tokens.

    Returns the sequence and the offset of each piece, and each sequence's length.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    tokens_up_to = np.cumsum(np.bincount(sizes, minlength=lengths[-1] + 1) * np.arange(max(lengths[-1] + 1, sizes.max(initial=0) + 1)))
    left, spare = int(sizes.sum()), 0
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with r free tokens is open
    for i in order.tolist():
        size = int(sizes[i])
        left -= size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
            spare -= room
        else:
            def price(length: int) -> float:
                rest = length - size
                waiting = left if rest >= size else min(left, int(tokens_up_to[rest]))
                return (length + cost) / (size + min(rest, max(0, waiting - spare)))

            room = min((c for c in lengths if c >= size), key=lambda c: (price(c), c))
            target = len(filled)
            filled.append(0)
        sequence[i], offset[i] = target, filled[target]
        filled[target] += size
        rest = room - size
        if rest:
            open_by_room.setdefault(rest, []).append(target)
            rooms |= 1 << rest
            spare += rest
    return sequence, offset, np.array([lengths[bisect_left(lengths, f)] for f in filled], np.int64)


def pack(sizes: DataFrame, id_col: str = "doc_id", size_col: str = "n_tokens", lengths: tuple[int, ...] = LENGTHS, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: ``id_col``, ``first_token`` and ``n_tokens`` of the piece, ``sequence_id``,
    ``sequence_length`` and ``offset``.  A document without tokens (0 or null) keeps
    one row without a sequence.  Repeated rows are packed each time they occur.
    """
    longest = max(lengths)
    rows = sizes.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long").alias("size"))
    # Stored with their numbers, so that a task that runs again deals its rows as before.
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    shards = max(1, -(-rows.count() // shard_docs))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))).drop("row")
    id_type = rows.schema["id"].dataType.simpleString()

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("id", "ascending")])
        size, shard = table.column("size").to_numpy(), int(table.column("shard")[0].as_py())
        pieces = np.maximum(1, -(-size // longest))
        row = np.repeat(np.arange(len(size)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = number * longest
        tokens = np.minimum(size[row] - first, longest)
        sequence, offset = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        length, some = np.zeros(len(row), np.int64), tokens > 0
        sequence[some], offset[some], made = best_fit(tokens[some], lengths)
        length[some] = made[sequence[some]]
        return pa.table(
            {
                "id": table.column("id").take(pa.array(row)),
                "first_token": first,
                "n_tokens": tokens,
                "sequence_id": pa.array((shard << 32) + sequence, mask=~some),
                "sequence_length": pa.array(length, mask=~some),
                "offset": pa.array(offset, mask=~some),
            }
        )

    columns = "first_token bigint, n_tokens bigint, sequence_id bigint, sequence_length bigint, offset bigint"
    return rows.groupBy("shard").applyInArrow(fill, f"id {id_type}, {columns}").withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Counts the tokens of each document once and packs them all."""
    return pack(count_tokens(docs, id_col, text_col), id_col, lengths=lengths)


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences for the ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
