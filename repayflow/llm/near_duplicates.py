"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its five-word shingles, and two documents are
near duplicates when the overlap of their multisets (sum of smaller counts over
sum of larger counts) is 0.8 or more.

1. Every text gets a signature.  Each shingle owns Poisson processes over its
   count axis, cut at powers of two; the points below a text's count compete
   for randomly drawn registers and the earliest one wins.  Two texts agree in a
   register with exactly the probability of their weighted overlap, and only
   the few earliest points have to be drawn.
2. Registers are banded.  In each band's bucket a text is paired with the most
   central text of the bucket, and with one that also shares the next band.
   The pairs grow with the number of texts, not with the square of a group.
3. Pairs are verified on the shingle counts of their whole texts.
4. A text that fails against a central text may still match others of that
   bucket.  Such texts and their neighbours are joined on their rarest
   shingles: two texts of enough overlap must share one of these.  Those pairs
   are verified too, unless both texts are already connected or their
   signatures differ too much.  So texts that only share some sentences, which
   leaves them no rare shingles, are told apart without being read again.
5. Connected verified pairs form a group.

Texts with the same words are one node from the start, so copies cost nothing
beyond their own row.  Buckets are reduced by aggregation before any join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.components import connected
from repayflow.llm.storage import stored
from repayflow.llm.words import Words, mix, shingles, slices, split_words

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: 20 bands of 4 registers miss a pair of overlap 0.8 with a chance of 3 in 100,000.
BANDS, BAND_REGISTERS = 20, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Shingles are counted in so many cells; a shared cell only makes a shingle look more common.
CELLS = 1 << 21

#: Each register gives one or two bits of a 128-bit sketch.  Sketches of a pair of overlap 0.8
#: differ in more bits than this with a chance of 3 in 10 million.
SKETCH_BITS_APART = 36

_LEVEL = 0xA0761D6478BD642F
_POINT = 0xE7037ED1A0B428DB


def _salt(step: int, of: int) -> np.uint64:
    return np.uint64(step * of % (1 << 64))


def _counted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text (44 bits of their hash), their texts and counts."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return keys & np.uint64((1 << 44) - 1), (keys >> np.uint64(44)).astype(np.int64), counts


def signatures(hashes: np.ndarray, owner: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """Weighted MinHash signatures, one row of ``registers`` numbers per text.

    ``hashes`` holds one entry per shingle occurrence and ``owner`` its text;
    every text from 0 to ``texts`` - 1 must own one.
    """
    shingle, text, count = _counted(hashes, owner)
    best = np.full(texts * registers, np.iinfo(np.uint64).max, np.uint64)
    total = np.bincount(text, count, minlength=texts)
    # So many points fill all registers but in a few texts, which go on to later points.
    horizon = registers * (np.log(registers) + 4) / np.maximum(total, 1)
    open_texts = np.ones(texts, bool)
    while open_texts.any():
        level = 0
        while True:
            low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            live = np.flatnonzero((count > low) & open_texts[text])
            if not len(live):
                break
            seed = mix(shingle[live] + _salt(level + 1, _LEVEL))
            time, step = np.zeros(len(live)), 0
            while len(live):
                step += 1
                draw = mix(seed + _salt(step, _POINT))
                time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
                early = time < horizon[text[live]]
                live, seed, time, draw = live[early], seed[early], time[early], mix(draw[early])
                place = text[live] * registers + ((draw >> np.uint64(40)) % np.uint64(registers)).astype(np.int64)
                rank = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | draw & np.uint64(0xFFFFFFFF)
                if width > 1:
                    under = low + (mix(draw + _salt(1, _LEVEL)) % np.uint64(width)).astype(np.int64) < count[live]
                    place, rank = place[under], rank[under]
                np.minimum.at(best, place, rank)
            level += 1
        open_texts = (best.reshape(texts, registers) == np.iinfo(np.uint64).max).any(axis=1)
        horizon = np.where(open_texts, horizon * 2, horizon)
    return (best & np.uint64(0xFFFFFFFF)).reshape(texts, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band; equal where all registers of the band are."""
    texts = len(signature)
    parts = signature.reshape(texts, signature.shape[1] // BAND_REGISTERS, BAND_REGISTERS)
    key = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64) + np.uint64(1), parts.shape[:2])
    for i in range(BAND_REGISTERS):
        key = mix(key * np.uint64(_POINT) + parts[:, :, i])
    return key.view(np.int64)


def sketches(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit halves per text; the closer two texts are, the fewer of their bits differ."""
    turned = np.concatenate([signature[:, 64:], signature[:, :64] >> np.uint64(1)], axis=1)
    places = np.arange(64, dtype=np.uint64)
    low, high = (((half[:, :64] & np.uint64(1)) << places).sum(axis=1, dtype=np.uint64) for half in (signature, turned))
    return low.view(np.int64), high.view(np.int64)


def _text_keys(column: pa.Array, words: Words) -> list[bytes | None]:
    """A digest of each text's words (of the text itself if it has none); null for null."""
    keys: list[bytes | None] = []
    for i in range(len(column)):
        a, b = words.first[i], words.first[i + 1]
        if b > a:
            keys.append(hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest())
        else:
            text = column[i].as_py()
            keys.append(None if text is None else hashlib.blake2b(b"text" + text.encode(), digest_size=16).digest())
    return keys


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, 1):
            words = split_words(batch.column(1))
            hashes, owner = shingles(words, SHINGLE_WORDS)
            present, owner = np.unique(owner, return_inverse=True)
            signature = signatures(hashes, owner, len(present))
            keys = band_keys(signature)
            halves = np.zeros((2, batch.num_rows), np.int64)
            halves[:, present] = sketches(signature)
            sizes = np.zeros(batch.num_rows + 1, np.int32)
            sizes[present + 1] = BANDS
            bands = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(keys.ravel()))
            text_keys = pa.array(_text_keys(batch.column(1), words), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), text_keys, bands, *map(pa.array, halves)], ["id", "mark", "node", "bands", "low", "high"]
            )


def overlap(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted overlap of two sorted arrays of shingle hashes, repeats included."""
    a, n = np.unique(left, return_counts=True)
    b, m = np.unique(right, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / max(1, len(left) + len(right) - shared)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tells for each pair (node, hub, text, hub_text) whether its texts overlap enough."""

    def bags(column: pa.Array) -> list[np.ndarray]:
        words = split_words(column)
        hashes, owner = shingles(words, SHINGLE_WORDS)
        return np.split(hashes, np.searchsorted(owner, np.arange(1, len(column))))

    for whole in batches:
        for batch in slices(whole, 2):
            hubs = batch.column(3).dictionary_encode()
            hub_bags = [b for part in slices(pa.RecordBatch.from_arrays([hubs.dictionary], ["t"]), 0) for b in bags(part.column(0))]
            which = hubs.indices.to_numpy()
            near = [overlap(bag, hub_bags[which[i]]) >= MIN_OVERLAP for i, bag in enumerate(bags(batch.column(2)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near, pa.bool_())], ["node", "hub", "near"])


def _numbered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each text, where a repeated one gets a new hash each time, and their texts."""
    hashes, owner = shingles(split_words(column), SHINGLE_WORDS)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    at = np.arange(len(hashes))
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])])[: len(at)]
    repeat = (at - np.maximum.accumulate(np.where(again, 0, at))).astype(np.uint64)
    return np.where(again, mix(hashes + repeat * np.uint64(_LEVEL)), hashes), owner


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for whole in batches:
        for batch in slices(whole, 1):
            counts += np.bincount((_numbered(batch.column(1))[0] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "count"])


def _rarest(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text: node, low, high, shingle, place, size and short.

    A text of ``size`` shingles shares at least 0.8 of them with any near
    duplicate, so the two have a common shingle among the rarest fifth of each.
    With a longer near duplicate, the common one is in the rarest ninth (``short``).
    """
    found = texts.mapInArrow(_count_cells, "cell bigint, count bigint").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["count"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                shingle, owner = _numbered(batch.column(1))
                count = shared.value[(shingle % np.uint64(CELLS)).astype(np.int64)]
                order = np.lexsort((shingle, count, owner))
                shingle, count = shingle[order], count[order]
                sizes = np.bincount(owner, minlength=batch.num_rows)
                size, place = sizes[owner], np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
                kept = (count > 1) & (place <= size - np.ceil(size * MIN_OVERLAP - 1e-6))
                short = place <= size - np.ceil(size * 2 * MIN_OVERLAP / (1 + MIN_OVERLAP) - 1e-6)
                of = pa.array(owner[kept])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(of) for c in (0, 2, 3)), *(pa.array(c[kept]) for c in (shingle.view(np.int64), place, size, short))],
                    ["node", "low", "high", "shingle", "place", "size", "short"],
                )

    columns = "node binary, low bigint, high bigint, shingle bigint, place bigint, size bigint, short boolean"
    return texts.select("node", "text", "low", "high").mapInArrow(pick, columns)


def _missed(tested: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (node, hub) that may be near duplicates though a central text came between them.

    ``tested`` has the verified pairs and those that failed (``near``), ``roots``
    the groups so far.  Only texts of different groups are paired.
    """
    ends = tested.select("node", "hub", "near").union(tested.select("hub", "node", "near"))
    # Stored before the join, so that Spark can split the neighbours of a very central text.
    failed = stored(ends.where("not near").select("node").distinct(), "failed-texts")
    around = ends.join(failed.withColumnRenamed("node", "hub"), "hub").select("node").union(failed).distinct()
    rows = _rarest(stored(texts.join(around, "node"), "open-texts")).join(roots, "node", "left")
    rows = stored(rows.withColumn("root", F.coalesce("root", "node")), "rare-shingles")
    # Texts of different groups are never both in the largest group that has a shingle.
    per_group = rows.groupBy("shingle", "root").agg(F.count("*").alias("texts"), F.max("short").alias("short"))
    largest = per_group.groupBy("shingle").agg(
        F.max(F.struct("texts", "root")).alias("most"), F.count("*").alias("groups"), F.max("short").alias("any_short")
    )
    largest = largest.where("groups > 1 and any_short").select("shingle", F.col("most.root").alias("largest"))
    rows = stored(rows.join(largest, "shingle").withColumn("other", F.col("root") != F.col("largest")).drop("largest"), "shared-rare-shingles")
    a, b = rows.where("short").alias("a"), rows.alias("b")
    # No more than what follows the first common shingle can be shared.
    enough = F.expr(f"least(a.size - a.place, b.size - b.place) >= (a.size + b.size) * {MIN_OVERLAP / (1 + MIN_OVERLAP)} - 1e-6")
    alike = F.expr(f"bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high) <= {SKETCH_BITS_APART}")
    fits = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & F.expr("a.size <= b.size") & enough & alike
    pairs = a.where("other").join(b, fits).select("a.node", F.col("b.node").alias("hub"))
    pairs = pairs.union(a.where("not other").join(b.where("other"), fits).select("a.node", F.col("b.node").alias("hub")))
    return pairs.select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).subtract(tested.select("node", "hub"))


def _tested(pairs: DataFrame, texts: DataFrame, label: str) -> DataFrame:
    """The pairs (node, hub) with ``near``: whether their texts overlap enough."""
    hub_texts = texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text"))
    both = pairs.join(texts, "node").join(hub_texts, "hub").select("node", "hub", "text", "hub_text")
    return stored(both.mapInArrow(_verify, "node binary, hub binary, near boolean"), label)


def _candidates(signed: DataFrame) -> DataFrame:
    """Pairs of different texts that share a band: (node, hub)."""
    n = BANDS
    # Equal texts have equal bands, so distinct() collapses copies before the shuffle.
    rows = (
        signed.where(F.size("bands") > 0)
        .select("node", "bands")
        .distinct()
        .select("node", F.posexplode("bands").alias("i", "band"), "bands")
        .select("node", "band", F.element_at("bands", (F.col("i") + 1) % n + 1).alias("next"))
    )
    crowded = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(rows.join(crowded, "band"), "shared-bands")
    central = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    ranked = shared.join(central, "node").select("node", "band", "next", F.struct("weight", "node").alias("rank"))
    pairs = None
    for keys in (["band"], ["band", "next"]):
        # The most central text of the bucket, and the least central of those that share two bands.
        pick = F.max("rank") if len(keys) == 1 else F.min("rank")
        hubs = ranked.groupBy(*keys).agg(pick.alias("hub"))
        found = ranked.join(hubs, keys).select("node", F.col("hub.node").alias("hub")).where("node <> hub")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct()


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts, with a hash that tells apart texts under one id."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))


def _members(source: DataFrame) -> DataFrame:
    """The group of every row of ``source``: id, mark, group_id and group_size."""
    id_type = source.schema["id"].dataType.simpleString()
    signed = stored(source.mapInArrow(_sign, f"id {id_type}, mark bigint, node binary, bands array<bigint>, low bigint, high bigint"), "text-signatures")
    pairs = stored(_candidates(signed), "candidate-pairs")
    involved = pairs.select("node").union(pairs.select(F.col("hub").alias("node"))).distinct()
    # One row stands for each text; the greatest has an id unless none has.
    carriers = signed.groupBy("node").agg(F.max(F.struct("id", "mark", "low", "high")).alias("row")).join(involved, "node")
    carriers = carriers.select("node", F.col("row.id").alias("of"), "row.mark", "row.low", "row.high")
    texts = stored(
        source.join(carriers, (source["mark"] == carriers["mark"]) & source["id"].eqNullSafe(carriers["of"])).select("node", "text", "low", "high"),
        "candidate-texts",
    )
    if texts.count() > texts.select("node").distinct().count():  # rows repeated with their id
        texts = stored(texts.dropDuplicates(["node"]), "candidate-texts")
    tested = _tested(pairs, texts, "tested-pairs")
    roots = connected(tested.where("near").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    if not tested.where("not near").isEmpty():
        more = _tested(stored(_missed(tested, texts, roots), "missed-pairs"), texts, "tested-missed-pairs").where("near").select("node", "hub")
        if not more.isEmpty():
            roots = connected(roots.union(more).toDF("a", "b"))
    member = stored(
        signed.select("id", "mark", "node").join(roots, "node", "left").select("id", "mark", F.coalesce("root", "node").alias("root")),
        "group-members",
    )
    # Stored before the join, so that Spark can split the rows of a very large group.
    groups = stored(
        member.where("root is not null").groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size")),
        "groups",
    )
    return member.join(groups, "root", "left").select(
        "id", "mark", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its group and the group's number of documents.

    Columns: ``id_col``, ``group_id`` (smallest id in the group), ``group_size``.
    A document without near duplicates is a group of its own.  Texts without
    words match only equal texts.  A null text matches nothing.  Repeated rows
    are copies like any other and keep their rows, and so do different texts
    under one id or without an id.  Other columns are ignored.
    """
    return _members(_marked(docs, id_col, text_col)).select(F.col("id").alias(id_col), "group_id", "group_size")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without all but the first (by id) of each near-duplicate group.

    All columns are kept.  Rows repeated with the same id and text count as one
    document.  Documents with a null id cannot be told apart and stay.
    """
    groups = _members(_marked(docs, id_col, text_col)).where("id is not null")
    extra = groups.where("id <> group_id").select(F.struct("id", "mark").alias("row")).distinct()
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"))
    kept = docs.join(extra, row == extra["row"], "left_anti")
    if groups.groupBy("id").count().where("count > 1").isEmpty():
        return kept
    known = F.col(id_col).isNotNull()
    return kept.where(known).dropDuplicates([id_col, text_col]).unionByName(kept.where(~known))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
