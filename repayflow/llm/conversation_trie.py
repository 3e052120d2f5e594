"""The trie of shared conversation beginnings, and what storing each of them once saves.

Conversations that begin with the same turns share the nodes of these turns.  Figures
of whole subtrees come from an Euler tour: every node has an arc that enters it and one
that leaves it, the tour's arcs form one linked list, and once the list is ranked the
figures of a subtree are the difference of two running totals.  So neither long
conversations nor beginnings that very many of them share end up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repayflow.llm.list_ranking import ranked, running
from repayflow.llm.storage import stored
from repayflow.operators.ordering import with_positions

#: Ids that are joined to one piece of text before hashing.
PIECE = 500


@dataclass(frozen=True)
class Trie:
    """``nodes`` and, for every conversation, the node at which it ends (``members``).

    Columns of ``nodes``: ``node`` (a number from 1, the root's), ``conv_id`` (its smallest
    conversation), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    and ``saved_tokens``.  Columns of ``members``: ``conv_id`` and ``node``.
    """

    nodes: DataFrame
    members: DataFrame


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: its ``depth``, and two numbers each for all turns up to it and before it.

    The numbers combine hashes of 120 bits of every turn and its depth, so equal
    beginnings have equal numbers and others differ.
    """
    placed = with_positions(turns, [F.asc("conv"), F.asc_nulls_first("turn"), F.asc("a"), F.asc("b")])
    first = placed.groupBy("conv").agg(F.min("position").alias("first"))
    deep = placed.join(first, "conv").withColumn("depth", F.col("position") - F.col("first") + 1)
    deep = deep.select("conv", "position", "depth", "tokens", *[F.xxhash64(F.lit(n), "depth", "a", "b").alias(c) for n, c in enumerate("ab")])
    deep = stored(deep.withColumns({"own_a": F.col("a"), "own_b": F.col("b")}), "turns")
    total = stored(running(deep, "position", ["a", "b"], F.bit_xor, _xor), "turns")
    start = total.where("depth = 1").select("conv", *[_xor(F.col(c), F.col(f"own_{c}")).alias(f"start_{c}") for c in "ab"])
    total = total.join(start, "conv").withColumns({c: _xor(F.col(c), F.col(f"start_{c}")) for c in "ab"})
    return total.select("conv", "depth", "tokens", "a", "b", *[_xor(F.col(c), F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"])


def _subtrees(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of the subtree of every ``node``, from the Euler tour.

    Arc 2v enters node v and arc 2v + 1 leaves it.  Siblings have consecutive numbers.
    """
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    inward = F.coalesce(F.col("first_child") * 2, leave)
    onward = F.when(F.col("node") < F.col("last_sibling"), enter + 2).otherwise(F.col("parent") * 2 + 1)
    arcs = nodes.select(F.inline(F.array(F.struct(enter.alias("id"), inward.alias("next")), F.struct(leave.alias("id"), onward.alias("next")))))
    leaf, saved = F.col("first_child").isNull().cast("long"), (F.col("n_convs") - 1) * F.col("tokens")
    enters = nodes.select(enter.alias("id"), leaf.alias("n_leaves"), saved.alias("saved_tokens"))
    tour = ranked(arcs).join(enters, "id", "left").na.fill(0, ["n_leaves", "saved_tokens"])
    tour = stored(tour.withColumns({"own_leaves": F.col("n_leaves"), "own_saved": F.col("saved_tokens")}), "tour")
    total = running(tour, "place", ["n_leaves", "saved_tokens"])
    # What was added from entering a node, its own figures included, until it is left.
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    return total.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(
        F.sum(sign * F.col("n_leaves") + F.col("own_leaves")).alias("n_leaves"), F.sum(sign * F.col("saved_tokens") + F.col("own_saved")).alias("saved_tokens")
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", tokens_col: str | None = None) -> Trie:
    """The trie of all conversations of ``turns``, which are ordered by ``turn_col`` (null first).

    ``conversations`` lists conversations (in ``conv_col``) that may have no turns; they end
    at the root.  Turns are equal when role and text are; null counts as empty.  Turns of
    one number follow each other in an order that depends on role and text alone, repeated
    rows included.  A null conversation takes no part, and other columns are ignored.
    ``saved_tokens`` counts a turn's tokens once for every further conversation that shares
    it: ``tokens_col`` of the turn or, without it, one for each byte of its text.
    Without any conversation the trie has no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)
    tokens = F.coalesce(F.col(tokens_col), F.lit(0)) if tokens_col else F.octet_length(text)
    source = turns.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), tokens.cast("long").alias("tokens"), digest.alias("digest"))
    halves = [F.conv(F.substring("digest", at, 15), 16, 10).cast("long").alias(c) for at, c in ((1, "a"), (16, "b"))]
    rows = stored(_beginnings(source.select("conv", "turn", "tokens", *halves)), "beginnings")

    ends = rows.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv", "end.a", "end.b")
    if conversations is not None:
        listed = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")).distinct()
        ends = ends.union(listed.join(ends, "conv", "left_anti").select("conv", F.lit(0).cast("long"), F.lit(0).cast("long")))
    ends = stored(ends, "ends")

    shared = rows.groupBy("a", "b").agg(F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("tokens").alias("tokens"))
    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("a"), zero.alias("b"), none.alias("up_a"), none.alias("up_b"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("tokens"))
    nodes = with_positions(root.union(shared), [F.asc_nulls_first("up_a"), F.asc("up_b"), F.asc("conv_id")], "node")

    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.min("node").alias("first_child"), F.max("node").alias("last_child"))
    nodes = stored(nodes.join(children, ["a", "b"], "left"), "nodes")
    above = nodes.where("first_child is not null").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("last_child").alias("last_sibling"))
    nodes = stored(nodes.join(above, ["up_a", "up_b"], "left"), "nodes")
    n_children = F.coalesce(F.col("last_child") - F.col("first_child") + 1, F.lit(0)).alias("n_children")
    return Trie(
        nodes.join(_subtrees(nodes), "node").select("node", "conv_id", "depth", "parent_conv_id", "n_convs", n_children, "n_leaves", "saved_tokens"),
        ends.join(nodes.select("a", "b", "node"), ["a", "b"]).select(F.col("conv").alias("conv_id"), "node"),
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the ids of sorted rows to pieces of text that belong to one node each."""
    for batch in batches:
        rows, at = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), 0
        node, first, piece = [], [], []
        while at < len(rows):
            stop = at + 1
            while stop < len(rows) and stop < at + PIECE and rows[stop][0] == rows[at][0]:
                stop += 1
            node.append(rows[at][0])
            first.append(rows[at][1])
            piece.append(",".join(str(c) for _, c in rows[at:stop]))
            at = stop
        yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(first, pa.int64()), pa.array(piece, pa.string())], ["node", "first", "piece"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the sorted pieces of each node one after the other, keeping only the hash."""
    node, digest = None, None
    for batch in batches:
        done = []
        for n, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if n == node:
                digest.update(b"," + piece.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = n, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in ((0, pa.int64()), (1, pa.string()))], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes of ``trie`` with ``ends_sha256``, which tells whether two tries end the same conversations at a node.

    It is the SHA-256 of the ids of the conversations that end there, ascending and joined
    by commas; for none, that of an empty text.
    """
    spread = stored(trie.members, "members").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = spread.select("node", "conv_id").mapInArrow(_pieces, "node bigint, first bigint, piece string")
    digests = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node bigint, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").na.fill(hashlib.sha256().hexdigest(), ["ends_sha256"])
