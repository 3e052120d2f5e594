"""Nearest neighbours by cosine with one vantage-point tree per shard.

Rows are dealt into shards of bounded size.  Each shard becomes one row of an
index table: its distinct unit vectors in tree order, the radius of every inner
node, and the smallest ids behind each vector.  Queries travel in blocks to
every shard, where a whole block descends the tree together.  A branch is
skipped when ``factor`` times its distance bound exceeds the query's current
neighbourhood: 1 keeps the search exact, more skips earlier and finds less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayflow.llm.storage import stored

NEIGHBOURS = 5
SHARD_ROWS, BLOCK_QUERIES = 8_192, 1_024
LEAF = 128
#: Distances are compared with this slack, so that rounding never skips a branch.
SLACK = 1e-7
#: Cosines that agree in so many decimals are ties.
DECIMALS = 12


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _split(low: int, high: int) -> int:
    """Where the outer half of a node begins; its vantage point stands at ``low``."""
    return (low + 1 + high + 1) // 2


def plant(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tree order of unit vectors, and the radius at each vantage point."""
    order, radius = np.arange(len(vectors)), np.zeros(len(vectors))
    todo = [(0, len(vectors))]
    while todo:
        low, high = todo.pop()
        if high - low <= LEAF:
            continue
        own, middle = order[low + 1 : high], _split(low, high)
        far = np.sqrt(np.maximum(0, 2 - 2 * vectors[own] @ vectors[order[low]]))
        halves = np.argpartition(far, middle - low - 1)
        order[low + 1 : high], radius[low] = own[halves], far[halves[middle - low - 1]]
        todo += [(low + 1, middle), (middle, high)]
    return order, radius


class Search:
    """Descends one tree with a block of queries; keeps the ``keep`` nearest vectors of each.

    Of vectors that tie, those with the smallest ``ids`` are kept.
    """

    def __init__(self, vectors: np.ndarray, radius: np.ndarray, queries: np.ndarray, keep: int, factor: float = 1.0, ids: np.ndarray | None = None):
        self.vectors, self.radius, self.queries, self.factor = vectors, radius, queries, factor
        self.ids = np.arange(len(vectors)) if ids is None else ids
        self.cosine = np.full((len(queries), keep), -np.inf)
        self.place = np.full((len(queries), keep), -1)
        self.visited = 0
        self._visit(0, len(vectors), np.arange(len(queries)))

    def _offer(self, low: int, high: int, asking: np.ndarray) -> np.ndarray:
        cosine = self.queries[asking] @ self.vectors[low:high].T
        self.visited += cosine.size
        every = np.concatenate([self.cosine[asking], cosine], axis=1)
        place = np.concatenate([self.place[asking], np.broadcast_to(np.arange(low, high), cosine.shape)], axis=1)
        keep = self.cosine.shape[1]
        best = np.argpartition(-every, keep - 1, axis=1)[:, :keep]
        last = np.take_along_axis(every, best, 1).min(axis=1, keepdims=True)
        tied = np.flatnonzero(np.isfinite(last[:, 0]) & ((every >= last - 10.0**-DECIMALS).sum(axis=1) > keep))
        if len(tied):
            best[tied] = np.lexsort((self.ids[place[tied]], -every[tied].round(DECIMALS)), axis=1)[:, :keep]
        self.cosine[asking] = np.take_along_axis(every, best, 1)
        self.place[asking] = np.take_along_axis(place, best, 1)
        return cosine

    def _visit(self, low: int, high: int, asking: np.ndarray) -> None:
        if not len(asking) or low >= high:
            return
        if high - low <= LEAF:
            self._offer(low, high, asking)
            return
        away = np.sqrt(np.maximum(0, 2 - 2 * self._offer(low, low + 1, asking)[:, 0]))
        middle, gap = _split(low, high), away - self.radius[low]
        inner, outer = (low + 1, middle), (middle, high)
        self._visit(*inner, asking[gap <= 0])
        self._visit(*outer, asking[gap > 0])
        reach = np.sqrt(np.maximum(0, 2 - 2 * self.cosine[asking].min(axis=1).clip(-1, 1))) + SLACK
        near = self.factor * np.abs(gap) <= reach
        self._visit(*inner, asking[(gap > 0) & near])
        self._visit(*outer, asking[(gap <= 0) & near])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def build_index(rows: DataFrame, neighbours: int, shard_rows: int) -> DataFrame:
    """One row per shard: ``width``, ``shard``, and the tree in binary columns."""
    shards = max(1, -(-rows.count() // shard_rows))
    keep = neighbours + 1

    def grow(table: pa.Table) -> pa.Table:
        width = table.column("width")[0].as_py()
        table = table.sort_by("id")
        ids, vectors = table.column("id").to_numpy(), _matrix(table.column("vector"), width)
        # Equal vectors stand in the tree once, with as many of their smallest ids as can be asked for.
        _, first, same = np.unique(vectors.view(f"V{vectors.itemsize * width}").ravel(), return_index=True, return_inverse=True)
        order = np.argsort(same, kind="stable")
        start = np.searchsorted(same[order], np.arange(len(first) + 1))
        pick = np.minimum(start[:-1, None] + np.arange(keep), start[1:, None] - 1)
        ids, vectors = ids[order[pick]], vectors[first]
        order, radius = plant(_unit(vectors))
        blob = lambda a: pa.array([np.ascontiguousarray(a).tobytes()], pa.binary())
        return pa.table({"width": pa.array([width], pa.int32()), "shard": table.column("shard")[:1], "ids": blob(ids[order]), "vectors": blob(vectors[order]), "radius": blob(radius)})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    return stored(dealt.groupBy("width", "shard").applyInArrow(grow, "width int, shard bigint, ids binary, vectors binary, radius binary"), "vector-index")


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", neighbours: int = NEIGHBOURS, factor: float = 1.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The nearest rows of ``vectors`` for each row of ``queries``, other than itself.

    Columns: ``query_id``, ``rank`` from 1, ``id_col`` and ``score`` (cosine in double
    precision).  Ties, up to ``DECIMALS`` decimals, go to the smaller id.  Rows with a null id, and vectors that
    are null, empty, zero or hold null or non-finite numbers take no part.  Vectors
    are compared with those of their own length only.  Repeated rows count once.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where("id is not null and vector is not null").where(~bad & F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector"))

    index = build_index(usable(vectors), neighbours, shard_rows)
    asked = usable(queries).distinct()
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def gather(table: pa.Table) -> pa.Table:
        width = table.column("width")[0].as_py()
        blob = lambda a: pa.array([np.ascontiguousarray(a).tobytes()], pa.binary())
        return pa.table({"width": pa.array([width], pa.int32()), "query_ids": blob(table.column("id").to_numpy()), "queries": blob(_matrix(table.column("vector"), width))})

    grouped = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("width", "block")
    grouped = grouped.applyInArrow(gather, "width int, query_ids binary, queries binary")
    places = index.select("width", "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, query_ids, queries, ids, tree, radius = (c[row].as_py() for c in batch.columns)
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64).reshape(-1, neighbours + 1)
                queries, tree = (np.frombuffer(x, np.float64).reshape(-1, width) for x in (queries, tree))
                # The query's own vector takes one place.
                found = Search(_unit(tree), np.frombuffer(radius, np.float64), _unit(queries), min(neighbours + 1, len(tree)), factor, ids[:, 0])
                asking = np.repeat(np.arange(len(queries)), found.place.shape[1])
                place = found.place.ravel()
                asking, place = asking[place >= 0], place[place >= 0]
                a, b = queries[asking], tree[place]
                score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
                asking, score, vec = np.repeat(asking, neighbours + 1), np.repeat(score, neighbours + 1), ids[place].ravel()
                other = query_ids[asking] != vec
                asking, score, vec = asking[other], score[other], vec[other]
                order = np.lexsort((vec, -score.round(DECIMALS), asking))
                asking, score, vec = asking[order], score[order], vec[order]
                fresh = np.concatenate([[True], (np.diff(vec) != 0) | (np.diff(asking) != 0)]) if len(vec) else np.zeros(0, bool)
                asking, score, vec = asking[fresh], score[fresh], vec[fresh]
                rank = np.arange(len(asking)) - np.searchsorted(asking, asking)
                kept = rank < neighbours
                yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (query_ids[asking], vec, score)], ["query_id", "vec", "score"])

    pairs = grouped.join(places, "width").join(index, ["width", "shard"]).select("width", "query_ids", "queries", "ids", "vectors", "radius")
    found = pairs.mapInArrow(search, "query_id bigint, vec bigint, score double")
    found = found.groupBy("query_id", "vec").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DECIMALS)), "vec"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("vec").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth row (by id)."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 50 = 0"))
