"""Leading whitened components of embeddings, from a Chebyshev-filtered subspace.

The covariance matrix is never built.  Spark multiplies it with a few columns at a
time: every task centres its vectors and adds up its share of ``X'(XQ)``.  A
polynomial in the covariance damps the directions of small variance and lifts the
others; QR and a Rayleigh-Ritz step then turn the columns into estimates of the
largest components.  This repeats until the residuals prove them right.

Vectors are taken in whole steps of ``1 / steps``, so that counts, sums and distances
from the mean are exact whatever the order in which tasks add them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayflow.llm.storage import stored

COMPONENTS = 4
STEPS = 256
#: Components beyond this magnitude make a vector unusable, like infinite ones.
LARGEST = 2.0**31
#: Further columns that the subspace carries, and the polynomial's highest degree.
GUARD, DEGREE = 20, 10
#: Most that one filter may lift the first wanted component above the last one.
LIFT = 1e8
#: Residual, as a share of the largest variance, at which a component counts as right.
CERTIFIED = 1e-13
#: Cycles after which the subspace is doubled, up to the whole space.
PATIENCE = 8
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation.

    ``count`` distinct vectors with ``sums`` per dimension; unit columns ``axes`` with
    their ``variances``; the total variance; and the largest difference between the
    covariance of the whitened vectors and the identity matrix.
    """

    steps: int
    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    @property
    def scaled(self) -> np.ndarray:
        """Columns that take a centred vector to its whitened components."""
        return self.axes / np.sqrt(self.variances)


def lower_end(product: Callable[[np.ndarray], np.ndarray], width: int, steps: int = 10) -> float:
    """About the smallest eigenvalue of a symmetric operator, or somewhat less, from a few Lanczos steps."""
    vectors = [np.random.default_rng(1).normal(size=(width, 1))]
    vectors[0] /= np.linalg.norm(vectors[0])
    diagonal, beside = [], []
    for _ in range(min(steps, width)):
        image = product(vectors[-1])
        diagonal.append(float(vectors[-1][:, 0] @ image[:, 0]))
        seen = np.hstack(vectors)
        for _ in range(2):
            image = image - seen @ (seen.T @ image)
        beside.append(float(np.linalg.norm(image)))
        if beside[-1] <= 1e-12 * max(map(abs, diagonal)):
            break
        vectors.append(image / beside[-1])
    values, turn = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(turn[-1, 0])))


def leading(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int = COMPONENTS, guard: int = GUARD) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator without negative ones, and unit eigenvectors in columns.

    ``product`` multiplies the operator with a matrix of a few columns.
    """
    wanted, random = min(wanted, width), np.random.default_rng(0)
    low = lower_end(product, width) if wanted + guard < width else 0.0
    basis, cycle = np.zeros((width, 0)), 0
    while True:
        if cycle % PATIENCE == 0:
            size = min(width, (wanted + guard) << (cycle // PATIENCE))
            basis = np.linalg.qr(np.hstack([basis, random.normal(size=(width, size - basis.shape[1]))]))[0]
        image = product(basis)
        square = basis.T @ image
        values, turn = np.linalg.eigh((square + square.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image[:, :wanted] - basis[:, :wanted] * values[:wanted], axis=0).max()
        if residual <= CERTIFIED * values[0] or size == width:
            return values[:wanted], basis[:, :wanted]
        basis = np.linalg.qr(_filtered(product, basis, image, values, wanted, low))[0]
        cycle += 1


def _filtered(product: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray, values: np.ndarray, wanted: int, low: float) -> np.ndarray:
    """A Chebyshev polynomial of the operator times ``basis``; at most 1 between ``low`` and the smallest of ``values``."""
    high = max(values[-1], low + 1e-6 * values[0])
    middle, half = (high + low) / 2, (high - low) / 2
    rate = np.arccosh(np.maximum(1, (values[[0, wanted - 1]] - middle) / half))
    degree = int(np.clip(np.log(LIFT) / max(rate[0] - rate[1], 1e-9), 1, DEGREE))
    before, now = basis, (image - middle * basis) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (product(now) - middle * now) / half - before
        size = np.abs(now).max()
        before, now = before / size, now / size
    return now


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _usable(vectors: DataFrame, id_col: str, vector_col: str, steps: int) -> DataFrame:
    """``id`` and whole-numbered ``x`` of the vectors that can take part."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    return rows.where(F.size("vector") > 0).where(~bad).select("id", F.transform("vector", lambda c: F.floor(c * steps).cast("long")).alias("x"))


def _added(blocks: DataFrame, width: int, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``share(vectors)`` over all blocks, added up per task and then by Spark."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                own = share(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = blocks.select("block").mapInArrow(part, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS, steps: int = STEPS) -> Whitening | None:
    """Fits the leading ``components`` on the distinct vectors of a table.

    Vectors that are null or empty, or hold null, non-finite or huge numbers take no
    part, nor do those of another length than most.  There are fewer components when
    the vectors vary in fewer directions.  None when no vector is left.
    """
    distinct = _usable(vectors, vector_col, vector_col, steps).select("x").distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column(0).offsets.to_numpy())
            for width in np.unique(widths).tolist():
                x = _matrix(batch.column(0).filter(pa.array(widths == width)), width)
                parts = [x[at : at + BLOCK] for at in range(0, len(x), BLOCK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width] * len(parts)), pa.array([len(p) for p in parts]), pa.array([p.sum(axis=0) for p in parts]), pa.array([p.tobytes() for p in parts])],
                    ["width", "n", "sums", "block"],
                )

    blocks = stored(distinct.mapInArrow(pack, "width bigint, n bigint, sums array<bigint>, block binary"), "whitening-blocks")
    most = blocks.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return None
    width, count = most
    blocks = blocks.where(F.col("width") == width)
    sums = blocks.select(F.posexplode("sums").alias("place", "s")).groupBy("place").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    sums = tuple(int(r.s) for r in sorted(sums))
    mean = np.array([s / count for s in sums])

    def product(columns: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _added(blocks, width, share).reshape(columns.shape) / count

    variances, axes = leading(product, width, components)
    some = variances > 1e-12 * max(variances[0], 1e-300)
    variances, axes = variances[some], axes[:, some]
    scaled = axes / np.sqrt(variances)

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        white = centred @ scaled
        return np.append((white.T @ white).ravel(), (centred * centred).sum())

    *covariance, total = _added(blocks, width, spread) / count
    error = np.abs(np.reshape(covariance, (len(variances),) * 2) - np.eye(len(variances))).max(initial=0)
    return Whitening(steps, count, sums, axes, variances, float(total), float(error))


def _deviation(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Squared distance of each vector from the mean, times the squared count; null beyond 64 bits."""
    largest = model.count * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
    exact = np.int64 if largest * largest * x.shape[1] < 1 << 63 else object
    away = x.astype(exact) * model.count - np.array(model.sums, exact)
    return [d if d < 1 << 63 else None for d in (away * away).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: ``id_col``, ``deviation`` and ``whitened``.

    ``whitened`` holds one double per component of ``model``.  ``deviation`` is the
    exact sum over the dimensions of ``(count * x - sum) ** 2``, null where that
    exceeds 64 bits.  Repeated rows and null ids keep their rows.
    """
    width, scaled, mean = len(model.sums), model.scaled, model.mean
    rows = _usable(vectors, id_col, vector_col, model.steps).where(F.size("x") == width)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            white = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_deviation(x, model), pa.int64()), white], ["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {id_type}, deviation bigint, whitened array<double>").withColumnRenamed("id", id_col)


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading whitened components of every row of ``embeddings``.

    One row per vector and ``component`` from 1, with the number ``n`` of distinct
    vectors behind the fit, the share of the variance that the component ``explained``,
    and the fit's ``identity_error``.  No rows when all vectors are equal.
    """
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    long = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return long.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
