"""Whitening of embeddings: principal directions of centred vectors, each scaled to variance one.

The covariance matrix is never built, as that would square the differences in scale. Each task
reduces its centred rows, block by block, to a triangle R with the same R^T R (QR). Triangles are
stacked and reduced again, a few at a time, until one is left. Its singular values and right
vectors are the standard deviations and directions (see ``qd_values``).

Only sums by dimension and the last triangle reach the driver; their size depends on the
length of a vector alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketflow.llm.qd_values import principal_axes
from marketflow.llm.shared import with_columns, written

#: Rows that are reduced at once, and triangles that one task stacks.
BLOCK_ROWS, FAN_IN = 4096, 32


@dataclass
class Whitening:
    """Where vectors are centred, and the directions that they are measured along."""

    n: int  #: vectors that it was fitted on
    sums: list  #: sum of all of them; whole numbers if they are
    axes: np.ndarray  #: a unit column for each component
    variances: np.ndarray  #: along the axes, in falling order
    total: float  #: sum of the variances of all dimensions


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all are finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, odd)


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """rows less their mean. Whole numbers are subtracted exactly, before they are divided."""
    if sums.dtype == np.int64 and len(rows) and n * int(np.abs(rows).max()) < 1 << 62:
        return (n * rows - sums) / n
    return rows - sums / n


def _same_length(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The usable vectors of the most common length (of two, the shorter), and this length."""
    vectors = vectors.where(usable(F.col(column)))
    most = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size(column) == (most["size"] if most else 0)), most["size"] if most else 0


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """The whitening of all usable vectors in a column of arrays of numbers, or None if there are none.

    Vectors that are null or empty, or hold nulls or numbers that are not finite, are left out, and so
    are those of another length than most. Directions without any variance are no components.
    """
    rows, size = _same_length(vectors.select(column), column)
    if not size:
        return None
    sums = rows.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("at").collect()
    n, sums = sums[0]["n"], np.array([r["sum"] for r in sums])

    def reduce(batches: Iterator[pa.RecordBatch], blocks) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, size))
        for batch in batches:
            for block in blocks(batch):
                triangle = np.linalg.qr(np.concatenate([triangle, block]), "r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["triangle"])

    def vector_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield _centred(_rows(batch.column(0)[at : at + BLOCK_ROWS]), n, sums)

    def triangle_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.frombuffer(t.as_py()).reshape(-1, size) for t in batch.column(0))

    found = written(rows.mapInArrow(lambda batches: reduce(batches, vector_blocks), "triangle binary"), "triangles")
    while (tasks := found.count()) > 1:
        found = written(found.repartition(-(-tasks // FAN_IN)).mapInArrow(lambda batches: reduce(batches, triangle_blocks), "triangle binary"), "triangles")
    triangle = np.zeros((size, size))
    last = np.frombuffer(found.first()["triangle"]).reshape(-1, size)
    triangle[: len(last)] = last
    squares, axes = principal_axes(triangle, components)
    axes *= np.where(axes[np.abs(axes).argmax(0), np.arange(len(squares))] < 0, -1, 1)  # of both signs, the same one in every run
    return Whitening(n, sums.tolist(), axes, squares / n, float((triangle**2).sum() / n))


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """vectors, in its own columns, with two more: whitened (array<double>) and deviation (decimal(38,0)).

    whitened has the coordinates along the model's axes, each with mean 0 and variance 1 over the
    fitted vectors. deviation is the squared distance from their mean times the square of their
    number, exact for vectors of whole numbers and else null. Rows that ``fit`` leaves out are left out
    here too. Earlier columns of these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    at = vectors.columns.index(column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sums, scaled = np.array(model.sums), model.axes / np.sqrt(model.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _rows(batch.column(at))
            out = _centred(rows, model.n, sums) @ scaled
            ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            whitened = pa.ListArray.from_arrays(ends, out.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened, _deviations(rows, model.n, sums)], [*batch.schema.names, "whitened", "deviation"])

    kept = vectors.where(usable(F.col(column)) & (F.size(column) == len(model.sums)))
    return kept.mapInArrow(scan, with_columns(vectors, "whitened array<double>, deviation decimal(38,0)"))


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    if sums.dtype != np.int64:
        return pa.nulls(len(rows), pa.decimal128(38, 0))
    most = n * int(np.abs(rows).max()) + int(np.abs(sums).max())
    if most < 1 << 62:
        away = n * rows - sums
        if rows.shape[1] * int(np.abs(away).max()) ** 2 < 1 << 63:
            return pa.array((away**2).sum(1)).cast(pa.decimal128(38, 0))
    away = n * rows.astype(object) - sums.astype(object)
    return pa.array([int(x) for x in (away**2).sum(1)], pa.decimal128(38, 0))


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened coordinates is from the identity: the largest difference of an entry."""
    w = lambda i: F.element_at("whitened", i + 1)
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(w(i), w(j)) - float(i == j)) for i, j in pairs]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0] if pairs else 0.0
