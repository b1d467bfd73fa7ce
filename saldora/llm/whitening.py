"""Whiten embeddings: project them on their main directions, each with unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.llm.shared import stored

#: Larger entries can't be held in steps exactly.
LARGEST = 2.0**40


def steps(vector: str, per_unit: int) -> Column:
    """A vector in whole steps of 1 / ``per_unit``, rounded down; null if an entry is null, not finite or too large."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * per_unit)))


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def added(vectors: DataFrame, share: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of what ``share`` gives for parts of the rows. Only one number for each place of the result reaches the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = share(rows_of(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    sums = vectors.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("place").collect()])


@dataclass
class Axes:
    """Main directions of a set of vectors (a column each), largest variance first."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def fresh_block(found: np.ndarray, block: np.ndarray, tolerance: float) -> np.ndarray:
    """Orthonormal columns for what ``block`` has outside the columns ``found``."""
    for _ in range(2):
        block = block - found @ (found.T @ block)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, sizes > tolerance]
    return np.linalg.qr(left - found @ (found.T @ left))[0] if left.size else left


def main_axes(vectors: DataFrame, count: int, block: int = 8, tolerance: float = 1e-13) -> Axes:
    """Main directions of the vectors ``x`` by Golub-Kahan-Lanczos bidiagonalisation, ``block`` columns at a time.

    With X the centred rows, each turn multiplies every row with the newest directions (u = Xv) and adds up
    Xᵀu, in one pass over the table. Columns u are kept as combinations of X's columns, so none
    has a number for each row; they and the directions v are made orthogonal to all earlier ones in
    each turn. The singular values of the small bidiagonal matrix uᵀXv give the variances. Turns end when the
    largest ``count`` are exact to ``tolerance`` of the largest, at the latest when v spans all dimensions.
    """
    whole = added(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, sums = int(whole[-1]), whole[:-1]
    mean, size = sums / n, len(whole) - 1
    total = float(added(vectors, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    random = np.random.default_rng(11)
    v = u = xu = xxv = np.zeros((size, 0))
    if not total:
        return Axes(n, sums, v, np.zeros(0), 0.0)
    scale = total / size
    new = fresh_block(v, random.normal(size=(size, block)), 0)
    while True:
        image = added(vectors, lambda x, new=new: (x - mean).T @ ((x - mean) @ new)).reshape(size, -1)
        v, xxv = np.hstack([v, new]), np.hstack([xxv, image])
        q, xq = new, image
        for _ in range(2):
            shared = u.T @ xq
            q, xq = q - u @ shared, xq - xu @ shared
        squares, turn = np.linalg.eigh(q.T @ xq)
        kept = squares > 1e-20 * scale
        turn = turn[:, kept] / np.sqrt(squares[kept])
        u, xu = np.hstack([u, q @ turn]), np.hstack([xu, xq @ turn])
        _, singular, right = np.linalg.svd(xu.T @ v)
        top = right[:count].T
        values = np.append(singular, np.zeros(count))[: top.shape[1]] ** 2
        error = np.abs(xxv @ top - v @ top * values).max()
        if v.shape[1] == size or (top.shape[1] == count and error <= tolerance * values[0]):
            break
        new = fresh_block(v, xu[:, u.shape[1] - int(kept.sum()) :], 1e-12 * np.sqrt(scale))
        if not new.size:
            new = fresh_block(v, random.normal(size=(size, min(block, size - v.shape[1]))), 0)
    real = values > 1e-14 * values[0]
    return Axes(n, sums, np.linalg.qr(v @ top[:, real])[0], values[real] / n, total / n)


def whitened(embeddings: DataFrame, count: int = 4, per_unit: int = 256) -> DataFrame:
    """Each vector's coordinates along the ``count`` main directions, scaled to unit variance.

    Vectors are taken in whole steps of 1 / ``per_unit``, so that sums are exact in any order. Directions and
    variances are those of the distinct vectors, centred; copies don't weigh more.

    ``embeddings`` needs ``vec_id`` and ``embedding``. Returns a row for each vector and component (from 1, by falling variance):
    ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (exact sum over dimensions of the squares of n times
    the entry less all vectors' sum; decimal), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the results is from the identity at most). Vectors that are null or
    hold nulls, numbers that aren't finite or of 2**40 and more are left out, as are those of another length than
    most have. There are fewer components where the vectors span fewer dimensions, and none for equal vectors.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = embeddings.select("vec_id", steps("embedding", per_unit).alias("x")).filter(F.size("x") > 0)
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not common:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("x") == common["width"])
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    axes = main_axes(distinct, count)
    if not len(axes.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    mean, directions = axes.sums / axes.rows, axes.directions / np.sqrt(axes.variances)
    width = len(axes.variances)

    def squares(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ directions
        return y.T @ y

    error = float(np.abs(added(distinct, squares).reshape(width, width) / axes.rows - np.eye(width)).max())

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x) - mean) @ directions))

    big = "decimal(38,0)"
    sums = F.lit([int(s) for s in axes.sums]).cast("array<long>")
    gap = F.zip_with("x", sums, lambda x, s: (x.cast("decimal(19,0)") * F.lit(axes.rows).cast("decimal(18,0)") - s).cast("decimal(19,0)"))
    deviation = F.aggregate(gap, F.lit(0).cast(big), lambda total, g: (total + g * g).cast(big))
    shares = F.lit([float(v) / axes.total for v in axes.variances])
    out = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(project("x")).alias("k", "whitened"))
    return out.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(axes.rows).cast("long").alias("n"), "deviation", "whitened",
                      F.get(shares, "k").alias("explained"), F.lit(error).alias("identity_error"))
