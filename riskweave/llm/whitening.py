"""Whitens vectors: projects them on the main directions of their spread and scales each to variance 1.

The covariance is summed from integers over all rows, so it is exact and does not depend on how
rows are dealt out. Its eigenvectors start in single precision and are then corrected by
iterations that need only matrix products, in extended precision. Eigenvalues that lie too
close together for the correction are told apart by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from riskweave.llm.vectors import exact_product, integers, matrix, shape
from riskweave.session import materialize

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
TURNS = 8
#: Remaining error, relative to the matrix, at which the correction of eigenvectors ends.
DONE = 1e-17
#: Directions with less than this share of the largest eigenvalue hold rounding noise only.
FLAT = 1e-12


def _summed(rows: DataFrame, wide: int, of_batch: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sum over all rows of the flat integer array that ``of_batch`` gives for a matrix of rows."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = of_batch(matrix(batch.column(0), wide))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "total": total})

    sums = rows.select("x").mapInArrow(totals, "at long, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    return [int(value) for _, value in sorted(sums.collect())]  # as many numbers as the covariance has


def spread(rows: DataFrame, n: int, wide: int) -> tuple[np.ndarray, list[int], np.ndarray]:
    """(low, rest, covariance) of all rows: the mean is low + rest / n, the divisor n.

    Rows are centred on ``low`` before they are multiplied; the rest of the mean is taken off
    the sums, all in whole numbers.
    """
    total = _summed(rows, wide, lambda x: x.sum(axis=0))
    low, rest = np.array([t // n for t in total], np.int64), [t % n for t in total]

    def products(x: np.ndarray) -> np.ndarray:
        y = x - low
        return exact_product(np.ascontiguousarray(y.T), y).ravel()

    squares = iter(_summed(rows, wide, products))
    exact = [[n * next(squares) - a * b for b in rest] for a in rest]
    return low, rest, np.array(exact, np.longdouble) / np.longdouble(n) / np.longdouble(n)


def _clusters(values: np.ndarray, reach: float) -> Iterator[np.ndarray]:
    """Columns whose eigenvalues follow each other within ``reach``, in groups of two or more."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > reach) + 1
    return (group for group in np.split(order, cuts) if len(group) > 1)


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix.

    Every turn squares the error of eigenvectors whose values are apart, and keeps those of one
    cluster orthogonal. A cluster is rotated by the eigenvectors of the matrix seen from within
    it, less its mean value, which brings out differences that were lost beside the large values.
    """
    a = a.astype(np.longdouble)
    size = np.sqrt((a * a).sum())
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(TURNS):
        r, s = one - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        reach = 2 * (np.sqrt(((s - np.diag(values)) ** 2).sum()) + np.sqrt((r * r).sum()))
        gap = values - values[:, None]
        near = np.abs(gap) <= reach
        step = np.where(near, r / 2, (s + values * r) / np.where(near, 1, gap))
        x = x + x @ step
        if reach < DONE:
            break
        for group in _clusters(values, reach):
            inside = x[:, group]
            seen = inside.T @ (a @ inside - values[group].mean() * inside)
            most = np.abs(seen).max()
            if most > 0:
                turn = np.linalg.eigh(((seen + seen.T) / (2 * most)).astype(np.float64))[1].astype(np.longdouble)
                x[:, group] = inside @ turn @ (1.5 * np.eye(len(group)) - turn.T @ turn / 2)
    values = np.einsum("ij,ij->j", x, a @ x) / (x * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    largest = x[np.abs(x).argmax(axis=0), np.arange(len(a))]
    return (values[order] * size).astype(np.float64), (x * np.sign(largest)).astype(np.float64)


def _identity_error(rows: DataFrame, count: int) -> float:
    """Largest distance of the covariance of the projected rows from the identity matrix."""
    w = [F.col("whitened")[i] for i in range(count)]
    pairs = [(i, k) for i in range(count) for k in range(i, count)]
    means = rows.agg(*map(F.avg, w)).first()
    found = rows.agg(*(F.avg((w[i] - F.lit(means[i])) * (w[k] - F.lit(means[k]))) for i, k in pairs)).first()
    return max(abs(value - (i == k)) for value, (i, k) in zip(found, pairs))


def whiten(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) for every usable vector.

    ``whitened`` and ``explained`` (share of all variance) hold one number for each component.
    ``deviation`` is the exact sum of (n * x - sum of x)^2 over the dimensions. Null vectors and
    those with null, infinite or undefined components are left out; repeated rows count one by
    one. Directions in which the vectors don't differ are no components, so equal vectors and a
    single one get empty arrays. An empty table gives no rows.
    """
    shifted = integers(vectors, vector, SCALE, F.col(vector_id).alias("id"))
    rows = materialize(shifted.withColumn("x", F.transform("x", lambda x: x + OFFSET)), "integers")
    n, wide = shape(rows)
    if not n or not wide:
        return rows.select("id", F.lit(n).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
                           *(F.array().cast("array<double>").alias(c) for c in ("whitened", "explained")),
                           F.lit(0.0).alias("identity_error"))
    low, rest, covariance = spread(rows, n, wide)
    values, directions = eigen(covariance)
    used = values[:components][values[:components] > FLAT * values[0]]
    project = directions[:, :len(used)] / np.sqrt(used)
    centre = np.array(rest, np.float64) / n
    remainders = np.array(rest, np.int64)[:, None]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = matrix(batch.column(1), wide) - low
            ends = np.arange(len(y) + 1, dtype=np.int32) * len(used)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((y * y).sum(axis=1)), pa.array(exact_product(y, remainders)[:, 0]),
                 pa.ListArray.from_arrays(ends, ((y - centre) @ project).ravel())], ["id", "squares", "cross", "whitened"])

    schema = StructType([rows.schema["id"]]).add("squares", "long").add("cross", "long").add("whitened", ArrayType(DoubleType()))
    out = materialize(rows.select("id", "x").mapInArrow(projected, schema), "whitened")
    error = _identity_error(out, len(used)) if len(used) else 0.0
    whole = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    deviation = whole(n * n) * F.col("squares") - whole(2 * n) * F.col("cross") + whole(sum(r * r for r in rest))
    explained = F.lit((used / float(np.trace(covariance))).tolist()) if len(used) else F.array()
    return out.select("id", F.lit(n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"), "whitened",
                      explained.cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
