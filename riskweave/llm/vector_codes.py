"""Compresses vectors to short codes: each part of a vector becomes the number of a codebook entry.

All arithmetic is on integers. Distances come from matrix products that are split into limbs,
so codes and codebooks are the same on every machine, in every batch order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.vectors import exact_product, integers, matrix, shape
from riskweave.session import materialize

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry (the first of equals) and the squared distance to it."""
    distance = ((part * part).sum(axis=1)[:, None] - 2 * exact_product(part, np.ascontiguousarray(entries.T))
                + (entries * entries).sum(axis=1))
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(part)), best]


def _width(wide: int) -> int:
    return max(-(-wide // PARTS), 1)


def _parts(column: pa.Array, width: int) -> np.ndarray:
    """[part, row, component]"""
    return matrix(column, width * PARTS).reshape(-1, PARTS, width).swapaxes(0, 1)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the rounded-down mean of the parts nearest to it."""
    width = books.shape[2]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, books.shape[1], width + 1), np.int64)
        for batch in batches:
            for p, part in enumerate(_parts(batch.column(0), width)):
                np.add.at(total[p], nearest(part, books[p])[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "total": total.ravel()})

    sums = rows.select("x").mapInArrow(totals, "at long, total long").groupBy("at").agg(F.sum("total"))
    total = np.zeros(books[:, :, 0].size * (width + 1), np.int64)
    for at, value in sums.collect():  # one number for each component of the codebooks
        total[at] = value
    total = total.reshape(PARTS, -1, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def trained_codebooks(rows: DataFrame, wide: int) -> np.ndarray:
    """[part, entry, component], from rows (id, x): the parts of the smallest ids, then moved ``ROUNDS`` times.

    Rows without an id start no entry but count in the means. Fewer rows than entries give
    fewer entries. Vectors that don't divide evenly are filled up with zeros.
    """
    first = rows.where("id is not null").orderBy("id", "x").limit(ENTRIES).collect()
    if not first:
        first = rows.orderBy("x").limit(ENTRIES).collect()
    width = _width(wide)
    books = _parts(pa.array([r.x for r in first], pa.list_(pa.int64())), width)
    for _ in range(ROUNDS if first else 0):
        books = _moved(rows, books)
    return books


def coded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with ``code`` (one byte per part) and ``error`` (squared distance to what it stands for) for ``x``."""
    at = rows.columns.index("x")
    out = rows.drop("x").schema.add("code", "binary").add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(part, book) for part, book in zip(_parts(batch.column(at), books.shape[2]), books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            columns = [batch.column(i) for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(d for _, d in found), pa.int64())],
                out.names)

    return rows.mapInArrow(encode, out)


def compress(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(id, label, code, error) of every usable vector, and the codebooks.

    Null vectors and those with null, infinite or undefined components are left out; repeated
    rows are coded one by one. An empty table gives no rows and empty codebooks. Components
    beyond ``vectors.LARGEST`` after scaling raise an error, as sums could overflow.
    """
    rows = materialize(integers(vectors, vector, SCALE, F.col(vector_id).alias("id"), F.col(label).alias("label")), "integers")
    n, wide = shape(rows)
    books = trained_codebooks(rows, wide)
    return coded(rows, books) if n else rows.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books


def restored(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with ``vector``: the floats that each code stands for."""
    def part(p: int) -> Column:
        entry = F.conv(F.hex(F.substring("code", p + 1, 1)), 16, 10).cast("int")
        return F.lit((books[p] / SCALE).tolist())[entry]

    return codes.withColumn("vector", F.concat(*map(part, range(len(books)))))
