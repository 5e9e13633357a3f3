"""Integer vectors: from tables of float vectors to exact matrix work in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.bit_slices import valid

#: Values beyond this could overflow 64-bit sums of squares.
LARGEST = 2 ** 26


def integers(vectors: DataFrame, vector: str, scale: int, *keep: Column | str) -> DataFrame:
    """``keep`` and ``x``, the components as floor(scale * c); rows without a ``valid`` vector are left out."""
    return vectors.where(valid(F.col(vector))).select(
        *keep, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x"))


def shape(rows: DataFrame) -> tuple[int, int]:
    """Number of rows and length of the longest vector; shorter ones count as ending in zeros."""
    n, wide, low, high = rows.agg(F.count(F.lit(1)), F.max(F.size("x")), F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    if max(-(low or 0), high or 0) > LARGEST:
        raise ValueError(f"vector components from {low} to {high} after scaling; exact sums hold up to {LARGEST}")
    return n, wide or 0


def matrix(column: pa.Array, wide: int) -> np.ndarray:
    """The vectors of one Arrow batch as int64 rows of ``wide`` values, zeros after short ones."""
    flat, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    if len(flat) == len(column) * wide and (sizes == wide).all():
        return flat.reshape(len(column), wide)
    out = np.zeros((len(column), wide), np.int64)
    out[np.arange(wide) < sizes[:, None]] = flat
    return out


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float matrices whose sum of limb * 2^(bits * place) is ``x``; all but the last are not negative."""
    largest = int(max(x.max(initial=0), -x.min(initial=0)))
    places = max(-(-largest.bit_length() // bits), 1)
    low = [(x >> bits * i) & ((1 << bits) - 1) for i in range(places - 1)]
    return [part.astype(np.float64) for part in [*low, x >> bits * (places - 1)]]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices, exact wherever the result fits 64 bits.

    Limbs are so short that every float64 dot product of two limbs stays below 2^53, where
    doubles hold all integers; the parts are shifted and added as integers.
    """
    bits = (53 - a.shape[1].bit_length()) // 2
    out = np.zeros((a.shape[0], b.shape[1]), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for k, y in enumerate(right):
            out += (x @ y).astype(np.int64) << bits * (i + k)
    return out
