"""Exact top-k by inner product on a bit-sliced index.

Vectors are integers. The index keeps, per block of rows and dimension, the leading bits of the
components as bitmaps: slice b has a bit for each row whose value has bit b. A query adds the
slices it needs, weighted by the bits of its own components, with carry-save adders on whole
bitmaps. That gives the slices of a coarse score for every row of the block. Walking them from
the most significant down finds the coarse score of the k-th row; every row that the bits left
out could still lift above it is then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import materialize

SCALE = 1024
#: Scaled components beyond this count as this; it only keeps differences within 64 bits.
MOST = 2 ** 61
SLICES = 6
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 128


def valid(vector: Column) -> Column:
    """Not null, and no component null, infinite or not a number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def quantised(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(MOST)), F.lit(-MOST)).cast("long"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    wide = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), max(wide, 1)), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of the last axis, in 64-bit words."""
    pad = -bits.shape[-1] % 64
    return np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, pad)]), axis=-1, bitorder="little").view(np.uint64)


class Block:
    """Rows of one block with their slices: [dimension, bit, word]."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        low = rows.min(axis=0)
        self.shift = max(int((rows.max(axis=0) - low).max()).bit_length() - SLICES, 0)
        coarse = (rows - low) >> self.shift
        self.slices = _packed((coarse.T[:, None, :] >> np.arange(SLICES)[None, :, None]) & 1)
        self.all = _packed(np.ones(len(ids), np.uint8))
        self.largest = int(np.abs(rows).max())

    def coarse_scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum of |q| * coarse value, or of |q| * its complement where q < 0."""
        size = np.abs(query)
        used = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        waiting: dict[int, list[np.ndarray]] = {}
        for k in range(int(size.max()).bit_length()):
            chosen = used[(size >> k) & 1 == 1]
            for bit in range(SLICES):
                waiting.setdefault(bit + k, []).append(chosen[:, bit])
        out, weight = [], 0
        while weight <= max(waiting, default=-1):
            maps = np.concatenate(waiting.pop(weight, [np.zeros((1, len(self.all)), np.uint64)]))
            carries = []
            while len(maps) > 2:
                n = len(maps) // 3
                a, b, c = maps[:n], maps[n:2 * n], maps[2 * n:3 * n]
                either = a ^ b
                carries.append((a & b) | (c & either))
                maps = np.concatenate([either ^ c, maps[3 * n:]])
            if len(maps) == 2:
                carries.append(maps[:1] & maps[1:])
                maps = maps[:1] ^ maps[1:]
            out.append(maps[0] if len(maps) else np.zeros_like(self.all))
            if carries:
                waiting.setdefault(weight + 1, []).extend(carries)
            weight += 1
        return out

    def candidates(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """Numbers of the rows among the bitmap ``rows`` that can be in the exact top k."""
        slices = self.coarse_scores(query)
        above, level, bound = np.zeros_like(rows), rows, 0
        for weight in reversed(range(len(slices))):
            hit = above | (level & slices[weight])
            if int(np.bitwise_count(hit).sum()) >= k:
                level, bound = level & slices[weight], bound + (1 << weight)
            else:
                above, level = hit, level & ~slices[weight]
        left_out = sum(map(abs, query.tolist())) * ((1 << self.shift) - 1)
        bound = max(bound - -(-left_out >> self.shift) - 1, 0)
        above, level = np.zeros_like(rows), rows
        for weight in reversed(range(max(len(slices), bound.bit_length()))):
            bits = slices[weight] if weight < len(slices) else np.zeros_like(rows)
            if bound >> weight & 1:
                level = level & bits
            else:
                above, level = above | (level & bits), level & ~bits
        found = np.unpackbits((above | level).view(np.uint8), bitorder="little")[:len(self.ids)]
        return np.flatnonzero(found)

    def scores(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond 64 bits count as the nearest number that fits."""
        if self.largest * sum(map(abs, query.tolist())) < 2 ** 63:
            return self.rows[at] @ query
        wide = self.rows[at].astype(object) @ query.astype(object)
        return np.array([min(max(int(s), 1 - 2 ** 63), 2 ** 63 - 1) for s in wide], np.int64)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own, ties to the smaller id."""
        wide = self.rows.shape[1]
        query = np.pad(query[:wide], (0, max(wide - len(query), 0)))
        own = self.ids == query_id
        rows = self.all & ~_packed(own) if own.any() else self.all
        at = self.candidates(query, rows, k)
        scores = self.scores(at, query)
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """(name, ids, wide, cells): about ``rows`` vectors in each row of the table."""
    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        cells = _matrix(batch["vector"])
        return pd.DataFrame({name: [batch["block"].iloc[0]], "ids": [batch["id"].to_numpy(np.int64).tobytes()],
                             "wide": [cells.shape[1]], "cells": [cells.tobytes()]})

    count = max(-(-vectors.count() // rows), 1)
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(count)).cast("int"))
    return materialize(dealt.groupBy("block").applyInPandas(pack, f"{name} int, ids binary, wide int, cells binary"), name)


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10, vector_id: str = "vec_id",
                         vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows for each row that ``is_query`` picks.

    Rows with a null id or a vector that isn't ``valid`` take no part. Rows that repeat the
    query's id aren't offered to it; other repeated rows count one by one. Of queries with the
    same id one is asked. Vectors of different length are compared as far as both go.
    """
    usable = vectors.where(valid(F.col(vector)) & F.col(vector_id).isNotNull())
    rows = materialize(usable.select(F.col(vector_id).alias("id"), quantised(F.col(vector)).alias("vector"), is_query.alias("asks")), "vectors")
    index = _blocks(rows.select("id", "vector"), BLOCK_ROWS, "block")
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = _blocks(asked, BLOCK_QUERIES, "part").toDF("part", "q_ids", "q_wide", "q_cells")
    blocks = index.agg(F.max("block")).first()[0]
    if blocks is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, number = None, None
        for batch in batches:
            for r in batch.itertuples():
                if r.block != number:
                    block = Block(np.frombuffer(r.ids, np.int64), np.frombuffer(r.cells, np.int64).reshape(-1, r.wide))
                    number = r.block
                for query_id, query in zip(np.frombuffer(r.q_ids, np.int64), np.frombuffer(r.q_cells, np.int64).reshape(-1, r.q_wide)):
                    ids, scores = block.top(query_id, query, k)
                    yield pd.DataFrame({"query_id": np.full(len(ids), query_id), "vec_id": ids, "score": scores})

    asked_of = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks))))
    pairs = asked_of.join(index, "block")
    best = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
