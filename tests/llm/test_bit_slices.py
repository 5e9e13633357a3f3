"""Top-k by bit slices against a plain sort of all inner products."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from riskweave.llm import bit_slices


def plain_top(rows, k):
    vectors = [(i, [math.floor(x * 1024) for x in v]) for i, v, _ in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in {i: v for i, v in vectors if i % 10 == 0}.items():
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)[:k]
        out += [(q, rank + 1, i, max(min(-score, 2 ** 63 - 1), 1 - 2 ** 63)) for rank, (score, i) in enumerate(best)]
    return sorted(out)


def test_top_matches_a_full_sort(spark):
    rng = random.Random(3)
    point = lambda scale: [rng.gauss(0, scale) for _ in range(12)]
    same = point(0.2)
    rows = [(i, point(0.2), "x") for i in range(300)] + [(1000 + i, same, "x") for i in range(60)]
    rows += [(2000, None, "x"), (2010, [1.0, None], "x"), (2020, [float("nan")] * 12, "x"), (2030, [float("inf")] * 12, "x"), (None, same, "x"),
             (2040, [0.0] * 12, "x"), (2051, [900.0, -900.0] * 6, "x"), (7, rows[7][1], "x"), (2070, [1e5] + [0.0] * 11, "x"), (2071, [9e4] + [1.0] * 11, "x"), (2081, [3e8, -3e8] * 6, "x"), (2060, [0.5, 0.5], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    rounded = [(r.vec_id, r.embedding, r.score) for r in df.collect()]
    got = bit_slices.top_by_inner_product(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_top(rounded, 10)


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0]), (3, [2.0]), (5, [-1.0])], "vec_id long, embedding array<double>")
    got = bit_slices.top_by_inner_product(df, F.col("vec_id") == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 3, 2 ** 21), (0, 2, 5, -2 ** 20)]
    assert bit_slices.top_by_inner_product(df.limit(0), F.col("vec_id") == 0).count() == 0
