"""Vector codes against a plain count in Python integers, and the exact matrix product."""

import math
from hashlib import sha256

import numpy as np
import pytest

from riskweave.llm import jobs, vector_codes
from riskweave.llm.vectors import exact_product


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """vectors: {id: floats} -> ({id: (code, error)}, codebooks), all in Python integers."""
    rows = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda part, book: min(range(len(book)), key=lambda k: (distance(part, book[k]), k))
    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = {}
            for v in cut.values():
                chosen.setdefault(pick(v[p], book), []).append(v[p])
            books[p] = [[sum(c) // len(chosen[k]) for c in zip(*chosen[k])] if k in chosen else entry for k, entry in enumerate(book)]
    codes = {}
    for i, v in cut.items():
        best = [pick(v[p], books[p]) for p in range(parts)]
        codes[i] = (bytes(best).hex(), sum(distance(v[p], books[p][b]) for p, b in enumerate(best)))
    return codes, books


def test_codes_match_a_plain_count(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(0, 0.3, 16).astype(np.float32).tolist() for i in range(5, 125)}
    vectors |= {i: vectors[7] for i in range(200, 240)} | {300: [50.0] * 16, 301: [-50.0] * 16}
    bad = [(400, None, 1), (401, [None] + [0.0] * 15, 1), (402, [math.nan] * 16, 1), (403, [math.inf] * 16, None)]
    rows = [(i, v, None if i % 3 else i % 2) for i, v in vectors.items()] + bad
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, books = plain_codes(vectors)
    by_label = {}
    for i, _, label in rows:
        if i in codes:
            by_label[label] = by_label.get(label, 0) + codes[i][1]
    digest = sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    got = jobs.vector_codes_of_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted((i, *codes[i], by_label[label], digest) for i, _, label in rows if i in codes)


def test_codes_stand_for_near_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (np.eye(8)[i % 8] + draw.normal(0, 0.01, 8)).tolist(), "x", "y") for i in range(64)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, label string")
    codes, books = vector_codes.compress(vectors)
    for row in vector_codes.restored(codes, books).collect():
        assert np.abs(np.array(row.vector) - rows[row.id][1]).max() < 0.05


def test_odd_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (None, [3.0], 2), (2, [], 3)],
                                    "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.compress(vectors)
    assert codes.count() == 4 and books.shape == (8, 3, 1)
    assert vector_codes.compress(vectors.limit(0))[0].count() == 0
    assert vector_codes.compress(vectors.where("vec_id is null"))[0].count() == 1
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1e30], 1)], "vec_id long, embedding array<double>, label int"))


@pytest.mark.parametrize("largest", [1, 2 ** 13, 2 ** 26])
def test_products_are_exact(largest):
    draw = np.random.default_rng(largest)
    a, b = draw.integers(-largest, largest + 1, (9, 300)), draw.integers(-largest, largest + 1, (300, 7))
    assert (exact_product(a, b) == (a.astype(object) @ b.astype(object))).all()
