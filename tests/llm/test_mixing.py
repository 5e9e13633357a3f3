"""Source targets, rates and copies of a mix."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskweave.llm import mixing


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, want = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        left = want - sum(full.values())
        out = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if out[s] >= 2 * sizes[s]]
        if not over:
            return out | full
        full |= {s: 2 * sizes[s] for s in over}
        if len(full) == len(order):
            return full


def documents(spark):
    """Made-up documents: one source holds most, another one long text; nulls and repeats."""
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([5, 20, 60, 300]), rng.choice("aaaaaabcd"), rng.choice(["en", "de"])) for i in range(1500)]
    rows += [(2000 + i, "x", None, None) for i in range(30)] + [(3000, None, "a", "en"), (3001, "", "zero", "en"), (5, "w w", "b", "en"), (5, "w w", "b", "en")]
    return spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, source string, lang string, rate double")


def test_sources_meet_their_targets(spark):
    docs = documents(spark)
    got = mixing.copies(docs, F.struct("doc_id", "source")).collect()
    sizes, taken, target, longest = {}, {}, {}, {}
    for r in got:
        s = r.key.source
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.size * r.copies
        longest[s] = max(longest.get(s, 0), r.size)
        target[s] = r.target
        assert 0 <= r.copies <= 2
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 2 * longest[s] for s in sizes)
    again = mixing.copies(docs.repartition(7), F.struct("doc_id", "source")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_the_mix_holds_each_document_as_often_as_taken(spark):
    docs = documents(spark)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert max(n for i, n in taken.items() if i != 5) == 2 and taken[5] <= 6
    assert mixing.mix(docs.limit(0)).count() == 0


def test_many_strata_leave_the_targets_as_they_are(spark):
    """Documents of one length in 200 made-up languages: rounding must not add up over languages."""
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 100).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"), (F.col("id") % 200).cast("string").alias("lang"))
    sources = mixing.copies(docs, F.struct("doc_id")).groupBy("source_size").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).collect()
    assert len(sources) == 2 and all(abs(r.taken - r.target) <= 200 for r in sources)
