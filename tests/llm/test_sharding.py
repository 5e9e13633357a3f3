"""Shards: equal counts, slots without gaps, and few links cut."""

from __future__ import annotations

import random
from collections import Counter

from riskweave.llm import sharding


def test_shards_are_even_and_keep_links(spark):
    rng = random.Random(2)
    links = [i for i in range(400)] + [1000 + i // 4 for i in range(400)] + [2000] * 300 + [None] * 3
    rng.shuffle(links)
    docs = spark.createDataFrame([(i, x, i, 7) for i, x in enumerate(links)], "doc_id long, link long, key long, extra int")
    got = sharding.balanced_shards(docs, 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(links)))
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    counts = [len(s) for s in slots.values()]
    assert set(slots) == set(range(8)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    spread = {}
    for r in got:
        spread.setdefault(r.link, Counter())[r.shard] += 1
    assert sum(len(spread[x]) > 1 for x in spread if x and 1000 <= x < 2000) <= 10
    assert len(spread[2000]) <= 4


def test_links_hold_when_every_document_has_a_copy(spark):
    docs = spark.range(8000).selectExpr("id as doc_id", "id div 2 as link", "id as key")
    got = sharding.balanced_shards(docs, 20).collect()
    assert set(Counter(r.shard for r in got).values()) == {400}
    pairs = {}
    for r in got:
        pairs.setdefault(r.link, set()).add(r.shard)
    assert sum(len(p) > 1 for p in pairs.values()) <= 40


def test_fewer_documents_than_shards(spark):
    docs = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (2, 1, 2)], "doc_id long, link long, key long")
    got = sharding.balanced_shards(docs, 8).collect()
    assert len(got) == 3 and len({r.shard for r in got}) == 3 and all(r.slot == 0 for r in got)
    assert sharding.balanced_shards(docs.limit(0), 8).count() == 0
