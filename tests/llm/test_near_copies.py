"""Near copies against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from riskweave.llm import near_copies, shingles
from riskweave.operators.components import connected_components


def plain_set(text, words):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    words = min(words, len(parts))
    return {tuple(parts[i:i + words]) for i in range(len(parts) - words + 1)} if parts else set()


def plain_groups(rows, words, percent):
    sets = [plain_set(t, words) for _, t in rows]
    low = list(range(len(rows)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    return sorted((d, len(sets[i]), min((x for x in groups[root(i)] if x is not None), default=None))
                  for i, (d, _) in enumerate(rows) if d is not None)


def corpus(seed):
    """Made-up documents: chains of edits, exact copies, shared openings and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(400)}"
    opening = [word() for _ in range(40)]
    rows = []
    for _ in range(12):
        text = (opening if rng.random() < 0.5 else []) + [word() for _ in range(rng.choice([3, 30, 90, 300]))]
        for _ in range(rng.choice([1, 2, 8])):
            rows.append((len(rows) * 7 % 1009, " ".join(text)))
            for _ in range(max(1, len(text) // rng.choice([25, 60]))):
                text[rng.randrange(len(text))] = word()
    rows += [(2000 + i, rows[3][1].upper()) for i in range(5)]
    return rows + [(3000, None), (3001, ""), (3002, " \n"), (3003, "one"), (3004, "One"), (3005, "one two"),
                   (rows[0][0], rows[0][1]), (None, rows[1][1])]


def test_groups_match_brute_force(spark):
    for seed, words in ((1, 2), (2, 5)):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
        got = near_copies.near_copy_groups(docs, words=words)
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect() if r.doc_id is not None) \
            == plain_groups(rows, words, 80)


def test_one_of_each_group_stays(spark):
    rows = corpus(3)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int")
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({d for d, _, c in plain_groups(rows, 5, 80) if d == c})
    assert near_copies.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(f"{i * 37 % 101:03}", f"{(i + 1) * 37 % 101:03}") for i in range(60)] + [("x", f"y{i}") for i in range(50)] + [("q", "q")]
    labels = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert len(labels) == 61 + 51 and len(set(labels.values())) == 2


def test_odd_sketches_tell_the_similarity():
    words = [f"w{i}" for i in range(1000)]
    sketch = lambda t: shingles.odd_sketch(shingles.min_hashes(shingles.shingle_set(" ".join(t), 1)))
    differ = lambda a, b: sum(bin(int(x) & (2**64 - 1)).count("1") for x in a ^ b)
    near, far = differ(sketch(words), sketch(words[100:])), differ(sketch(words), sketch(words[700:]))
    assert abs(near - shingles.odd_limit(0.9)) < 30 and far > shingles.odd_limit(0.55)
