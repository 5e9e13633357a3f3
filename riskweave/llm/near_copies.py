"""Groups of near copies among documents: MinHash bands, odd sketches, exact confirmation.

1. Equal shingle sets fold into one node, so exact copies cost nothing further on.
2. Nodes that share a MinHash band meet in a bucket. Each is paired with two nodes of the bucket
   only: those that meet the most and the fewest others in all their buckets. The first is near
   the centre of its group, as an original is among its edited copies, so a group of any size
   is mostly joined by a linear number of pairs.
3. Odd sketches - parity bitmaps of the MinHash values - drop pairs that are far below the
   threshold: the bits in which two sketches differ tell the similarity closely when it is
   high. Pairs that remain are confirmed on their full sets.
4. In buckets that still hold several groups, every node outside the largest group meets the
   nodes of the other groups; the join itself compares the sketches and puts out what remains.
   After that each pair of a bucket is in one group or was tested. This step grows with the
   number of pairs that are almost similar enough.

Two sets at the threshold of 0.8 share no band with a probability of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm import shingles
from riskweave.operators.components import connected_components
from riskweave.session import materialize

#: How far below the threshold an estimate may lie: over five standard errors.
MARGIN = 0.25


def _digest(found: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def _signer(words: int) -> Callable[..., Column]:
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                found = shingles.shingle_set(text, words)
                mins = shingles.min_hashes(found) if len(found) else None
                rows.append((len(found), _digest(found), None if mins is None else shingles.bands(mins),
                             None if mins is None else shingles.odd_sketch(mins)))
            yield pd.DataFrame(rows, columns=["n", "node", "bands", "odd"])

    sign.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(sign, "n long, node binary, bands array<long>, odd array<long>")


def _sets(words: int) -> Callable[..., Column]:
    def sets(texts: pd.Series, nodes: pd.Series) -> pd.Series:
        """The set of each text as bytes; null if it isn't the node's."""
        found = (shingles.shingle_set(t, words) for t in texts)
        return pd.Series([x.tobytes() if _digest(x) == node else None for x, node in zip(found, nodes)], dtype=object)

    sets.__annotations__ = {"texts": pd.Series, "nodes": pd.Series, "return": pd.Series}
    return F.pandas_udf(sets, "binary")


def _similar(percent: int) -> Callable[..., Column]:
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    similar.__annotations__ = {"a": pd.Series, "b": pd.Series, "return": pd.Series}
    return F.pandas_udf(similar, "boolean")


def _promising(a: str, b: str, percent: int) -> Column:
    """Whether sizes and odd sketches of two sides (column suffixes) allow for the similarity."""
    differ = sum((F.bit_count(F.col(f"odd{a}")[i].bitwiseXOR(F.col(f"odd{b}")[i])) for i in range(shingles.ODD_BITS // 64)), F.lit(0))
    return ((100 * F.least(f"n{a}", f"n{b}") >= percent * F.greatest(f"n{a}", f"n{b}"))
            & (differ <= shingles.odd_limit(percent / 100 - MARGIN)))


def _full_sets(wanted: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(node, shingles) for nodes with the ``place`` of one of their texts."""
    return materialize(texts.join(wanted, "place").select("node", _sets(words)("text", "node").alias("shingles"))
                       .where("shingles is not null").dropDuplicates(["node"]), "sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a, b = (nodes.select(*(F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "odd"))) for x in "ab")
    near = materialize(pairs.distinct().join(a, F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
                       .where(_promising("_a", "_b", percent)).select("a", "b"), "near")
    return (near.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(_similar(percent)("set_a", "set_b")).select("a", "b"))


def _across(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket, of different groups, that the sketches allow for."""
    other = left.select(F.col("bucket").alias("of"), *(F.col(c).alias(f"{c}_x") for c in ("node", "label", "n", "odd")))
    met = (F.col("of") == F.col("bucket")) & (F.col("label_x") != F.col("label")) & _promising("_x", "", percent)
    return other.join(right, met).select(F.least("node_x", "node").alias("a"), F.greatest("node_x", "node").alias("b"))


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, place, node, n_shingles, component_id, grouped.

    ``component_id`` is the smallest id reachable over links of at least ``percent`` percent
    similarity, the document's own included. ``place`` is a hash of id and text, the same for
    repeated rows only; ``grouped`` is the node that names the group. Texts without words are
    linked with nothing. Null ids count for nothing as the smallest.
    """
    place = F.xxhash64(F.col(doc_id), F.col(text))
    signed = materialize(docs.select(F.col(doc_id).alias("doc_id"), place.alias("place"),
                                     _signer(words)(F.col(text)).alias("s")).select("doc_id", "place", "s.*"), "signed")
    nodes = materialize(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("low"), F.min("place").alias("place"), F.first("n").alias("n"),
        F.first("bands").alias("bands"), F.first("odd").alias("odd")), "nodes")
    texts = docs.select(place.alias("place"), F.col(text).alias("text"))

    banded = nodes.select(F.explode("bands").alias("bucket"), "node")
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(banded.join(shared, "bucket"), "members")
    wanted = members.select("node").distinct().join(nodes.select("node", "place"), "node")
    full = _full_sets(wanted, texts, words)
    central = members.groupBy("node").agg(F.sum("size").alias("meets"))
    ranked = members.join(central, "node").groupBy("bucket").agg(
        F.max(F.struct("meets", "node")).alias("first"), F.min(F.struct("meets", "node")).alias("last"))
    pairs = members.join(ranked, "bucket").select("node", F.explode(F.array("first.node", "last.node")).alias("other")).where("node <> other")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    links = materialize(_confirmed(pairs, nodes, full, percent), "links")
    labels = connected_components(links)

    placed = members.join(labels, "node", "left").select("bucket", "size", "node", F.coalesce("label", "node").alias("label"))
    parts = placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = (parts.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("top"), F.count(F.lit(1)).alias("labels"))
               .where("labels > 1").select("bucket", F.col("top.label").alias("top")))
    still = materialize(placed.where("size > 3").join(largest, "bucket").join(nodes.select("node", "n", "odd"), "node"), "open")
    rest = _across(still.where("label <> top"), still, percent)
    labels = connected_components(links.union(_confirmed(rest, nodes, full, percent)))

    named = nodes.select("node", "low").join(labels, "node", "left").select(
        "node", "low", F.coalesce("label", "node").alias("grouped"))
    lowest = named.groupBy("grouped").agg(F.min("low").alias("component_id"))
    by_node = materialize(named.join(lowest, "grouped").select("node", "grouped", "component_id"), "groups")
    return signed.join(by_node, "node", "left").select(
        "doc_id", "place", "node", F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "grouped")


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of each group stays.

    Of repeated rows one stays. Rows without words are no copies; only exact repeats of them go.
    """
    groups = near_copy_groups(docs, words, percent, text, doc_id)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "place"))
    stays = materialize(groups.groupBy(F.coalesce("grouped", F.col("place").cast("string").cast("binary")).alias("g"))
                        .agg(first.alias("first")).select(F.col("first.place").alias("place")), "stays")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(doc_id), F.col(text)).alias("place"))
    return rows.join(stays, "place", "left_semi").dropDuplicates(["place"]).select("row.*")
