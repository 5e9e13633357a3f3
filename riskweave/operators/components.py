"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b): linked nodes share a label.

    Each turn points every node at its smallest neighbour and contracts the edges, so a group
    of any size with a common neighbour is done in one turn and chains at least halve when the
    order of nodes is random (hashes are). Only minima per node are shuffled.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = materialize(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                         .select("node", F.col("node").alias("label")), "labels")
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        parent = materialize(both.groupBy("a").agg(F.min("b").alias("low"))
                             .select(F.col("a").alias("at"), F.least("a", "low").alias("to")), "parents")
        labels = materialize(labels.join(parent, labels.label == parent["at"], "left")
                             .select("node", F.coalesce("to", "label").alias("label")), "labels")
        left = edges.join(parent, edges.a == parent["at"]).select(F.col("to").alias("a"), "b")
        right = left.join(parent, left.b == parent["at"]).select("a", F.col("to").alias("b"))
        edges = materialize(right.where("a <> b").distinct(), "edges")
    return labels
