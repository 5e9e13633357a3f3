"""Gradient-boosted trees for two classes, grown from sums over binned inputs.

Inputs are cut into bins once, and the bins of a few inputs share one code. Spark keeps the coded
rows in blocks, and each level of a tree is one pass over them: tasks add up weights and residuals
per node, input and bin, and only these sums reach the driver, which picks the splits. Of two
sibling nodes one is summed; the other is what remains of their parent. The trees follow MLlib's ``GBTClassifier``: log loss with classes
at -1 and 1, variance as impurity, probability 1 / (1 + exp(-2 margin)).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a block, and the least number of rows that are worth a task of their own.
BLOCK, TASK_ROWS = 65_536, 65_536
#: Codes that inputs share at most.
CODES = 4_096
#: Distinct values that a summary of one input keeps; with more, near ones are merged by weight.
VALUES = 8_192
#: After so many trees the margins are worked out anew from the binned rows, which keeps the lineage short.
FRESH = 25
NODES = "tree int, weight double, feature array<int>, threshold array<double>, left array<int>, right array<int>, value array<double>, cover array<double>, gain array<double>"


def matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow column of equally long number lists as rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def descend(tree: dict, n: int, goes_left, within: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf of a tree that some of n rows reach, with their positions; only nodes of ``within``, if given.

    ``goes_left(node, positions)`` says which of these rows go left.
    """
    stack = [(0, np.arange(n))]
    while stack:
        node, at = stack.pop()
        if not len(at):
            continue
        if tree["feature"][node] < 0:
            yield node, at
            continue
        left = goes_left(node, at)
        for child, side in ((tree["left"][node], left), (tree["right"][node], ~left)):
            if within is None or child in within:
                stack.append((child, at[side]))


class BoostedTrees:
    """Fitted trees as node arrays; a leaf has feature -1, and rows at or below a threshold go left."""

    def __init__(self, trees: list[dict]):
        self.trees = trees

    def margins(self, x: np.ndarray) -> np.ndarray:
        columns, out = np.ascontiguousarray(x.T), np.zeros(len(x))
        for tree in self.trees:
            for leaf, at in descend(tree, len(x), lambda node, at: columns[tree["feature"][node]][at] <= tree["threshold"][node]):
                out[at] += tree["weight"] * tree["value"][leaf]
        return out

    def probability(self, features: str = "features"):
        """A column with each row's probability of class 1."""
        @F.arrow_udf("double")
        def of(vectors: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-2 * self.margins(matrix(vectors)))) if len(vectors) else [], pa.float64())

        return of(F.col(features))

    def importances(self, width: int) -> np.ndarray:
        """What the splits on each input gain, as shares of all gains."""
        total = np.zeros(width)
        for tree in self.trees:
            inner = tree["feature"] >= 0
            np.add.at(total, tree["feature"][inner], tree["gain"][inner])
        return total / total.sum() if total.any() else total

    def save(self, path: str) -> None:
        names = ["feature", "threshold", "left", "right", "value", "cover", "gain"]
        rows = [(k, float(t["weight"]), *(t[name].tolist() for name in names)) for k, t in enumerate(self.trees)]
        SparkSession.builder.getOrCreate().createDataFrame(rows, NODES).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        rows = sorted(SparkSession.getActiveSession().read.parquet(path).collect(), key=lambda r: r["tree"])  # one row per tree
        return cls([{k: np.array(v) if isinstance(v, list) else v for k, v in r.asDict().items() if k != "tree"} for r in rows])


# ---- bins ---------------------------------------------------------------------------------------

def _merged(values: np.ndarray, weights: np.ndarray, most: int | None = VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order with their weights, at most ``most`` of them."""
    distinct, at = np.unique(values, return_inverse=True)
    total = np.bincount(at, weights=weights)
    if most is None or len(distinct) <= most:
        return distinct, total
    part = np.floor(np.cumsum(total) * (most / total.sum()))
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    return distinct[first], np.add.reduceat(total, first)


def _cuts(values: np.ndarray, weights: np.ndarray, bins: int) -> list[float]:
    """Thresholds between values, at most bins - 1, that part the weight evenly."""
    between = (values[:-1] + values[1:]) / 2
    if len(between) < bins:
        return between.tolist()
    reached, stride, found = np.cumsum(weights), weights.sum() / bins, []
    target = stride
    for k in range(1, len(values)):
        if abs(reached[k - 1] - target) < abs(reached[k] - target):
            found.append(float(between[k - 1]))
            target += stride
    return found[:bins - 1]


def bin_edges(rows: DataFrame, bins: int) -> tuple[list[np.ndarray], int, float]:
    """Per input the thresholds between its bins, from all rows (x, y, w); the number of rows and their weight."""
    def summaries(batches):
        kept, n, weight = None, 0, 0.0
        for batch in batches:
            if batch.num_rows:
                x, w = matrix(batch["x"]), batch["w"].to_numpy()
                n, weight = n + len(w), weight + w.sum()
                new = [_merged(column, w) for column in x.T]
                kept = new if kept is None else [_merged(np.append(a, c), np.append(b, d)) for (a, b), (c, d) in zip(kept, new)]
        if kept is not None:
            yield pa.RecordBatch.from_pylist([{"input": j, "v": v, "w": w, "n": n, "weight": weight} for j, (v, w) in enumerate(kept)],
                                             pa.schema([("input", pa.int32()), ("v", pa.list_(pa.float64())), ("w", pa.list_(pa.float64())),
                                                        ("n", pa.int64()), ("weight", pa.float64())]))

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        values, weights = _merged(np.concatenate(parts["v"].tolist()), np.concatenate(parts["w"].tolist()), None)
        return pd.DataFrame({"input": parts["input"][:1], "cuts": [_cuts(values, weights, bins)], "n": parts["n"].sum(), "weight": parts["weight"].sum()})

    found = sorted(rows.mapInArrow(summaries, "input int, v array<double>, w array<double>, n long, weight double")
                   .groupBy("input").applyInPandas(joined, "input int, cuts array<double>, n long, weight double").collect())  # one row per input
    return [np.array(r["cuts"], dtype=float) for r in found], *((found[0]["n"], found[0]["weight"]) if found else (0, 0.0))


class Codes:
    """How inputs share codes: a code tells the bin of each input in its group."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges, self.groups = edges, []
        self.sizes = [len(cuts) + 1 for cuts in edges]
        for j in sorted(range(len(edges)), key=lambda j: -self.sizes[j]):
            group = next((g for g in self.groups if self.size(g) * self.sizes[j] <= CODES), None)
            if group is None:
                self.groups.append(group := [])
            group.append(j)
        self.group_of = {j: k for k, group in enumerate(self.groups) for j in group}

    def size(self, group: list[int]) -> int:
        return math.prod(self.sizes[j] for j in group)

    def shape(self, group: list[int]) -> list[int]:
        return [self.sizes[j] for j in group]

    def of(self, x: np.ndarray) -> np.ndarray:
        """One line of codes per group for the rows of a matrix."""
        return np.array([np.ravel_multi_index([np.searchsorted(self.edges[j], x[:, j]) for j in group], self.shape(group))
                         for group in self.groups], dtype=np.uint16)

    def sides(self, tree: dict) -> dict[int, np.ndarray]:
        """For each split of a tree, which codes go left."""
        found = {}
        for node, j in enumerate(tree["feature"]):
            if j >= 0:
                group = self.groups[self.group_of[j]]
                bins = np.unravel_index(np.arange(self.size(group)), self.shape(group))[group.index(j)]
                found[node] = bins <= tree["bin"][node]
        return found

    def leaves(self, codes: np.ndarray, tree: dict, sides: dict[int, np.ndarray], within: set[int] | None = None):
        return descend(tree, codes.shape[1], lambda node, at: sides[node][codes[self.group_of[tree["feature"][node]]][at]], within)


def _blocks(rows: DataFrame, codes: Codes, tasks: int):
    """Blocks of rows: codes (one line per group) and weights, which are negative for class 0."""
    def packed(x: np.ndarray, w: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"codes": [codes.of(x).tobytes()], "w": [w.tobytes()]})

    def run(batches):
        xs, ws, n = [], [], 0
        for batch in batches:
            if batch.num_rows:
                xs.append(matrix(batch["x"]))
                ws.append(np.where(batch["y"].to_numpy() > 0, 1.0, -1.0) * batch["w"].to_numpy())
                n += batch.num_rows
            if n >= BLOCK:
                yield packed(np.vstack(xs), np.concatenate(ws))
                xs, ws, n = [], [], 0
        if n:
            yield packed(np.vstack(xs), np.concatenate(ws))

    groups = len(codes.groups)
    return rows.mapInArrow(run, "codes binary, w binary").repartition(tasks).rdd.map(
        lambda r: (np.frombuffer(r["codes"], np.uint16).reshape(groups, -1), np.frombuffer(r["w"])))


# ---- growing ------------------------------------------------------------------------------------

def _sums(blocks, tree: dict, wanted: list[int], codes: Codes, bins: int) -> np.ndarray:
    """[node, 2, input, bin]: weights and residuals of the rows at each wanted node of a tree."""
    slot, within = {node: k for k, node in enumerate(wanted)}, set(wanted)
    for node in reversed(range(len(tree["feature"]))):  # children come after their parents
        if tree["left"][node] in within or tree["right"][node] in within:
            within.add(node)
    sizes = [codes.size(group) for group in codes.groups]

    def of_task(items):
        shared = [np.zeros((len(wanted), 2, size)) for size in sizes]
        sides = codes.sides(tree)
        for coded, w, _, slopes in items:
            weights = np.abs(w)
            for node, at in codes.leaves(coded, tree, sides, within):
                everything = len(at) == len(w)
                wn, rn = (weights, slopes) if everything else (weights[at], slopes[at])
                for total, line, size in zip(shared, coded, sizes):
                    code = (line if everything else line[at]).astype(np.intp)
                    total[slot[node], 0] += np.bincount(code, wn, size)
                    total[slot[node], 1] += np.bincount(code, rn, size)
        out = np.zeros((len(wanted), 2, len(codes.sizes), bins))
        for total, group in zip(shared, codes.groups):
            each = total.reshape(len(wanted), 2, *codes.shape(group))
            for k, j in enumerate(group):
                out[:, :, j, :codes.sizes[j]] = each.sum(axis=tuple(2 + i for i in range(len(group)) if i != k))
        yield out

    parts = blocks.mapPartitions(of_task)
    return parts.treeReduce(np.add) if parts.getNumPartitions() > 64 else reduce(np.add, parts.collect())


def _best_split(sums: np.ndarray, splits: np.ndarray) -> tuple[float, int, int, np.ndarray]:
    """(gain, input, bin, [weight, residual] of the left side) of the best split; ties go to the first."""
    left = np.cumsum(sums, axis=2)
    total = left[:, :1, -1:]
    right = total - left
    ok = splits & (left[0] > 0) & (right[0] > 0)
    whole = float(total[1, 0, 0] ** 2 / total[0, 0, 0])
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(ok, left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole, 0.0)
    j, b = np.unravel_index(int(gain.argmax()), gain.shape)
    return (float(gain[j, b]) if gain[j, b] > 1e-12 * whole else 0.0), int(j), int(b), left[:, j, b]


def _grow(blocks, codes: Codes, depth: int, bins: int) -> dict:
    edges = codes.edges
    splits = np.arange(bins)[None, :] < np.array([len(cuts) for cuts in edges])[:, None]
    tree = {name: [-1] for name in ("feature", "bin", "left", "right")} | {"gain": [0.0]}
    open_nodes = {0: _sums(blocks, tree, [0], codes, bins)[0]}
    known = [open_nodes[0][:, 0].sum(axis=1)]  # weight and residual of each node
    for level in range(depth):
        pairs = []
        for node, sums in open_nodes.items():
            gain, j, b, left = _best_split(sums, splits)
            if gain > 0:
                a = len(known)
                tree["feature"][node], tree["bin"][node], tree["gain"][node] = j, b, gain
                tree["left"][node], tree["right"][node] = a, a + 1
                known += [left, known[node] - left]
                for name, column in tree.items():
                    column += [0.0, 0.0] if name == "gain" else [-1, -1]
                pairs.append((node, *((a, a + 1) if known[a][0] <= known[a + 1][0] else (a + 1, a))))
        if not pairs or level == depth - 1:
            break
        light = _sums(blocks, tree, [small for _, small, _ in pairs], codes, bins)
        open_nodes = {node: sums for (parent, small, large), found in zip(pairs, light)
                      for node, sums in ((small, found), (large, open_nodes[parent] - found))}
    known = np.array(known)
    out = {name: np.array(column) for name, column in tree.items()}
    cut = [edges[j][b] if j >= 0 else 0.0 for j, b in zip(tree["feature"], tree["bin"])]
    return out | {"threshold": np.array(cut), "value": known[:, 1] / known[:, 0], "cover": known[:, 0]}


def _started(unit: float):
    """Blocks (codes, weights) with margins of 0 and the classes themselves as residuals."""
    return lambda block: (*block, np.zeros(len(block[1])), np.rint(block[1] / unit) * unit)


def _moved(trees: Broadcast, codes: Broadcast, unit: float):
    """Blocks with the margins that ``trees`` add, and weighted residuals in whole units, whose sums are exact in any order.

    Trees and codes are broadcast: every later job carries the steps since the margins were last worked out anew.
    """
    def run(block):
        coded, w, margin, _ = block
        margin = margin.copy()
        for tree in trees.value:
            for leaf, at in codes.value.leaves(coded, tree, codes.value.sides(tree)):
                margin[at] += tree["weight"] * tree["value"][leaf]
        return coded, w, margin, np.rint(4 * w / (1 + np.exp(2 * np.sign(w) * margin)) / unit) * unit
    return run


def fit_boosted_trees(rows: DataFrame, rounds: int, depth: int, step: float, bins: int = 64) -> BoostedTrees:
    """Trees from rows of ``x`` (equally long arrays of finite numbers), ``y`` (0 or 1) and ``w`` (a positive weight)."""
    if not 2 <= bins <= 256:
        raise ValueError("bins must be between 2 and 256")
    edges, n, weight = bin_edges(rows, bins)
    if not n:
        raise ValueError("no rows to learn from")
    unit = 2.0 ** (math.ceil(math.log2(4 * weight)) - 52)
    tasks = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, n // TASK_ROWS))
    codes = Codes(edges)
    binned = _blocks(rows, codes, tasks).persist(StorageLevel.DISK_ONLY)
    blocks, before, trees = binned.map(_started(unit)).persist(StorageLevel.MEMORY_AND_DISK_DESER), None, []
    send = rows.sparkSession.sparkContext.broadcast
    sent = [send(codes)]
    for k in range(rounds):
        trees.append(_grow(blocks, codes, depth, bins) | {"weight": step if k else 1.0})
        if before is not None:
            before.unpersist()
        fresh = (k + 1) % FRESH == 0
        start = binned.map(_started(unit)) if fresh else blocks
        sent.append(send(list(trees) if fresh else trees[-1:]))
        before, blocks = blocks, start.map(_moved(sent[-1], sent[0], unit)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    for kept in (before, blocks, binned):
        if kept is not None:
            kept.unpersist()
    for shared in sent:
        shared.destroy()
    return BoostedTrees([{name: column for name, column in tree.items() if name != "bin"} for tree in trees])
