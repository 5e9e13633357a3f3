"""Models: boosted-tree detector, attack classifier, isolation forest, one-class
boundary and sequence reconstruction error.

Training runs as Spark jobs: summed bins for the boosted trees, MLlib estimators for the forest and PCA, and
grouped pandas functions for the isolation trees, which are fitted on small
per-tree samples. Only fitted parameters (trees, weights, means) reach the
driver; scoring ships them to the executors and runs on Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions import MODEL_FEATURES
from riskweave.operators.boosting import BoostedTrees, fit_boosted_trees, matrix
from riskweave.session import materialize

WIDTH = len(MODEL_FEATURES)


def with_vector(df: DataFrame, features: str = "features", out: str = "fv") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


# ---- boosted-tree detector ------------------------------------------------------------------

def train_detector(train: DataFrame, max_iter: int = 200, max_depth: int = 6, step: float = 0.1,
                   positive_weight: float = 50.0, max_bins: int = 64) -> BoostedTrees:
    """Gradient-boosted trees on the 29 inputs; attack rows weigh ``positive_weight``."""
    attack = F.col("y_binary") == 1
    rows = train.select(F.col("features").alias("x"), attack.cast("int").alias("y"),
                        F.when(attack, F.lit(positive_weight)).otherwise(F.lit(1.0)).alias("w"))
    return fit_boosted_trees(rows, rounds=max_iter, depth=max_depth, step=step, bins=max_bins)


def detector_probability(model: BoostedTrees, df: DataFrame, out: str = "p") -> DataFrame:
    """Attack probability of every row under the fitted detector."""
    return df.withColumn(out, model.probability("features"))


def tree_arrays(model: BoostedTrees) -> list[dict]:
    """The fitted trees as node arrays: feature, threshold, left, right, value and cover, and a weight per tree."""
    return model.trees


def feature_importance(model, k: int = 20) -> DataFrame:
    """The detector's k most important inputs, importance to 4 decimals (ties: model order)."""
    from pyspark.sql import SparkSession

    from riskweave.functions import round_half_up
    imp = model.importances(WIDTH).tolist()
    rows = [(j, MODEL_FEATURES[j], float(v)) for j, v in enumerate(imp)]
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame(rows, "j int, feature string, importance double")
    top = df.orderBy(F.col("importance").desc(), F.col("j")).limit(k)  # 29 rows
    return top.select(F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("j")))
                      .cast("int").alias("rank"), "feature",
                      round_half_up(F.col("importance"), 4).alias("importance"))


# ---- attack classifier ------------------------------------------------------------------------

def train_attack_classifier(rows: DataFrame, labels: list[str], num_trees: int = 60,
                            max_depth: int = 10, seed: int = 42):
    """Random forest over attack rows (class index = position in ``labels``)."""
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("y_multi")) - 1
    data = with_vector(rows).withColumn("_y", idx.cast("double"))
    rf = RandomForestClassifier(featuresCol="fv", labelCol="_y", numTrees=num_trees,
                                maxDepth=max_depth, seed=seed)
    return rf.fit(data)


def predict_attack_type(model, labels: list[str], df: DataFrame) -> DataFrame:
    """Most likely attack type and the map of every class's probability."""
    names = F.array(*[F.lit(x) for x in labels])
    scored = model.transform(with_vector(df))
    prob = vector_to_array(F.col("probability"))
    best = F.array_max(prob)
    return (scored.withColumn("model_confidence", F.map_from_arrays(names, prob))
            .withColumn("model_type", F.element_at(names, F.array_position(prob, best).cast("int")))
            .drop("fv", "rawPrediction", "probability", "prediction"))


# ---- isolation forest ---------------------------------------------------------------------

def _c(n):
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + np.euler_gamma) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow_isolation_tree(x: np.ndarray, rng: np.random.Generator, limit: int) -> dict:
    feat, thr, left, right, size, depth = [], [], [], [], [], []

    def node(idx, d):
        i = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1)
        size.append(len(idx)), depth.append(d)
        if d >= limit or len(idx) <= 1:
            return i
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        ok = np.flatnonzero(hi > lo)
        if len(ok) == 0:
            return i
        f = int(rng.choice(ok))
        t = float(rng.uniform(lo[f], hi[f]))
        feat[i], thr[i] = f, t
        go = sub[:, f] < t
        left[i] = node(idx[go], d + 1)
        right[i] = node(idx[~go], d + 1)
        return i

    node(np.arange(len(x)), 0)
    return {"feature": feat, "threshold": thr, "left": left, "right": right,
            "size": size, "depth": depth}


class IsolationForest:
    """Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

    Each tree is grown on its own sample of ``sample_size`` rows: the rows with
    the smallest per-tree seeded hashes, drawn after a Bernoulli pre-filter so
    no step sees more than a few samples' worth of rows. Trees are grown in a
    grouped pandas function, one group per tree, and scored on Arrow batches.
    The decision offset puts a ``contamination`` share of training rows below 0.
    """

    def __init__(self, n_trees: int = 100, sample_size: int = 256, contamination: float = 0.02,
                 seed: int = 42):
        self.n_trees, self.sample_size = n_trees, sample_size
        self.contamination, self.seed = contamination, seed
        self.trees: list[dict] = []
        self.psi = sample_size
        self.offset = 0.0

    def fit(self, train: DataFrame, features: str = "scaled") -> "IsolationForest":
        n = train.count()
        psi = max(min(self.sample_size, n), 1)
        self.psi = psi
        seed = self.seed
        # One shared pool of about 4 samples' worth of rows per tree. Each row goes to one tree, or
        # to several where the table is too small for that; a tree keeps the psi smallest hashes.
        rate = min(1.0, 4.0 * psi * self.n_trees / max(n, 1))
        pool = train.select("event_id", F.col(features).alias("x"))
        if rate < 1.0:
            pool = pool.filter(F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(1_000_000))
                               < F.lit(int(rate * 1_000_000)))
        each = min(self.n_trees, math.ceil(4.0 * psi * self.n_trees / max(n * rate, 1)))
        first = F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed + 2)), F.lit(self.n_trees))
        cand = (pool.withColumn("tree", F.explode(F.sequence(first, first + each - 1)))
                .withColumn("tree", F.pmod("tree", F.lit(self.n_trees)))
                .withColumn("h", F.xxhash64(F.col("event_id"), F.col("tree"), F.lit(seed + 1))))
        w = Window.partitionBy("tree").orderBy("h")
        sample = cand.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= psi)
        limit = int(math.ceil(math.log2(max(psi, 2))))

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            t = int(pdf["tree"].iloc[0])
            x = np.array(pdf["x"].tolist(), dtype=float)
            tree = _grow_isolation_tree(x, np.random.default_rng(seed * 100_003 + t), limit)
            return pd.DataFrame({"tree": [t], "nodes": [[
                [float(a) for a in (f, th, l, r, s)] for f, th, l, r, s in
                zip(tree["feature"], tree["threshold"], tree["left"], tree["right"], tree["size"])]]})

        grown = sample.groupBy("tree").applyInPandas(
            grow, "tree int, nodes array<array<double>>").collect()  # n_trees small trees
        self.trees = []
        for r in sorted(grown, key=lambda r: r["tree"]):
            a = np.array(r["nodes"], dtype=float)
            self.trees.append({"feature": a[:, 0].astype(int), "threshold": a[:, 1],
                               "left": a[:, 2].astype(int), "right": a[:, 3].astype(int),
                               "size": a[:, 4]})
        raw = self.raw_scores(train, features)
        self.offset = float(raw.agg(F.percentile_approx("s", self.contamination, 10_000)).first()[0])
        return self

    def _scorer(self):
        trees, psi = self.trees, self.psi

        def score(x: np.ndarray) -> np.ndarray:
            depth = np.zeros(len(x))
            for t in trees:
                node = np.zeros(len(x), dtype=int)
                d = np.zeros(len(x))
                active = t["feature"][node] >= 0
                while active.any():
                    f = t["feature"][node[active]]
                    go_left = x[active, f] < t["threshold"][node[active]]
                    node[active] = np.where(go_left, t["left"][node[active]], t["right"][node[active]])
                    d[active] += 1
                    active = t["feature"][node] >= 0
                depth += d + _c(t["size"][node])
            mean = depth / max(len(trees), 1)
            return -np.power(2.0, -mean / _c(np.array([psi]))[0])
        return score

    def raw_scores(self, df: DataFrame, features: str = "scaled") -> DataFrame:
        score = self._scorer()
        return map_vectors(df, features, "s", score)

    def decision(self, df: DataFrame, features: str = "scaled", out: str = "iso_score") -> DataFrame:
        return self.raw_scores(df, features).withColumn(out, F.col("s") - F.lit(self.offset)).drop("s")


def map_vectors(df: DataFrame, features: str, out: str, fn) -> DataFrame:
    """Apply a numpy function (rows x width -> rows) to an array column; only this column goes to Python."""
    @F.arrow_udf("double")
    def run(vectors: pa.Array) -> pa.Array:
        return pa.array(fn(matrix(vectors)) if len(vectors) else [], pa.float64())

    return df.withColumn(out, run(F.col(features)))


# ---- one-class boundary --------------------------------------------------------------------

class OneClassBoundary:
    """One-class boundary: a plane in random Fourier features that keeps normal rows on its far side.

    z(x) = sqrt(2 / D) cos(W x + b) approximates an RBF kernel (Rahimi and Recht, 2007) with
    gamma = 1 / width on standardised inputs. The plane (w, rho) minimises
    |w|^2 / 2 - rho + mean(max(0, rho - w z)) / nu (Schoelkopf et al., 2001), with the corner of
    the loss rounded off. Every step is one pass over the rows that adds up value, slope and
    curvature; a step that makes things worse is taken back and shortened.
    """

    STEPS = 25
    #: The corner of the loss is rounded off over this share of the mean similarity.
    ROUNDED = 0.1

    def __init__(self, n_components: int = 256, nu: float = 0.02, gamma: float | None = None, seed: int = 42):
        self.d, self.nu, self.seed = n_components, nu, seed
        self.gamma = gamma if gamma is not None else 1.0 / WIDTH
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(0.0, math.sqrt(2 * self.gamma), size=(WIDTH, n_components))
        self.phases = rng.uniform(0, 2 * math.pi, size=n_components)
        self.w = np.zeros(n_components)
        self.offset, self.scale = 0.0, 1.0

    def _z(self, x: np.ndarray) -> np.ndarray:
        return math.sqrt(2.0 / self.d) * np.cos(x @ self.directions + self.phases)

    def fit(self, train: DataFrame, features: str = "scaled") -> "OneClassBoundary":
        rows = materialize(train.select(F.col(features).alias("x")), "one-class")
        total = array_total(rows, "x", lambda x: np.append(self._z(x).sum(axis=0), len(x)))
        if total is None:
            return self
        mean, n, d = total[:-1] / total[-1], total[-1], self.d
        corner = self.ROUNDED * float(mean @ mean)
        flat = np.diag(np.append(np.ones(d), 0.0))

        def measured(plane: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            def part(x: np.ndarray) -> np.ndarray:
                z = self._z(x)
                t = plane[-1] - z @ plane[:-1]
                slope = np.clip(t / corner, 0, 1)
                bent = z[(t > 0) & (t < corner)]
                bent = np.hstack([-bent, np.ones((len(bent), 1))])
                loss = np.where(t < corner, np.maximum(t, 0) ** 2 / (2 * corner), t - corner / 2).sum()
                return np.concatenate([[loss], -(slope @ z), [slope.sum()], (bent.T @ bent / corner).ravel()])

            found = array_total(rows, "x", part) / (self.nu * n)
            value = plane[:-1] @ plane[:-1] / 2 - plane[-1] + found[0]
            return value, np.append(plane[:-1], -1.0) + found[1:d + 2], flat + found[d + 2:].reshape(d + 1, d + 1)

        plane, damping = np.append(mean, mean @ mean), 1e-3
        best = measured(plane)
        for _ in range(self.STEPS):
            step = np.linalg.solve(best[2] + damping * np.eye(d + 1), -best[1])
            tried = measured(plane + step)
            if tried[0] >= best[0]:
                damping *= 10
                continue
            done = best[0] - tried[0] < 1e-6 * abs(best[0])
            plane, best, damping = plane + step, tried, damping / 5
            if done:
                break
        self.w = plane[:-1]
        # At the minimum rho is at least |w|^2, so the scale is positive.
        self.scale = max(float(plane[-1]), float(self.w @ self.w))
        self.offset = float(self.raw_scores(rows, "x").agg(F.percentile_approx("s", self.nu, 10_000)).first()[0])
        return self

    def raw_scores(self, df: DataFrame, features: str = "scaled") -> DataFrame:
        w, z = self.w, self._z
        return map_vectors(df, features, "s", lambda x: np.concatenate([z(part) @ w for part in slices(x)]))

    def decision(self, df: DataFrame, features: str = "scaled", out: str = "ocs_score") -> DataFrame:
        """Below 0 outside the boundary, and about -1 for a row like none of the training rows."""
        return self.raw_scores(df, features).withColumn(out, (F.col("s") - F.lit(self.offset)) / F.lit(self.scale)).drop("s")


def slices(x: np.ndarray, rows: int = 1_000) -> list[np.ndarray]:
    """A matrix in pieces of so few rows that what is worked out for them stays in the processor's cache."""
    return [x[start:start + rows] for start in range(0, len(x), rows)]


def array_total(df: DataFrame, vectors: str, of_batch) -> np.ndarray | None:
    """The sum over all rows of the flat array that ``of_batch`` gives for a matrix of vectors; None without rows."""
    def totals(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                for part in map(of_batch, slices(matrix(batch[vectors]))):
                    total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "total": total})

    sums = df.select(vectors).mapInArrow(totals, "at long, total double").groupBy("at").agg(F.sum("total"))
    found = sorted(sums.collect())  # as many numbers as the array has
    return np.array([value for _, value in found]) if found else None


def baseline_columns(iso: str = "iso_score", ocs: str = "ocs_score", cut: float = -0.5):
    """(mean of the two normality scores, -1 below ``cut`` else 1)."""
    s = (F.col(iso) + F.col(ocs)) / F.lit(2.0)
    return s, F.when(s < F.lit(cut), F.lit(-1)).otherwise(F.lit(1))


# ---- sequence reconstruction error ---------------------------------------------------------

class SequenceReconstruction:
    """Linear autoencoder of standardised 10-step input sequences (PCA, k components).

    Error = mean squared reconstruction error over the flattened sequence:
    (|x_c|^2 - |P^T x_c|^2) / len(x), with x_c centred on the training mean.
    """

    def __init__(self, k: int = 64):
        self.k = k
        self.model = None
        self.mean = None

    def _flat(self, df: DataFrame, seq: str, stats: DataFrame) -> DataFrame:
        j = df.crossJoin(F.broadcast(stats))

        def step(v):
            return F.zip_with(F.zip_with(v, F.col("mean"), lambda a, m: a - m),
                              F.col("scale"), lambda d, s: d / s)

        return j.withColumn("_flat", F.flatten(F.transform(F.col(seq), step))).drop("mean", "scale")

    def fit(self, train: DataFrame, stats: DataFrame, seq: str = "sequence"):
        flat = self._flat(train, seq, stats)
        self.mean = materialize(flat.agg(vector_to_array(Summarizer.mean(array_to_vector("_flat"))).alias("m")), "mean")
        n = len(self.mean.first()["m"])
        centred = self._centre(flat)
        k = min(self.k, n)
        self.model = PCA(k=k, inputCol="_cv", outputCol="_pc").fit(centred)
        self.stats = stats
        return self

    def _centre(self, flat: DataFrame) -> DataFrame:
        c = flat.crossJoin(F.broadcast(self.mean)).withColumn(
            "_c", F.zip_with("_flat", "m", lambda a, b: a - b)).drop("m", "_flat")
        return c.withColumn("_cv", array_to_vector("_c"))

    def error(self, df: DataFrame, seq: str = "sequence", out: str = "seq_error") -> DataFrame:
        c = self._centre(self._flat(df, seq, self.stats))
        proj = self.model.transform(c)

        def sq(a):
            return F.aggregate(a, F.lit(0.0), lambda s, v: s + v * v)

        err = (sq(F.col("_c")) - sq(vector_to_array("_pc"))) / F.size("_c")
        return proj.withColumn(out, F.greatest(err, F.lit(0.0))).drop("_c", "_cv", "_pc")
