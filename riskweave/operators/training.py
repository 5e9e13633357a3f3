"""Training-set preparation: stratified split, scaling, label encoding and SMOTE."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions import MODEL_FEATURES
from riskweave.operators.neighbours import nearest_neighbours
from riskweave.operators.scoring import kth_smallest
from riskweave.session import materialize

WIDTH = len(MODEL_FEATURES)


def split_hash(seed: int = 42):
    """A seeded 64-bit hash of the event key; the split depends on nothing else."""
    return F.xxhash64(F.col("event_id"), F.lit(seed))


def stratified_split(mm: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label: str = "y_binary") -> DataFrame:
    """Label each event 'train' or 'test'; per class, round(test_share * n) rows go to test.

    The rows with the smallest seeded hashes of each class form the test set.
    The cut-off hash is found exactly without sorting the class: approximate
    percentiles bracket it and the bracket is narrowed until it is small. The hashes are
    stored first, so that this search does not derive the events anew in every step.
    """
    h = materialize(mm.select("event_id", label, split_hash(seed).alias("_h")), "split-hashes")
    return _with_split(h, test_share, label).select("event_id", label, "split")


def with_split(stored: DataFrame, test_share: float = 0.2, seed: int = 42, label: str = "y_binary") -> DataFrame:
    """The rows of a stored table with the ``split`` that ``stratified_split`` gives them; no event is moved or looked up."""
    return _with_split(stored.withColumn("_h", split_hash(seed)), test_share, label).drop("_h")


def _with_split(rows: DataFrame, test_share: float, label: str) -> DataFrame:
    h = rows.select(F.col(label).alias("_y"), "_h")
    sizes = h.groupBy("_y").count().collect()  # one row per class
    cuts = []
    for r in sizes:
        k = int(test_share * r["count"] + 0.5)
        if k <= 0:
            continue
        cls = h.filter(F.col("_y") == F.lit(r["_y"])).select(F.col("_h").alias("x"))
        cuts.append((r["_y"], kth_smallest(cls, k - 1, r["count"])))
    spark = rows.sparkSession
    cut = spark.createDataFrame(cuts, f"_y {h.schema['_y'].dataType.simpleString()}, _cut long")
    in_test = F.col("_cut").isNotNull() & (F.col("_h") <= F.col("_cut"))
    return (rows.join(F.broadcast(cut), F.col(label) == F.col("_y"), "left")
            .withColumn("split", F.when(in_test, "test").otherwise("train")).drop("_y", "_cut"))


def fit_standardizer(mm: DataFrame, features: str = "features") -> DataFrame:
    """One row: per-position mean and population deviation (0 becomes 1) of the fit rows."""
    aggs = []
    for j in range(WIDTH):
        x = F.col(features)[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_pop(x).alias(f"s{j}")]
    row = mm.agg(*aggs)
    return row.select(
        F.array(*[F.coalesce(F.col(f"m{j}"), F.lit(0.0)) for j in range(WIDTH)]).alias("mean"),
        F.array(*[F.when(F.col(f"s{j}").isNull() | (F.col(f"s{j}") == 0), F.lit(1.0))
                  .otherwise(F.col(f"s{j}")) for j in range(WIDTH)]).alias("scale"))


def apply_standardizer(mm: DataFrame, stats: DataFrame, features: str = "features",
                       out: str = "scaled") -> DataFrame:
    """(x - mean) / scale per position; the one-row statistics are broadcast."""
    j = mm.crossJoin(F.broadcast(stats))
    scaled = F.zip_with(F.zip_with(F.col(features), F.col("mean"), lambda x, m: x - m),
                        F.col("scale"), lambda d, s: d / s)
    return j.withColumn(out, scaled).drop("mean", "scale")


def encode_labels(labels: DataFrame, col: str = "label") -> DataFrame:
    """Attack classes (not null, not 'normal') numbered in ascending code-point order."""
    distinct = (labels.select(F.col(col).alias("label"))
                .filter(F.col("label").isNotNull() & (F.col("label") != "normal")).distinct())
    w = Window.orderBy(F.col("label").cast("binary"))  # one row per class
    return distinct.select("label", (F.row_number().over(w) - 1).cast("int").alias("index"))


def _unit01(*cols):
    """A deterministic uniform number in [0, 1) from a hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 31)) / F.lit(float(1 << 31))


def smote(rows: DataFrame, k: int = 5, seed: int = 42, label: str = "y_multi",
          features: str = "features") -> DataFrame:
    """Grow every class to the size of the largest by interpolating towards neighbours.

    A new row lies on the segment between an original vector of its class and
    one of that vector's k = min(k, class size - 1) nearest same-class vectors
    (Euclidean, unscaled). Per-class counts are exact: each original spawns
    floor(missing / n) rows, and the n' = missing mod n originals with the
    smallest seeded hashes spawn one more. A one-row class is repeated.
    """
    spark = rows.sparkSession
    base = rows.select(F.col(label).alias("cls"), F.col(features).alias("x"), "event_id")
    sizes = {r["cls"]: r["count"] for r in base.groupBy("cls").count().collect()}  # few classes
    if not sizes:
        return spark.createDataFrame([], f"{label} string, {features} array<double>, synthetic boolean")
    top = max(sizes.values())
    kk = {c: max(min(k, n - 1), 0) for c, n in sizes.items()}
    vecs = materialize(base.groupBy("cls", "x").agg(F.count(F.lit(1)).alias("d"), F.min("event_id").alias("vid")), "smote-vectors")
    need = {c: n for c, n in kk.items() if n > 0}
    nbs = nearest_neighbours(vecs.filter(F.col("cls").isin(list(need))), need) if need else None

    # How many new rows each original spawns.
    extra = {}
    for c, n in sizes.items():
        missing = top - n
        r = missing % n
        cut = None
        if r > 0:
            cls_h = base.filter(F.col("cls") == F.lit(c)).select(
                F.xxhash64(F.col("event_id"), F.lit(seed)).alias("x"))
            cut = kth_smallest(cls_h, r - 1, n)
        extra[c] = (missing // n, cut)
    plan = spark.createDataFrame([(c, q, cut) for c, (q, cut) in extra.items()],
                                 "cls string, _q int, _cut long")
    spawn = (base.join(F.broadcast(plan), "cls")
             .withColumn("_h", F.xxhash64(F.col("event_id"), F.lit(seed)))
             .withColumn("_cnt", F.col("_q") + F.when(F.col("_cut").isNotNull()
                                                      & (F.col("_h") <= F.col("_cut")), 1).otherwise(0))
             .filter(F.col("_cnt") > 0)
             .withColumn("_s", F.explode(F.sequence(F.lit(1), F.col("_cnt")))))
    keyed = vecs.select("cls", "x", "vid")
    spawn = spawn.join(keyed, ["cls", "x"])
    if nbs is not None:
        spawn = spawn.join(nbs, ["cls", "vid"], "left")
    else:
        spawn = spawn.withColumn("nb", F.lit(None).cast("array<struct<x:array<double>,w:int>>"))
    # Pick the neighbour: a uniform position among the k weighted slots.
    pick = F.floor(_unit01(F.col("event_id"), F.col("_s"), F.lit(seed), F.lit(1))
                   * F.coalesce(F.aggregate(F.col("nb"), F.lit(0), lambda a, s: a + s["w"]), F.lit(0)))
    chosen = F.filter(
        F.transform(F.col("nb"), lambda s, i: F.struct(
            s["x"].alias("x"),
            F.aggregate(F.slice(F.col("nb"), 1, i + 1), F.lit(0), lambda a, t: a + t["w"]).alias("c"))),
        lambda s: s["c"] > pick)
    nb_x = F.coalesce(F.element_at(chosen, 1)["x"], F.col("x"))
    gap = _unit01(F.col("event_id"), F.col("_s"), F.lit(seed), F.lit(2))
    new = F.zip_with(F.col("x"), nb_x, lambda a, b: a + gap * (b - a))
    synth = spawn.select(F.col("cls").alias(label), new.alias(features), F.lit(True).alias("synthetic"))
    orig = base.select(F.col("cls").alias(label), F.col("x").alias(features),
                       F.lit(False).alias("synthetic"))
    return orig.unionByName(synth)
