"""Boosted trees on binned inputs, against MLlib's and on rows in any order."""

import numpy as np
import pytest
from pyspark.cloudpickle import dumps
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from riskweave.operators import boosting as B


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up inputs: three numbers and a flag; class 1 is rare and weighs more.
    draw = np.random.default_rng(3)
    x = np.column_stack([draw.normal(size=(3_000, 3)), draw.integers(0, 2, 3_000)])
    y = (x[:, 0] * x[:, 1] + x[:, 3] > 1.2).astype(int)
    return spark.createDataFrame([(i, v.tolist(), int(c), 5.0 if c else 1.0) for i, (v, c) in enumerate(zip(x, y))],
                                 "id long, x array<double>, y int, w double").cache()


def test_gives_the_probabilities_of_mllib(rows):
    mllib = GBTClassifier(featuresCol="v", labelCol="y", weightCol="w", maxIter=8, maxDepth=4, stepSize=0.1, maxBins=64)
    data = rows.withColumn("v", array_to_vector("x"))
    expected = vector_to_array("probability")[1].alias("expected")
    model = B.fit_boosted_trees(rows, rounds=8, depth=4, step=0.1)
    both = mllib.fit(data).transform(data).select(expected, model.probability("x").alias("p")).toPandas()
    assert np.abs(both["expected"] - both["p"]).max() < 1e-6


def test_a_tree_takes_one_pass_a_level(rows, monkeypatch):
    passes, sums = [], B._sums
    monkeypatch.setattr(B, "_sums", lambda *given: passes.append(given[2]) or sums(*given))
    B.fit_boosted_trees(rows, rounds=3, depth=4, step=0.1)
    assert len(passes) <= 3 * 4 and max(map(len, passes)) <= 4  # of 8 nodes on the last level, 4 are summed


def test_order_does_not_matter_and_saved_trees_score_alike(rows, monkeypatch, tmp_path):
    monkeypatch.setattr(B, "BLOCK", 500)
    monkeypatch.setattr(B, "TASK_ROWS", 700)
    monkeypatch.setattr(B, "FRESH", 2)
    a = B.fit_boosted_trees(rows, rounds=5, depth=3, step=0.1)
    b = B.fit_boosted_trees(rows.repartition(7).orderBy(F.xxhash64("id")), rounds=5, depth=3, step=0.1)
    b.save(str(tmp_path / "trees"))
    both = rows.select(a.probability("x").alias("a"), B.BoostedTrees.load(str(tmp_path / "trees")).probability("x").alias("b"))
    assert both.where("a <> b").count() == 0


def test_steps_kept_for_later_jobs_do_not_grow_with_the_trees(rows, monkeypatch):
    sizes, moved = [], B._moved

    def measured(*given):
        step = moved(*given)
        sizes.append(len(dumps(step)))
        return step

    monkeypatch.setattr(B, "_moved", measured)
    monkeypatch.setattr(B, "FRESH", 3)
    B.fit_boosted_trees(rows, rounds=6, depth=3, step=0.1)
    assert len(sizes) == 6 and max(sizes) < min(sizes) + 100
