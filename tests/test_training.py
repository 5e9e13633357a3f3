"""Split, scaling, label encoding and SMOTE: exact counts and brute-force neighbour checks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import training as T
from riskweave.plans import features as PF
from tests.conftest import duck, sf_dir


@pytest.fixture(scope="module")
def mm(spark):
    return PF.model_matrix(spark, sf_dir("odd")).cache()


def test_split_counts_and_stability(spark, mm):
    s = T.stratified_split(mm).cache()
    for y, n in mm.groupBy("y_binary").count().collect():
        t = s.filter((F.col("y_binary") == y) & (F.col("split") == "test")).count()
        assert abs(t - 0.2 * n) <= 1
    again = T.stratified_split(mm.repartition(3))
    assert s.join(again, ["event_id", "y_binary", "split"]).count() == s.count()


def test_split_derives_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def target(event_id):
        seen.add(1)
        return event_id % 2

    split = T.stratified_split(spark.range(400).select(F.col("id").alias("event_id"), target("id").alias("y_binary")))
    assert split.where("split = 'test'").count() == 80
    assert seen.value == 400


def test_standardize(spark, mm):
    stats = T.fit_standardizer(mm.filter("y_binary = 0"))
    out = T.apply_standardizer(mm, stats).filter("y_binary = 0")
    arr = np.array([r["scaled"] for r in out.collect()])
    assert np.allclose(arr.mean(axis=0), 0, atol=1e-6)
    sd = arr.std(axis=0)
    assert np.all((np.abs(sd - 1) < 1e-6) | (sd < 1e-9))


def test_encode_labels(spark):
    enc = T.encode_labels(spark.read.parquet(sf_dir("odd") + "/access_log.parquet"))
    got = [r["label"] for r in enc.orderBy("index").collect()]
    exp = [r[0] for r in duck(sf_dir("odd")).execute(
        "SELECT DISTINCT label FROM access_log WHERE label <> 'normal' ORDER BY label").fetchall()]
    assert got == exp


def test_smote_counts_and_segments(spark):
    rows = PF.model_matrix(spark, sf_dir("sf0.001")).filter("y_binary = 1") \
        .select("event_id", "y_multi", "features").cache()
    out = T.smote(rows, k=5).cache()
    sizes = {r[0]: r[1] for r in rows.groupBy("y_multi").count().collect()}
    grown = {r[0]: r[1] for r in out.groupBy("y_multi").count().collect()}
    assert set(grown.values()) == {max(sizes.values())} and grown.keys() == sizes.keys()
    data = {}
    for r in rows.collect():
        data.setdefault(r["y_multi"], []).append(np.array(r["features"]))
    for r in out.filter("synthetic").collect():
        pts = np.array(data[r["y_multi"]])
        new = np.array(r["features"])
        k = min(5, len(pts) - 1)
        ok = False
        for i, a in enumerate(pts):
            d = np.sqrt(((pts - a) ** 2).sum(axis=1))
            d[i] = np.inf
            if k == 0:
                ok = ok or np.allclose(new, a)
                continue
            kth = np.sort(d)[k - 1]
            for b in pts[d <= kth + 1e-9]:
                seg = b - a
                t = np.dot(new - a, seg) / max(np.dot(seg, seg), 1e-300)
                if -1e-9 <= t <= 1 + 1e-9 and np.allclose(a + t * seg, new, atol=1e-6, rtol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok, r


def test_encode_labels_matches_sql(spark):
    from riskweave.plans import models as PM
    from tests.conftest import assert_same
    d = sf_dir("odd")
    assert_same(PM.encode_labels(spark, d), duck(d), PM.ENCODE_LABELS_SQL, keys=["label"])


def test_prepared_rows_take_their_split_and_sequences_without_joins(spark):
    from pyspark.sql import functions as F

    from riskweave.functions import MODEL_FEATURES
    from riskweave.plans import pipeline as PL
    # Made-up feature rows: two entities with 30 events each, every fifth one an attack.
    rows = spark.range(60).select(
        F.col("id").alias("event_id"), (F.col("id") % 2).cast("string").alias("entity_id"),
        *[F.col("id").alias(c) for c in MODEL_FEATURES if c != "total_historical_events"],
        (F.floor(F.col("id") / 2) + 1).alias("total_historical_events"),
        F.when(F.col("id") % 5 == 0, "brute_force").otherwise("normal").alias("label"))
    prepared = PL.prepare(rows)
    plan = prepared._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan
    found = {r.event_id: r for r in prepared.collect()}
    split = {r.event_id: r.split for r in T.stratified_split(prepared.select("event_id", "y_binary")).collect()}
    assert {i: r.split for i, r in found.items()} == split and list(split.values()).count("test") == 12
    at = MODEL_FEATURES.index("session_duration")
    assert [v[at] for v in found[23].sequence] == [5, 7, 9, 11, 13, 15, 17, 19, 21, 23]
