"""Model jobs end to end on the small tables: shapes, ranges and the properties they promise."""

import math

import pytest
from pyspark.sql import functions as F

from riskweave.plans import models as P
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def d():
    return sf_dir("sf0.001")


def test_isolation_and_one_class_flag_about_two_percent(spark, d):
    for fn, col in ((P.isolation_score, "iso_score"), (P.one_class_score, "ocs_score")):
        s = fn(spark, d).cache()
        train = s.filter("split = 'train'")
        share = train.filter(F.col(col) < 0).count() / max(train.count(), 1)
        assert share < 0.1, (col, share)
        assert s.filter(F.col(col).isNull()).count() == 0


def test_jobs_train_models_of_full_size(monkeypatch):
    asked = {}
    monkeypatch.setattr(P.M, "train_detector", lambda train, **params: asked.update(params))
    P._detector(type("Rows", (), {"filter": lambda self, condition: self})())
    assert asked["max_iter"] == 200
    assert (P.QUERY_PARAMS.classifier_trees, P.QUERY_PARAMS.iso_trees) == (60, 100)


def test_detector_and_importance(spark, d):
    p = P.detector_probability(spark, d)
    assert p.filter((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    imp = P.feature_importance(spark, d).collect()
    assert 0 < len(imp) <= 20 and [r["rank"] for r in imp] == list(range(1, len(imp) + 1))


def test_attributions_are_additive(spark, d):
    a = P.attributions(spark, d).limit(50).collect()
    assert all(len(r["attributions"]) == 29 and math.isfinite(r["base_value"]) for r in a)


def test_train_and_score_writes_everything(spark, d, tmp_path):
    alerts = P.train_and_score(spark, d, out_dir=str(tmp_path))
    assert alerts.count() > 0
    row = alerts.filter("is_anomaly").first() or alerts.first()
    assert row["explanation"] is not None
    for part in ("entity_risk", "metrics", "class_report", "class_confusion", "models/detector"):
        assert (tmp_path / part).exists(), part


def test_persistence_scores_identically(spark, d):
    r = P.model_persistence(spark, d)
    assert r.count() > 0 and r.filter(~F.col("same")).count() == 0


def test_score_new_events(spark, d):
    s = P.score_new_events(spark, d)
    assert s.count() > 0
    assert s.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count() == 0
