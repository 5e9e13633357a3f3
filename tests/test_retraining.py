"""Weekly models, training metrics and the normality models, with few trees: they check bookkeeping and ranges."""

import datetime as dt
from itertools import count
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators.models import OneClassBoundary, array_total
from riskweave.plans import models as P
from tests.conftest import sf_dir


@pytest.fixture
def small(monkeypatch):
    monkeypatch.setattr(P, "QUERY_PARAMS", P.PL.FitParams(detector_rounds=3, classifier_trees=3, iso_trees=20, pca_components=8))


def test_each_week_is_scored_by_a_model_of_the_weeks_before(spark, tmp_path):
    rows = P.periodic_retraining(spark, sf_dir("sf0.001"), str(tmp_path), rounds=3).orderBy("week_start").collect()
    log = P.log_events(spark, sf_dir("sf0.001"))
    assert len(rows) > 2 and all(r.week_start.weekday() == 0 and r.week_start.time() == dt.time() for r in rows)
    for r in rows:
        start = F.lit(r.week_start.isoformat() + "Z").cast("timestamp")
        in_week = log.where((F.col("timestamp") >= start) & (F.col("timestamp") < start + F.expr("INTERVAL 7 DAYS")))
        assert r.train_events == log.where(F.col("timestamp") < start).count()
        assert (r.test_events, r.test_attacks) == (in_week.count(), in_week.where("label <> 'normal'").count())
    assert len(list(tmp_path.glob("week=*"))) == len(rows)


def meeting(monkeypatch, owner, name, point, calls):
    """Let the first ``calls`` calls of a method wait until as many callers as ``point`` asks for are there."""
    plain, number = getattr(owner, name), count()

    def waiting(*args, **named):
        if next(number) < calls:
            point.wait(timeout=60)
        return plain(*args, **named)

    monkeypatch.setattr(owner, name, waiting)


def test_weeks_are_worked_on_at_the_same_time(spark, tmp_path, monkeypatch):
    meeting(monkeypatch, P.M, "train_detector", Barrier(2), 2)
    assert P.periodic_retraining(spark, sf_dir("sf0.001"), str(tmp_path), rounds=1).count() > 2


def test_models_are_fitted_at_the_same_time(spark, small, monkeypatch):
    point = Barrier(3)
    meeting(monkeypatch, P.M, "train_detector", point, 1)
    meeting(monkeypatch, P.M.OneClassBoundary, "fit", point, 1)
    meeting(monkeypatch, P.M.SequenceReconstruction, "fit", point, 1)
    models = P.PL.fit(P._prepared(spark, sf_dir("sf0.001"), sequences=True), P.QUERY_PARAMS)
    assert models.classifier is not None and models.seq is not None and models.err_divisor > 0


def test_training_metrics_add_up(spark, small, tmp_path):
    r = P.training_run_metrics(spark, sf_dir("sf0.001"), str(tmp_path)).first()
    assert r.tn + r.fp + r.fn + r.tp == r.test_events and r.fn + r.tp == r.test_attacks
    assert 0.5 < r.auc_roc <= 1 and 0 < r.pr_auc <= 1
    assert {p.name for p in tmp_path.iterdir()} == {"metrics", "class_report", "class_confusion", "importance"}


def test_baseline_scores_stay_in_range(spark, small):
    s = P.baseline_score(spark, sf_dir("sf0.001")).toPandas()
    assert s["ocs_score"].abs().max() < 5 and s["baseline_score"].abs().max() < 5
    assert 0 < (s["baseline_flag"] == -1).mean() < 0.05


def test_boundary_keeps_normal_rows_inside(spark):
    draw = np.random.default_rng(8)
    rows = spark.createDataFrame([(v.tolist(),) for v in draw.normal(0, 1, (3_000, 29))], "scaled array<double>")
    model = OneClassBoundary().fit(rows)
    inside = [r.ocs_score for r in model.decision(rows).collect()]
    assert 0.01 < np.mean(np.array(inside) < 0) < 0.03
    far = spark.createDataFrame([(v.tolist(),) for v in draw.normal(0, 15, (200, 29))], "scaled array<double>")
    assert np.mean([r.ocs_score < 0 for r in model.decision(far).collect()]) > 0.9


def test_totals_are_worked_out_a_few_rows_at_a_time(spark):
    rows = spark.createDataFrame([([float(i), 1.0],) for i in range(3_500)], "x array<double>").coalesce(1)
    total = array_total(rows, "x", lambda x: np.append(x.sum(axis=0), len(x) > 1_000))
    assert total.tolist() == [3_499 * 3_500 / 2, 3_500, 0]


def test_live_features_read_a_stored_series(spark, monkeypatch):
    class Stop(Exception):
        pass

    def seen(rows, prior):
        assert all("/live-" in path for df in (rows, prior) for path in df.inputFiles())
        assert rows.count() + prior.count() == log.join(new.select("entity_id").distinct(), "entity_id", "left_semi").count()
        raise Stop

    log = P.log_events(spark, sf_dir("sf0.001"))
    new = log.orderBy(F.col("timestamp").desc(), "event_id").limit(5)
    monkeypatch.setattr(P.FE, "build_features", seen)
    with pytest.raises(Stop):
        P.score_live_rows(None, log.join(new, "event_id", "left_anti"), new, new)
