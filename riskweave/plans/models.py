"""Model jobs over the access log of a data folder: preparation, each model, the full run.

All jobs train models of full size, with the defaults of ``pipeline.FitParams``.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions import MODEL_FEATURES, severity
from riskweave.operators import analyst as A
from riskweave.operators import evaluation as V
from riskweave.operators import features as FE
from riskweave.operators import models as M
from riskweave.operators import scoring as S
from riskweave.operators import training as T
from riskweave.operators import treeshap as TS
from riskweave.plans import pipeline as PL
from riskweave.plans.features import feature_table, log_events
from riskweave.session import materialize, side_by_side, state_dir
from riskweave.sources.tables import read_if_there, read_table

QUERY_PARAMS = PL.FitParams()
LIVE_PARAMS = PL.FitParams(use_sequences=False)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(spark, data_dir)


def _matrix(spark, data_dir):
    return FE.model_matrix(_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.stratified_split(_matrix(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = materialize(_matrix(spark, data_dir))
    stats = T.fit_standardizer(mm.filter(F.col("y_binary") == 0))
    return T.apply_standardizer(mm, stats).select("event_id", "scaled")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.encode_labels(read_table(spark, data_dir, "access_log"))


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    attacks = materialize(_matrix(spark, data_dir).filter(F.col("y_binary") == 1)
                          .select("event_id", "y_multi", "features"))
    return T.smote(attacks)


def _prepared(spark, data_dir, sequences: bool = False):
    return PL.prepare(_features(spark, data_dir), QUERY_PARAMS, sequences=sequences)


def _normal_scaled(prep: DataFrame):
    normal = prep.filter((F.col("split") == "train") & (F.col("y_binary") == 0))
    stats = materialize(T.fit_standardizer(normal))
    return T.apply_standardizer(normal, stats), stats


def isolation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    normal, stats = _normal_scaled(prep)
    iso = M.IsolationForest(n_trees=QUERY_PARAMS.iso_trees).fit(normal)
    return iso.decision(T.apply_standardizer(prep, stats)).select("event_id", "split", "iso_score")


def one_class_score(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    normal, stats = _normal_scaled(prep)
    ocs = M.OneClassBoundary().fit(normal)
    return ocs.decision(T.apply_standardizer(prep, stats)).select("event_id", "split", "ocs_score")


def baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    normal, stats = _normal_scaled(prep)
    iso = M.IsolationForest(n_trees=QUERY_PARAMS.iso_trees).fit(normal)
    ocs = M.OneClassBoundary().fit(normal)
    scaled = T.apply_standardizer(prep, stats)
    both = ocs.decision(iso.decision(scaled))
    s, flag = M.baseline_columns()
    return both.select("event_id", "iso_score", "ocs_score", s.alias("baseline_score"),
                       flag.alias("baseline_flag"))


def _detector(prep):
    return M.train_detector(prep.filter(F.col("split") == "train"),
                            max_iter=QUERY_PARAMS.detector_rounds)


def detector_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return M.detector_probability(_detector(prep), prep).select("event_id", "split", "y_binary", "p")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_importance(_detector(_prepared(spark, data_dir)))


def attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact TreeSHAP attributions of the detector's log-odds for every event."""
    prep = _prepared(spark, data_dir)
    model = _detector(prep)
    base, attr = TS.attributions(prep.select("event_id", "features"), model.trees,
                                 len(MODEL_FEATURES), scale=TS.gbt_log_odds_scale())
    return TS.with_base_value(attr.select("event_id", "attributions"), base)


def sequence_error(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir, sequences=True)
    normal, stats = _normal_scaled(prep)
    seq = M.SequenceReconstruction(QUERY_PARAMS.pca_components).fit(normal, stats)
    return seq.error(prep.select("event_id", "split", "sequence")).select("event_id", "split",
                                                                          "seq_error")


def attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack type and class probabilities of every event that the detector flags."""
    prep = _prepared(spark, data_dir)
    train = prep.filter(F.col("split") == "train")
    labels = [r["label"] for r in T.encode_labels(train.select(F.col("y_multi").alias("label")))
              .orderBy("index").collect()]
    balanced = T.smote(train.filter(F.col("y_binary") == 1).select("event_id", "y_multi", "features"))
    clf = M.train_attack_classifier(balanced, labels, num_trees=QUERY_PARAMS.classifier_trees)
    det = _detector(prep)
    flagged = M.detector_probability(det, prep).filter(F.col("p") > 0.5)
    return M.predict_attack_type(clf, labels, flagged).select(
        "event_id", "y_multi", F.col("model_type").alias("predicted_attack_type"),
        F.col("model_confidence").alias("attack_confidence"))


def train_and_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full run: fit, score the hold-out, write alerts, entity risk and metrics; return alerts."""
    out = out_dir or state_dir(spark, f"run-{uuid.uuid4().hex}")
    feats = materialize(_features(spark, data_dir))
    prep = PL.prepare(feats, QUERY_PARAMS)
    models = PL.fit(prep, QUERY_PARAMS)
    scored = PL.score(models, prep.filter(F.col("split") == "test"))
    alerts = materialize(PL.alerts(feats, scored))
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    alerts.write.mode("overwrite").json(f"{out}/alerts_json")
    A.entity_risk(alerts).write.mode("overwrite").json(f"{out}/entity_risk")
    scored_rows = V.scored_alerts(alerts.withColumn("scored_at", F.current_timestamp()))
    V.evaluation_report(scored_rows.cache()).write.mode("overwrite").json(f"{out}/metrics")
    V.class_report(V.class_pairs(alerts)).write.mode("overwrite").json(f"{out}/class_report")
    V.class_confusion(alerts).write.mode("overwrite").json(f"{out}/class_confusion")
    M.feature_importance(models.detector).write.mode("overwrite").json(f"{out}/importance")
    PL.save(models, f"{out}/models")
    return spark.read.parquet(f"{out}/alerts")


def _half_up(value: float) -> float:
    return math.floor(value * 10_000 + 0.5) / 10_000


def training_run_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the training events, score the hold-out, and store how good the scores are.

    The areas under the curves come from the unrounded risk; alerts keep one decimal only.
    Besides the metrics, the per-class report and confusion of flagged events and the
    detector's feature importances are written.
    """
    out = out_dir or state_dir(spark, f"metrics-{uuid.uuid4().hex}")
    prep = PL.prepare(materialize(_features(spark, data_dir)), QUERY_PARAMS)
    models = PL.fit(prep, QUERY_PARAMS)
    found = PL.score(models, prep.where("split = 'test'"), explain=False)
    scored = materialize(found.select(
        F.col("event_id").alias("id"), (F.col("y_binary") == 1).alias("y"), F.col("is_anomaly").alias("pred"), "is_anomaly",
        F.col("risk").alias("risk_score"), (F.col("risk") / 100).alias("score"), F.col("y_multi").alias("true_label"),
        "predicted_attack_type"), "hold-out")
    roc, pr = V.curve_areas(scored)
    counts = materialize(V.binary_confusion(scored), "confusion")
    tn, fp, fn, tp = counts.first()
    budget = V.precision_at_budget(scored).first()
    measured = {
        "test_events": tn + fp + fn + tp, "test_attacks": fn + tp, "tn": tn, "fp": fp, "fn": fn, "tp": tp,
        **V.metrics_from_counts(counts).first().asDict(), "auc_roc": _half_up(roc), "pr_auc": _half_up(pr),
        "precision_at_top_1_percent": _half_up(budget["precision_at_k"]) if budget else 0.0}
    metrics = spark.createDataFrame([tuple(measured.values())], list(measured))
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    V.class_report(V.class_pairs(scored)).write.mode("overwrite").parquet(f"{out}/class_report")
    V.class_confusion(scored).write.mode("overwrite").parquet(f"{out}/class_confusion")
    M.feature_importance(models.detector).write.mode("overwrite").parquet(f"{out}/importance")
    return spark.read.parquet(f"{out}/metrics")


def periodic_retraining(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rounds: int = QUERY_PARAMS.detector_rounds) -> DataFrame:
    """Train a detector before each week on all earlier events, keep it, and measure it on that week.

    Features hold as of each event, so nothing of a week or later reaches the week's model. Weeks
    need nothing from each other and are worked on side by side.
    """
    out = out_dir or state_dir(spark, f"weekly-{uuid.uuid4().hex}")
    feats = materialize(feature_table(spark, data_dir, causal=True), "causal-features")
    week = FE.floor_div(FE.floor_div(F.unix_micros("timestamp"), 86_400_000_000) + 3, 7) * 7 - 3  # days since 1970, a Thursday
    rows = materialize(FE.model_matrix(FE.without_growing(feats)).join(feats.select("event_id", week.alias("week")), "event_id"), "weekly-matrix")
    sizes = sorted(rows.groupBy("week").agg(F.count(F.lit(1)).alias("events"), F.sum("y_binary").alias("attacks")).collect())

    def measure(start: int, seen: int, events: int, attacks: int) -> tuple:
        detector = M.train_detector(rows.where(F.col("week") < start), max_iter=rounds)
        detector.save(f"{out}/week={start}")
        risk = S.unrounded_risk(F.col("p"))
        scored = M.detector_probability(detector, rows.where(F.col("week") == start)).select(
            (F.col("y_binary") == 1).alias("y"), (risk / 100).alias("score"))
        roc, pr = V.curve_areas(scored) if 0 < attacks < events else (0.0, 0.0)
        return start * 86_400, seen, events, attacks, _half_up(roc), _half_up(pr)

    weeks, seen, attacks_seen = [], 0, 0
    for start, events, attacks in sizes:  # one row per week
        if 0 < attacks_seen < seen:
            weeks.append(partial(measure, start, seen, events, attacks))
        seen, attacks_seen = seen + events, attacks_seen + attacks
    measured = spark.createDataFrame(side_by_side(spark, weeks), "at long, train_events long, test_events long, test_attacks long, auc_roc double, pr_auc double")
    return measured.select(F.timestamp_seconds("at").alias("week_start"), *measured.columns[1:])


def model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, load back and score the hold-out both ways; scores must agree."""
    path = state_dir(spark, f"models-{uuid.uuid4().hex}")
    prep = _prepared(spark, data_dir, sequences=True)
    models = PL.fit(prep, QUERY_PARAMS)
    PL.save(models, path)
    loaded = PL.load(path)
    test = prep.filter(F.col("split") == "test")
    a = PL.score(models, test, explain=False).select("event_id", F.col("risk_score").alias("before"),
                                                     F.col("predicted_attack_type").alias("type_before"))
    b = PL.score(loaded, test, explain=False).select("event_id", F.col("risk_score").alias("after"),
                                                     F.col("predicted_attack_type").alias("type_after"))
    return a.join(b, "event_id").withColumn(
        "same", (F.col("before") == F.col("after")) & (F.col("type_before") == F.col("type_after")))


def score_live_rows(models: PL.DetectionModels, log: DataFrame, live_seen: DataFrame,
                    new: DataFrame, incremental: bool = True) -> DataFrame:
    """Score ``new`` live events (log layout) with features over each entity's whole series.

    The series of a touched entity is its log history plus every live event
    seen so far, so gaps, bursts and first uses see both. Incrementally, only
    the rows from each entity's earliest new event on (plus the nine events
    before it, whose vectors fill the new events' sequences) enter the
    windows; everything older contributes through aggregates.
    """
    touched = new.select("entity_id").distinct()
    history = log.join(touched, "entity_id", "left_semi")
    seen = live_seen.join(touched, "entity_id", "left_semi").select(*history.columns)
    series = history.unionByName(seen)
    if incremental:
        start = new.groupBy("entity_id").agg(F.min("timestamp").alias("_t0"))
        # Stored, as the features read the series many times.
        s2 = materialize(series.join(start, "entity_id"), "live-series")
        recent = s2.filter(F.col("timestamp") >= F.col("_t0")).drop("_t0")
        earlier = s2.filter(F.col("timestamp") < F.col("_t0")).drop("_t0")
        newest = Window.partitionBy("entity_id").orderBy(F.col("timestamp").desc(),
                                                         F.col("event_id").desc())
        lead_in = materialize(earlier.withColumn("_r", F.row_number().over(newest))
                              .filter(F.col("_r") <= 9).drop("_r"), "live-lead-in")
        window_rows = recent.unionByName(lead_in)
        older = earlier.join(lead_in.select("event_id"), "event_id", "left_anti")
        both = FE.build_features(window_rows, prior=older)
    else:
        both = FE.build_features(series)
    both = materialize(both, "live-window-features")
    rows = both.join(new.select("event_id"), "event_id", "left_semi")
    prep = materialize(FE.model_matrix(rows).join(
        FE.event_sequences(both).select("event_id", "sequence"), "event_id"), "live-prepared")
    scored = PL.score(models, prep)
    return scored.join(rows.select("event_id", "timestamp"), "event_id").select(
        "event_id", "entity_id", "timestamp", "risk_score", "is_anomaly", "predicted_attack_type",
        "attack_confidence", severity(F.col("risk_score")).alias("severity"), "explanation")


def fitted_models(spark: SparkSession, data_dir: str, models_path: str | None = None, params: PL.FitParams = QUERY_PARAMS,
                  causal: bool = False) -> PL.DetectionModels:
    """The saved models of ``models_path``; they are fitted on the log and saved if none are there.

    Without a path, models are kept under the checkpoint folder by the events they learn from,
    so a changed log gets new ones. ``causal`` makes models for events after the log: statistics
    hold as of each event, and inputs that grow with time are left out.
    """
    log = log_events(spark, data_dir)
    path = models_path or state_dir(spark, f"models-{training_fingerprint(log, params, causal)}")
    if read_if_there(spark, f"{path}/meta") is None:
        feats = materialize(FE.build_features(log, causal=causal))
        feats = FE.without_growing(feats) if causal else feats
        PL.save(PL.fit(PL.prepare(feats, params, sequences=params.use_sequences), params), path)
    return PL.load(path)


def training_fingerprint(log: DataFrame, params: PL.FitParams, causal: bool = False) -> str:
    """A name for what models learn from and how: the events, whatever their order, the parameters and the method."""
    row = F.xxhash64(*(F.col(c) for c in FE.LOG_COLUMNS))
    half = lambda shift: F.sum(F.pmod(F.shiftright(row, shift), F.lit(1 << 32)))
    seen = log.agg(F.count(F.lit(1)), F.bit_xor(row), half(0), half(32)).first()
    return hashlib.sha256(f"{tuple(seen)} {params} {causal} summed bins".encode()).hexdigest()[:16]


def live_models(spark: SparkSession, data_dir: str) -> PL.DetectionModels:
    """Models for streams: they know events by statistics up to then, and take them one by one."""
    return fitted_models(spark, data_dir, params=LIVE_PARAMS, causal=True)


def score_new_events(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Score live events with the saved models and features over each entity's history.

    New events may carry only entity, time, address and resource; the missing
    fields stay null and the features treat them as such.
    """
    from riskweave.streaming.live import distinct_live_events, live_as_log
    log = log_events(spark, data_dir)
    models = fitted_models(spark, data_dir, models_path)
    live = materialize(live_as_log(distinct_live_events(read_table(spark, data_dir, "live_events"))), "live-events")
    return score_live_rows(models, log, live, live)


ENCODE_LABELS_SQL = """
SELECT label, (row_number() OVER (ORDER BY label::BLOB) - 1)::INTEGER AS index
FROM (SELECT DISTINCT label FROM access_log WHERE label IS NOT NULL AND label <> 'normal')
"""
