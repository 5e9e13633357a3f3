"""The detection pipeline: fit every model on a feature table, score any events, save and load.

Fitting follows the training run: stratified split, a scaler and the two
normality models fitted on normal training rows, the boosted-tree detector on
all training rows, a sequence reconstruction model on normal training
sequences, and the attack classifier on SMOTE-balanced training attacks.
Scoring combines the detector probability and the normalised sequence error
into a 0-100 risk, types flagged rows, and explains each score with exact
TreeSHAP attributions of the detector.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import PCAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions import MODEL_FEATURES
from riskweave.operators import explain as X
from riskweave.operators import features as FE
from riskweave.operators import models as M
from riskweave.operators import scoring as S
from riskweave.operators import training as T
from riskweave.operators import treeshap as TS
from riskweave.operators.boosting import BoostedTrees
from riskweave.session import materialize, side_by_side


@dataclass
class FitParams:
    detector_rounds: int = 200
    detector_depth: int = 6
    classifier_trees: int = 60
    iso_trees: int = 100
    pca_components: int = 64
    test_share: float = 0.2
    seed: int = 42
    use_sequences: bool = True  # without them the risk is the detector's alone


@dataclass
class DetectionModels:
    scaler: DataFrame
    iso: M.IsolationForest
    ocs: M.OneClassBoundary
    detector: BoostedTrees
    labels: list[str]
    classifier: object | None
    seq: M.SequenceReconstruction | None = None
    err_threshold: float = 0.0
    err_divisor: float = 1.0


def prepare(features: DataFrame, params: FitParams = FitParams(),
            sequences: bool = True) -> DataFrame:
    """Model matrix with split (and sequences), materialised once in the checkpoint folder.

    Sequences repeat each vector ten times, so they are not stored: each use puts them together
    from the stored vectors.
    """
    rows = materialize(FE.model_matrix(features, "total_historical_events"), "model-matrix")
    out = T.with_split(rows, params.test_share, params.seed)
    return FE.with_sequences(out).drop("total_historical_events") if sequences else out.drop("total_historical_events")


def fit(prepared: DataFrame, params: FitParams = FitParams()) -> DetectionModels:
    """All models of the prepared rows. None needs another one, so they are fitted side by side."""
    train = prepared.filter(F.col("split") == "train")
    normal = train.filter(F.col("y_binary") == 0)
    scaler = materialize(T.fit_standardizer(normal))
    scaled_normal = T.apply_standardizer(normal, scaler)
    labels = [r["label"] for r in T.encode_labels(train.select(F.col("y_multi").alias("label")))
              .orderBy("index").collect()]

    def attack_classifier():
        if not labels:
            return None
        attacks = train.filter(F.col("y_binary") == 1).select("event_id", "y_multi", "features")
        balanced = T.smote(attacks, seed=params.seed)
        return M.train_attack_classifier(balanced, labels,
                                         num_trees=params.classifier_trees, seed=params.seed)

    def sequence_model():
        if not params.use_sequences:
            return None, 0.0, 1.0
        seq = M.SequenceReconstruction(params.pca_components).fit(normal, scaler)
        errs = materialize(seq.error(prepared.select("event_id", "sequence", "y_binary",
                                                     "split")).drop("sequence"), "seq-errors")
        ref = errs.withColumn("err", F.col("seq_error")).withColumn(
            "is_fit_row", (F.col("split") == "train") & (F.col("y_binary") == 0))
        thr, div, _ = S.normalize_error(ref)
        return seq, thr, div

    detector, iso, ocs, classifier, (seq, thr, div) = side_by_side(prepared.sparkSession, [
        lambda: M.train_detector(train, max_iter=params.detector_rounds, max_depth=params.detector_depth),
        lambda: M.IsolationForest(n_trees=params.iso_trees, seed=params.seed).fit(scaled_normal),
        lambda: M.OneClassBoundary(seed=params.seed).fit(scaled_normal),
        attack_classifier, sequence_model])
    return DetectionModels(scaler, iso, ocs, detector, labels, classifier, seq, thr, div)


def score(models: DetectionModels, prepared: DataFrame, explain: bool = True) -> DataFrame:
    """Risk (also unrounded), flag, attack type, confidence and explanation for every prepared row."""
    p = M.detector_probability(models.detector, prepared)
    if models.seq is not None:
        p = models.seq.error(p)
        norm = F.least(F.greatest(F.col("seq_error") / F.lit(models.err_divisor), F.lit(0.0)),
                       F.lit(1.0))
        p = S.risk_score(p.withColumn("err", norm), "p", "err").withColumn("risk", S.unrounded_risk(F.col("p"), F.col("err")))
    else:
        p = S.risk_score(p, "p", None).withColumn("risk", S.unrounded_risk(F.col("p")))
    if models.classifier is not None:
        typed = M.predict_attack_type(models.classifier, models.labels, p)
    else:
        typed = p.withColumn("model_type", F.lit("unknown")) \
            .withColumn("model_confidence", F.create_map().cast("map<string,double>"))
    out = S.classify_flagged(typed)
    if explain:
        base, out = TS.attributions(out, models.detector.trees, len(MODEL_FEATURES),
                                    scale=TS.gbt_log_odds_scale())
        out = out.withColumn("explanation", X.explanation_column(F.col("attributions")))
        out = TS.with_base_value(out, base)
    return out


def alerts(features: DataFrame, scored: DataFrame) -> DataFrame:
    """Alert records of scored events (the log fields come from the feature table)."""
    log = features.select("event_id", "entity_id", "entity_type", "timestamp", "source_ip",
                          "geo_location", "resource_accessed", "auth_method", "session_duration",
                          "action_status", "command_sequence", "device_fingerprint", "label")
    s = scored.select("event_id", "risk_score", "is_anomaly", "predicted_attack_type",
                      "attack_confidence", "explanation")
    return S.build_alerts(log.join(s, "event_id"))


# ---- persistence ----------------------------------------------------------------------------

def save(models: DetectionModels, path: str) -> None:
    """Write every fitted part under ``path`` with Spark's own writers; ``meta`` comes last and marks them complete."""
    spark = SparkSession.getActiveSession()
    models.detector.save(f"{path}/detector")
    if models.classifier is not None:
        models.classifier.write().overwrite().save(f"{path}/classifier")
    models.scaler.write.mode("overwrite").parquet(f"{path}/scaler")
    iso_rows = [(i, [[float(a) for a in row] for row in zip(t["feature"], t["threshold"], t["left"],
                                                             t["right"], t["size"])])
                for i, t in enumerate(models.iso.trees)]
    spark.createDataFrame(iso_rows, "tree int, nodes array<array<double>>") \
        .write.mode("overwrite").parquet(f"{path}/isolation_trees")
    if models.seq is not None:
        models.seq.model.write().overwrite().save(f"{path}/pca")
        models.seq.mean.write.mode("overwrite").parquet(f"{path}/seq_mean")
    meta = {"iso_psi": models.iso.psi, "iso_offset": models.iso.offset,
            "ocs_w": models.ocs.w.tolist(), "ocs_offset": models.ocs.offset, "ocs_scale": models.ocs.scale,
            "ocs_seed": models.ocs.seed, "ocs_d": models.ocs.d, "ocs_gamma": models.ocs.gamma,
            "labels": models.labels, "err_threshold": models.err_threshold,
            "err_divisor": models.err_divisor, "has_seq": models.seq is not None}
    spark.createDataFrame([(json.dumps(meta),)], "meta string") \
        .write.mode("overwrite").parquet(f"{path}/meta")


def load(path: str) -> DetectionModels:
    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
    detector = BoostedTrees.load(f"{path}/detector")
    classifier = RandomForestClassificationModel.load(f"{path}/classifier") if meta["labels"] else None
    scaler = spark.read.parquet(f"{path}/scaler")
    iso = M.IsolationForest()
    iso.psi, iso.offset = meta["iso_psi"], meta["iso_offset"]
    iso.trees = []
    for r in sorted(spark.read.parquet(f"{path}/isolation_trees").collect(), key=lambda r: r["tree"]):
        a = np.array(r["nodes"], dtype=float)
        iso.trees.append({"feature": a[:, 0].astype(int), "threshold": a[:, 1],
                          "left": a[:, 2].astype(int), "right": a[:, 3].astype(int), "size": a[:, 4]})
    ocs = M.OneClassBoundary(n_components=meta["ocs_d"], gamma=meta["ocs_gamma"], seed=meta["ocs_seed"])
    ocs.w, ocs.offset, ocs.scale = np.array(meta["ocs_w"]), meta["ocs_offset"], meta["ocs_scale"]
    models = DetectionModels(scaler, iso, ocs, detector, meta["labels"], classifier,
                             err_threshold=meta["err_threshold"], err_divisor=meta["err_divisor"])
    if meta["has_seq"]:
        seq = M.SequenceReconstruction()
        seq.model = PCAModel.load(f"{path}/pca")
        seq.mean = spark.read.parquet(f"{path}/seq_mean")
        seq.stats = scaler
        models.seq = seq
    return models
