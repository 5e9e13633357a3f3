"""A registry of detectors, each under a version that follows from the events it learned from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import features as FE
from riskweave.operators import models as M
from riskweave.operators.boosting import BoostedTrees
from riskweave.operators.scoring import unrounded_risk
from riskweave.plans.models import QUERY_PARAMS, training_fingerprint
from riskweave.session import materialize
from riskweave.sources.tables import read_if_there, usable_events


@dataclass
class Entry:
    """What the registry gave for a set of events; ``version`` is None if nothing can be learned."""

    events: int
    attacks: int
    version: str | None
    trained: bool


class DetectorRegistry:
    """Detectors in a folder. Equal events, in any order and however often repeated, share one."""

    def __init__(self, spark: SparkSession, path: str, params=QUERY_PARAMS):
        self.spark, self.path, self.params = spark, path.rstrip("/"), params

    def detector_for(self, log: DataFrame) -> Entry:
        """The detector of these events, trained now unless it is there.

        ``events`` of a version is written after its model, so one that stopped half-way is
        trained again.
        """
        events = materialize(usable_events(log), "registry-events")
        n, attacks = events.agg(F.count(F.lit(1)), F.count_if(F.col("label") != "normal")).first()
        if not 0 < attacks < n:
            return Entry(n, attacks, None, False)
        version = training_fingerprint(events, self.params)
        known = read_if_there(self.spark, f"{self.path}/{version}/events") is not None
        if not known:
            matrix = materialize(FE.model_matrix(FE.build_features(events)), "registry-matrix")
            detector = M.train_detector(matrix, max_iter=self.params.detector_rounds, max_depth=self.params.detector_depth)
            detector.save(f"{self.path}/{version}/detector")
            self.spark.createDataFrame([(n, attacks)], "events long, attacks long").write.mode("overwrite").parquet(f"{self.path}/{version}/events")
        return Entry(n, attacks, version, not known)

    def risk(self, version: str, matrix: DataFrame) -> DataFrame:
        """Rows of a model matrix with the unrounded ``risk`` that a stored version gives them."""
        detector = BoostedTrees.load(f"{self.path}/{version}/detector")
        return M.detector_probability(detector, matrix).withColumn("risk", unrounded_risk(F.col("p")))


def registered_runs(registry: DetectorRegistry, runs: list[DataFrame]) -> DataFrame:
    """One row per training run, in order, and what its detector flags among the last run's events."""
    entries = [registry.detector_for(events) for events in runs]
    matrix = materialize(FE.model_matrix(FE.build_features(usable_events(runs[-1]))), "last-run")
    flagged = {v: registry.risk(v, matrix).where("risk > 50").count() for v in {e.version for e in entries} if v}
    return registry.spark.createDataFrame(
        [(k, e.events, e.attacks, e.trained, e.version, flagged.get(e.version)) for k, e in enumerate(entries, 1)],
        "run int, train_events long, train_attacks long, trained boolean, model_version string, flagged_events long")
