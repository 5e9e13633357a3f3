"""Alert files of other tools, uploaded logs and the detector registry."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from riskweave.plans.pipeline import FitParams
from riskweave.plans.registry import DetectorRegistry, registered_runs
from riskweave.sources.alert_files import import_alert_files
from riskweave.sources.tables import read_table
from tests.conftest import sf_dir

SMALL = FitParams(detector_rounds=3, classifier_trees=3, iso_trees=5, pca_components=8)


def test_equal_events_share_a_detector(spark, tmp_path):
    log = read_table(spark, sf_dir("sf0.001"), "access_log")
    half = log.where(F.xxhash64("event_id") % 2 == 0)
    registry = DetectorRegistry(spark, str(tmp_path), SMALL)
    runs = registered_runs(registry, [half, half.union(half).orderBy(F.rand()), log.where("label = 'normal'"), log]).collect()
    assert [r.trained for r in runs] == [True, False, False, True]
    assert runs[0].model_version == runs[1].model_version != runs[3].model_version and runs[2].model_version is None
    assert runs[0].flagged_events == runs[1].flagged_events > 0 and runs[2].flagged_events is None
