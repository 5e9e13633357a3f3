"""The scoring stream against the batch features, over restarts, repeats and late events."""

import pytest
from pyspark.sql import functions as F

from riskweave.operators import features as FE
from riskweave.plans import models as P
from riskweave.plans import pipeline as PL
from riskweave.plans.features import log_events
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def log(spark):
    return log_events(spark, sf_dir("sf0.001"))


@pytest.fixture(scope="module")
def models(spark, log):
    """Small models: these tests are about features and bookkeeping."""
    params = PL.FitParams(detector_rounds=3, classifier_trees=3, iso_trees=3, use_sequences=False)
    return PL.fit(PL.prepare(FE.build_features(log, causal=True), params, sequences=False), params)


def features_of(spark, base):
    return spark.read.parquet(f"{base}/features").select(*FE.FEATURE_COLUMNS)


def by_event(df):
    return {r.event_id: [round(v, 6) if isinstance(v, float) else v for v in r] for r in df.collect()}


def test_changed_events_ask_for_new_models(log):
    name = P.training_fingerprint(log, P.LIVE_PARAMS)
    assert name == P.training_fingerprint(log.repartition(3), P.LIVE_PARAMS)
    changed = log.withColumn("label", F.when(F.col("event_id") == log.first().event_id, F.lit("x")).otherwise(F.col("label")))
    assert len({name, P.training_fingerprint(changed, P.LIVE_PARAMS), P.training_fingerprint(log, P.QUERY_PARAMS)}) == 3
