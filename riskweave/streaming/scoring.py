"""Continuous scoring: every event of a stream is scored once, from what is remembered of its entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions import severity
from riskweave.operators import features as FE
from riskweave.plans import pipeline as PL
from riskweave.session import settings
from riskweave.streaming.live import BATCH_BYTES, live_as_log, read_live_stream, usable
from riskweave.streaming.memory import PROVIDER, with_memory

#: How long after its first delivery an event may be delivered again without being scored again.
REPEATS = "7 days"

SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": PROVIDER,
    # Memories expire by the clock, for which Spark would go on with empty batches for ever.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def scored(models: PL.DetectionModels, features: DataFrame, explain: bool = True) -> DataFrame:
    """Risk, flag, attack type and severity of the events of a feature table."""
    found = PL.score(models, FE.model_matrix(FE.without_growing(features)), explain=explain)
    columns = ["risk_score", "is_anomaly", "predicted_attack_type", "attack_confidence", severity(F.col("risk_score")).alias("severity")]
    return found.select("event_id", "entity_id", *columns, *(["explanation"] if explain else [])) \
        .join(features.select("event_id", "timestamp"), "event_id")


def run_scoring_stream(spark: SparkSession, models: PL.DetectionModels, log: DataFrame, source_folder: str, base: str,
                       batch_bytes: int = BATCH_BYTES, explain: bool = True) -> DataFrame:
    """Score what has come into ``source_folder`` since the last run, and return all alerts so far.

    ``log`` is the labelled history: each entity's memory starts from it when the stream first
    runs, and no later batch reads it again. Features, memory and alerts stand under ``base``. A
    batch that is repeated after a stop overwrites its own alerts.
    """
    events = usable(read_live_stream(spark, source_folder, batch_bytes)) \
        .withWatermark("received_at", REPEATS).dropDuplicatesWithinWatermark(["event_id"])

    def sink(batch: DataFrame, number: int) -> None:
        features = f"{base}/features/batch={number}"
        batch.write.mode("overwrite").parquet(features)
        scored(models, spark.read.parquet(features), explain).write.mode("overwrite").parquet(f"{base}/alerts/batch={number}")

    with settings(spark, SETTINGS):
        query = (with_memory(live_as_log(events), log).writeStream.option("checkpointLocation", f"{base}/checkpoint")
                 .foreachBatch(sink).trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.parquet(f"{base}/alerts").drop("batch")
