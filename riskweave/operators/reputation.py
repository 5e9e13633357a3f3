"""The record of a source address across all entities, as of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ordering import running_totals
from riskweave.session import materialize


def ip_reputation(events: DataFrame) -> DataFrame:
    """Per event, what its address had done before: events, entities and the share of failures.

    ``events`` holds each event once. An address may serve a large share of all events, so the
    counts run over ranges of the log ordered by address and time, not inside one address.
    """
    order = ["source_ip", "timestamp", "event_id"]
    first = events.groupBy("source_ip", "entity_id").agg(F.min_by("event_id", F.struct("timestamp", "event_id")).alias("event_id"))
    marked = events.select(*order, "action_status").join(first.select("event_id", F.lit(1).alias("new_entity")), "event_id", "left")
    counted = materialize(running_totals(marked, [F.col(c) for c in order], {
        "events": F.lit(1), "entities": F.coalesce("new_entity", F.lit(0)),
        "failures": F.when(F.col("action_status") == "failure", 1).otherwise(0)}), "running")
    start = counted.groupBy(F.col("source_ip").alias("address")).agg(*(F.min(c).alias(f"{c}_0") for c in ("events", "entities", "failures")))
    since = counted.join(start, F.col("source_ip").eqNullSafe(F.col("address")))
    earlier = F.col("events") - F.col("events_0")
    share = F.when(earlier > 0, (F.col("failures") - F.col("failures_0")) / earlier).otherwise(0.0)
    return since.select("event_id", "source_ip", earlier.alias("earlier_events"),
                        (F.col("entities") - F.col("entities_0")).alias("earlier_entities"), share.alias("ip_reputation_score"))
