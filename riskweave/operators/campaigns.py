"""Campaigns: flagged alerts that an address or an entity connects, across accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import parse_timestamp_text
from riskweave.operators.components import connected_components
from riskweave.operators.episodes import number_episodes
from riskweave.session import materialize


def _episode_heads(rows: DataFrame, key: str, gap_seconds: float, name: str) -> DataFrame:
    """(event_id, name): the smallest event of the episode of ``key`` that the event is in."""
    numbered = number_episodes(rows.where(F.col(key).isNotNull()).select(key, "event_id", "timestamp"), [key], gap_seconds)
    heads = numbered.groupBy(key, "episode").agg(F.min("event_id").alias(name))
    return numbered.join(heads, [key, "episode"]).select("event_id", name)


def alert_campaigns(cur: DataFrame, gap_seconds: float = 3_600) -> DataFrame:
    """One row per campaign of the current alerts ``cur``.

    Flagged alerts of one address, or of one entity, that follow each other within ``gap_seconds``
    belong together, and so does all that such runs connect. Runs are found first, so no pairs of
    alerts are formed: each alert only links the run of its address with that of its entity.
    Alerts without a readable time are left out; a null entity links nothing.
    """
    flagged = materialize(cur.where("is_anomaly").select(
        "event_id", "entity_id", "source_ip", parse_timestamp_text(F.col("timestamp")).alias("timestamp"),
        F.coalesce("risk_score", F.lit(0.0)).alias("risk"), "predicted_attack_type").where(F.col("timestamp").isNotNull()), "flagged")
    runs = (flagged.join(_episode_heads(flagged, "source_ip", gap_seconds, "of_address"), "event_id", "left")
            .join(_episode_heads(flagged, "entity_id", gap_seconds, "of_entity"), "event_id", "left")
            .withColumns({name: F.coalesce(name, "event_id") for name in ("of_address", "of_entity")}))
    runs = materialize(runs, "runs")
    groups = connected_components(runs.select(F.col("of_address").alias("a"), F.col("of_entity").alias("b")))
    found = runs.join(groups, F.col("of_address") == F.col("node"), "left").groupBy(F.coalesce("label", "of_address").alias("group"))
    return found.agg(
        F.min("event_id").alias("campaign_id"), F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("entity_id").alias("entities"), F.countDistinct("source_ip").alias("source_ips"),
        F.max("risk").alias("max_risk"), F.sort_array(F.collect_set("predicted_attack_type")).alias("attack_types")).drop("group")
