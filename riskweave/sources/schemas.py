"""Declared schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    ArrayType,
)

# The 14 columns of an uploaded log file, in header order.
LOG_CSV_COLUMNS = [
    "entity_id", "entity_type", "timestamp", "source_ip", "geo_location", "lat", "lon",
    "resource_accessed", "auth_method", "session_duration", "action_status",
    "command_sequence", "device_fingerprint", "label",
]

ACCESS_LOG = StructType([
    StructField("event_id", LongType()),
    StructField("entity_id", StringType()),
    StructField("entity_type", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("source_ip", StringType()),
    StructField("geo_location", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("resource_accessed", StringType()),
    StructField("auth_method", StringType()),
    StructField("session_duration", LongType()),
    StructField("action_status", StringType()),
    StructField("command_sequence", StringType()),
    StructField("device_fingerprint", StringType()),
    StructField("label", StringType()),
    StructField("ingested_at", TimestampType()),
])

FACTOR = StructType([
    StructField("feature", StringType()),
    StructField("display_name", StringType()),
    StructField("contribution", DoubleType()),
    StructField("direction", StringType()),
])

EXPLANATION = StructType([
    StructField("top_factors", ArrayType(FACTOR)),
    StructField("natural_language", StringType()),
])

ALERTS = StructType([
    StructField("id", LongType()),
    StructField("event_id", LongType()),
    StructField("entity_id", StringType()),
    StructField("entity_type", StringType()),
    StructField("timestamp", StringType()),
    StructField("source_ip", StringType()),
    StructField("geo_location", StringType()),
    StructField("resource_accessed", StringType()),
    StructField("auth_method", StringType()),
    StructField("session_duration", DoubleType()),
    StructField("action_status", StringType()),
    StructField("command_sequence", StringType()),
    StructField("device_fingerprint", StringType()),
    StructField("risk_score", DoubleType()),
    StructField("is_anomaly", BooleanType()),
    StructField("predicted_attack_type", StringType()),
    StructField("attack_confidence", MapType(StringType(), DoubleType())),
    StructField("explanation", EXPLANATION),
    StructField("true_label", StringType()),
    StructField("model_version", StringType()),
    StructField("scored_at", TimestampType()),
])

LIVE_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("entity_id", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("source_ip", StringType()),
    StructField("resource_accessed", StringType()),
    StructField("entity_type", StringType()),
    StructField("geo_location", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("auth_method", StringType()),
    StructField("session_duration", LongType()),
    StructField("action_status", StringType()),
    StructField("command_sequence", StringType()),
    StructField("device_fingerprint", StringType()),
])

# A labelled replay of live events.
REPLAY_EVENTS = StructType([*LIVE_EVENTS.fields, StructField("label", StringType())])

LOG_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

ENTITY_REGISTRY = StructType([
    StructField("entity_id", StringType()),
    StructField("entity_type", StringType()),
    StructField("display_name", StringType()),
    StructField("owner_team", StringType()),
    StructField("enrolled_at", TimestampType()),
    StructField("retired_at", TimestampType()),
])

TABLES = {
    "access_log": ACCESS_LOG,
    "alerts": ALERTS,
    "live_events": LIVE_EVENTS,
    "replay_events": REPLAY_EVENTS,
    "log_lines": LOG_LINES,
    "entity_registry": ENTITY_REGISTRY,
}
