"""Column helpers shared by every operator. All are built-in Spark expressions."""

from riskweave.functions.columns import (
    MODEL_FEATURES,
    command_stats,
    display_name,
    entity_status,
    haversine_km,
    round_half_up,
    safe_ratio,
    severity,
    timestamp_text,
)

__all__ = [
    "MODEL_FEATURES",
    "command_stats",
    "display_name",
    "entity_status",
    "haversine_km",
    "round_half_up",
    "safe_ratio",
    "severity",
    "timestamp_text",
]
