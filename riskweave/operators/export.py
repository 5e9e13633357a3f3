"""Analyst CSV export of the current alerts: filtered, ranked, renumbered, 13 columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions import severity
from riskweave.operators.ordering import global_row_number

EXPORT_COLUMNS = [
    "id", "entity_id", "entity_type", "timestamp", "source_ip", "geo_location",
    "resource_accessed", "auth_method", "session_duration", "risk_score", "severity",
    "predicted_attack_type", "explanation",
]


def export_rows(cur: DataFrame, attack_type: str | None = "all",
                min_risk: float | None = None) -> DataFrame:
    """Rows of the export, sorted by risk descending (null as 0) then original id.

    ``id`` is renumbered 0, 1, 2, ... in that order; severity is added and the
    explanation is flattened to its sentence (empty when absent).
    """
    rows = cur
    if attack_type not in (None, "", "all"):
        rows = rows.filter(F.col("predicted_attack_type") == F.lit(attack_type))
    if min_risk is not None:
        rows = rows.filter(F.coalesce(F.col("risk_score"), F.lit(0.0)) >= F.lit(float(min_risk)))
    rows = rows.select(
        F.col("id").alias("_orig"), "entity_id", "entity_type", "timestamp", "source_ip",
        "geo_location", "resource_accessed", "auth_method", "session_duration", "risk_score",
        severity(F.col("risk_score")).alias("severity"), "predicted_attack_type",
        F.coalesce(F.col("explanation.natural_language"), F.lit("")).alias("explanation"),
        F.coalesce(F.col("risk_score"), F.lit(0.0)).alias("_r"))
    numbered = global_row_number(rows, [F.col("_r").desc(), F.col("_orig").asc()], "id")
    return numbered.select(*EXPORT_COLUMNS)


def write_export_csv(rows: DataFrame, path: str, single_file: bool = True) -> None:
    """Write the export with a header and every field quoted.

    With ``single_file`` the sorted partitions are streamed in order by one
    writer (the report is one file); otherwise each range is written in
    parallel as its own part file, and part order is id order.
    """
    out = rows.orderBy("id")
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))
