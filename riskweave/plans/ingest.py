"""Ingest jobs: CSV uploads into the log table, and the incremental clean log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskweave.session import state_dir
from riskweave.sources.ingest import dedupe_in_batches, ingest_log_lines
from riskweave.sources.tables import read_table


def ingest_access_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse ``log_lines`` into typed log rows, quarantine bad lines, store both as tables."""
    base = out_dir or state_dir(spark, f"ingest-{uuid.uuid4().hex}")
    return ingest_log_lines(read_table(spark, data_dir, "log_lines"),
                            f"{base}/access_log", f"{base}/quarantine")


def dedupe_access_log(spark: SparkSession, data_dir: str, state_path: str | None = None,
                      batches: int = 4) -> DataFrame:
    """Fold the access log into a clean table, one event per row, in ingestion-time batches."""
    path = state_path or state_dir(spark, f"clean-log-{uuid.uuid4().hex}")
    return dedupe_in_batches(spark, read_table(spark, data_dir, "access_log"), path, batches)


DEDUPE_ACCESS_LOG_SQL = "SELECT DISTINCT * FROM access_log"
