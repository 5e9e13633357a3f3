"""Reading the stored tables with their declared schemas, and the standard clean-ups."""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.sources.schemas import TABLES

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored Parquet table, or None if nothing is stored there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read a stored result; a missing or unreadable store gives no rows and a log message.

    JSON stores hold one record a line or one array of records; malformed records are left out.
    """
    try:
        reader = spark.read.schema(schema).format(fmt)
        if fmt == "json":
            start = spark.read.text(path).filter(F.trim("value") != "").first()
            reader = reader.option("mode", "DROPMALFORMED").option(
                "multiLine", start is not None and start["value"].lstrip().startswith("["))
        df = reader.load(path)
        df.limit(0).collect()  # surfaces a missing path or a bad footer now
        return df
    except Exception as exc:  # the store is optional for the analyst layer
        log.warning("store %s unreadable, serving no rows: %s", path, exc)
        return spark.createDataFrame([], schema)


def distinct_events(log_df: DataFrame) -> DataFrame:
    """One row per event_id.

    Rows equal in event_id are exact copies, so dropping repeated rows is
    exact. It is a hash aggregate on the row, partial before the shuffle, so
    even a huge group of copies never lands whole in one task.
    """
    return log_df.distinct()


def usable_events(log_df: DataFrame) -> DataFrame:
    """Distinct events that have an entity and a time; the input of every entity query."""
    return distinct_events(
        log_df.filter(F.col("entity_id").isNotNull() & F.col("timestamp").isNotNull()))
