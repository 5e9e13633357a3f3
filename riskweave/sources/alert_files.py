"""Alert files of other tools: text files that each hold one JSON array of alerts."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskweave.session import materialize
from riskweave.sources.alerts import AlertStore
from riskweave.sources.schemas import ALERTS

log = logging.getLogger(__name__)

#: What an alert object holds; the event key, version and scoring time are the store's own.
ALERT_FILE = StructType([f for f in ALERTS.fields if f.name not in ("event_id", "model_version", "scored_at")])
BROKEN = "_broken"


def read_alert_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The alerts of all files (or folders of files) in ``paths``; absent fields are null.

    A path that is missing and a file that isn't valid JSON give no rows and a logged message;
    the others are read all the same. Each file is one task's work.
    """
    schema = StructType([*ALERT_FILE.fields, StructField(BROKEN, StringType())])
    reader = spark.read.schema(schema).option("multiLine", True).option("columnNameOfCorruptRecord", BROKEN)
    there = []
    for path in paths:
        try:
            reader.json(path)
            there.append(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no alert file at %s", path)
    if not there:
        return spark.createDataFrame([], ALERT_FILE)
    rows = materialize(reader.json(there).withColumn("_file", F.col("_metadata.file_path")), "alert-files")
    for row in rows.where(F.col("id").isNull()).select("_file").distinct().toLocalIterator():
        log.warning("alert file %s holds no valid alerts, or some without an id; those are left out", row["_file"])
    return rows.where(F.col("id").isNotNull()).select(*ALERT_FILE.names)


def import_alert_files(spark: SparkSession, paths: list[str], store_path: str) -> DataFrame:
    """Put the alerts of files into the alert store; importing them again changes nothing.

    Such alerts name no event, version or scoring time: their id stands for the event, so a
    score that the store already has for it stays.
    """
    store = AlertStore(spark, store_path)
    found = read_alert_files(spark, paths).withColumns({
        "event_id": F.col("id"), "model_version": F.lit(None).cast("string"), "scored_at": F.lit(None).cast("timestamp")})
    store.add_missing(found.select(*ALERTS.names))
    return store.current().select(*ALERT_FILE.names)
