"""The alert store: reading it, choosing the current alert per event, and merging new runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.columns import parse_timestamp_text
from riskweave.session import materialize
from riskweave.sources.schemas import ALERTS
from riskweave.sources.tables import read_if_there, read_or_empty


def newest_per_event(alerts: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep, per event, the row with the latest ``scored_at``; ties go to the largest id.

    Exact repeats share id and scored_at, so they collapse to one row. Spark
    plans the ``rn = 1`` filter as a map-side group limit ahead of the shuffle,
    so copies and re-scores are thinned before they move.
    """
    w = Window.partitionBy(key).orderBy(F.col("scored_at").desc(), F.col("id").desc())
    return (alerts.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def current_alerts(alerts: DataFrame) -> DataFrame:
    """The current alerts: exact repeats once, then the newest score per event_id."""
    return newest_per_event(alerts)


def read_alert_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stored alerts with the declared nested schema (no rows if missing or unreadable)."""
    return read_or_empty(spark, path, ALERTS, fmt)


def load_alert_store(alerts: DataFrame) -> DataFrame:
    """Current alerts for the analyst layer, with ``ts`` parsed from the timestamp text."""
    cur = current_alerts(alerts)
    return cur.select(
        "id", "event_id", "entity_id", "entity_type", "timestamp",
        parse_timestamp_text(F.col("timestamp")).alias("ts"),
        "risk_score", "is_anomaly", "predicted_attack_type", "true_label",
        "model_version", "scored_at",
    )


def merge_alerts(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a scoring run into the store: per event the newest row of both survives.

    The merge is a union followed by the newest-per-event choice, so applying
    the same batch again, or re-running a merge that stopped, gives the same store.
    """
    return newest_per_event(store.unionByName(batch))


class AlertStore:
    """The stored alert table, as one folder per version.

    A merge writes the next version whole and then its commit, so readers never see half a
    merge, and one that stopped is repaired by running it again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> int:
        commits = read_if_there(self.spark, f"{self.path}/commits")
        return -1 if commits is None else commits.agg(F.max("v")).first()[0]

    def current(self) -> DataFrame:
        v = self.version()
        if v < 0:
            return self.spark.createDataFrame([], ALERTS)
        return self.spark.read.schema(ALERTS).parquet(f"{self.path}/rows-{v}")

    def merge(self, batch: DataFrame, derive: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        """Upsert a scoring run; the same run again changes nothing.

        ``derive`` names tables that follow from the merged alerts; they change in the same step.
        """
        v = self.version() + 1
        merge_alerts(self.current(), batch).write.mode("overwrite").parquet(f"{self.path}/rows-{v}")
        for name, table in (derive or {}).items():
            table(self.spark.read.schema(ALERTS).parquet(f"{self.path}/rows-{v}")).write.mode("overwrite").parquet(f"{self.path}/{name}-{v}")
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.path}/commits/v={v}")

    def derived(self, name: str) -> DataFrame:
        """A table that the last merge derived."""
        return self.spark.read.parquet(f"{self.path}/{name}-{self.version()}")

    def add_missing(self, batch: DataFrame) -> None:
        """Add the alerts of events that the store has no alert for."""
        new = materialize(batch.join(self.current().select("event_id"), "event_id", "left_anti").select(*ALERTS.names), "missing-alerts")
        if not new.isEmpty():
            self.merge(new)
