"""What is usual for an entity, as scoring baselines and as change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.columns import utc_date
from riskweave.operators.features import COLD_START_EVENTS, build_features, utc_hour
from riskweave.operators.profiles import SHARE_PERCENT, entity_profiles

STATISTICS = ["avg_session_duration", "std_session_duration", "typical_hour_mean", "typical_hour_std"]


def _statistics() -> list[Column]:
    hour, session = utc_hour(F.col("timestamp")), F.col("session_duration")
    spread = F.stddev_samp(session)
    return [F.coalesce(F.avg(session), F.lit(0.0)).alias(STATISTICS[0]),
            F.when(spread > 0, spread).otherwise(1.0).alias(STATISTICS[1]),
            F.coalesce(F.avg(hour), F.lit(0.0)).alias(STATISTICS[2]),
            F.coalesce(F.stddev_samp(hour), F.lit(1.0)).alias(STATISTICS[3])]


def fallback_baselines(events: DataFrame, others: DataFrame) -> DataFrame:
    """Statistics per entity of ``events`` or ``others``; the population's for entities with few events."""
    own = events.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_events"), *_statistics())
    everyone = events.agg(*_statistics()).first()
    known = events.select("entity_id").union(others.select("entity_id")).filter(F.col("entity_id").isNotNull()).distinct()
    n = F.coalesce("n_events", F.lit(0))
    cold = n < COLD_START_EVENTS
    return known.join(own, "entity_id", "left").select(
        "entity_id", n.cast("long").alias("n_events"), cold.cast("int").alias("is_cold_start"),
        *(F.when(cold, F.lit(everyone[c])).otherwise(F.col(c)).alias(c) for c in STATISTICS))


def _overlap(a: Column, b: Column) -> Column:
    """Values in both arrays as a share of those in either; null if both are empty."""
    return F.when(F.size(F.array_union(a, b)) > 0, F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def privilege_footprint(events: DataFrame) -> DataFrame:
    """Per entity and day: resources reached, new ones, all so far, and their match with the usual set."""
    daily = events.groupBy("entity_id", utc_date(F.col("timestamp")).alias("day"), "resource_accessed").agg(F.lit(1).alias("_"))
    first = daily.groupBy("entity_id", "resource_accessed").agg(F.min("day").alias("first_day"))
    usual = entity_profiles(events).select("entity_id", F.explode("typical_resources").alias("resource_accessed"), F.lit(1).alias("usual"))
    usual_count = usual.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_usual"))
    days = (daily.join(first, ["entity_id", "resource_accessed"]).join(usual, ["entity_id", "resource_accessed"], "left")
            .groupBy("entity_id", "day").agg(F.count("resource_accessed").alias("resources"),
                                             F.count_if(F.col("first_day") == F.col("day")).alias("new_resources"),
                                             F.count("usual").alias("both")))
    so_far = Window.partitionBy("entity_id").orderBy("day")
    either = F.col("resources") + F.col("n_usual") - F.col("both")
    return days.join(usual_count, "entity_id", "left").select(
        "entity_id", "day", "resources", "new_resources", F.sum("new_resources").over(so_far).alias("total_resources"),
        F.coalesce(F.col("both") / either, F.lit(0.0)).alias("resource_overlap_ratio"))


def baseline_drift(events: DataFrame, share_percent: int = SHARE_PERCENT) -> DataFrame:
    """Usual hours, devices and resources that came or went between the halves of an entity's normal events."""
    normal = events.filter(F.col("label") == "normal")
    at = build_features(normal).select("event_id", "entity_id", "timestamp", "device_fingerprint", "resource_accessed",
                                       F.col("total_historical_events").alias("at"))
    sizes = normal.groupBy("entity_id").agg(F.count(F.lit(1)).alias("events")).filter("events >= 2")
    kinds = {"hours": F.lpad(utc_hour(F.col("timestamp")).cast("string"), 2, "0"), "devices": F.col("device_fingerprint"),
             "resources": F.col("resource_accessed")}
    half = F.floor(F.col("events") / 2)
    values = (at.join(sizes, "entity_id").select(
        "entity_id", "events", (F.col("at") > half).alias("last"),
        F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds.items()))).alias("x"))
        .filter(F.col("x.value").isNotNull()).groupBy("entity_id", "events", "last", "x.kind", "x.value").agg(F.count(F.lit(1)).alias("n")))
    of_half = F.when(F.col("last"), F.col("events") - half).otherwise(half)
    usual = values.filter(100 * F.col("n") >= share_percent * of_half)

    def found(kind: str, last: bool) -> Column:
        return F.sort_array(F.collect_list(F.when((F.col("kind") == kind) & (F.col("last") == last), F.col("value")))).alias(f"{kind}_{last}")

    sets = usual.groupBy("entity_id").agg(*(found(kind, last) for kind in kinds for last in (False, True)))
    empty = F.array().cast("array<string>")
    columns = []
    for kind in kinds:
        old, new = (F.coalesce(f"{kind}_{last}", empty) for last in (False, True))
        number = "array<int>" if kind == "hours" else "array<string>"
        columns += [F.array_except(new, old).cast(number).alias(f"new_{kind}"), F.array_except(old, new).cast(number).alias(f"dropped_{kind}"),
                    _overlap(old, new).alias(f"{kind[:-1]}_overlap")]
    return sizes.join(sets, "entity_id", "left").select("entity_id", "events", *columns)
