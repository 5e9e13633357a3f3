"""Analyst queries over the current alerts: KPIs, roll-ups, filters, search and queues.

Every function takes the *current* alerts (see ``sources.alerts.current_alerts``)
and returns a DataFrame. Top-k and paging are planned by Spark as a bounded
``TakeOrderedAndProject``; roll-ups are partial aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions import display_name, entity_status, round_half_up, severity


def mean_half_up(c: Column, digits: int = 1) -> Column:
    """Exact mean of a stored decimal-valued double, rounded half up.

    The values are summed as decimals, so a mean that lands exactly on a half
    rounds up no matter how the doubles were written.
    """
    dec = F.avg(c.cast("decimal(20,6)"))
    return F.round(dec, digits).cast("double")


def risk0(c: str = "risk_score") -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def kpi_summary(cur: DataFrame) -> DataFrame:
    """Headline figures in one row (zeros for no alerts)."""
    flagged = F.col("is_anomaly") == F.lit(True)
    normal_known = (F.col("true_label") == "normal") & F.col("is_anomaly").isNotNull()
    row = cur.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(flagged).alias("anomalies_detected"),
        F.count_if(flagged & (F.col("risk_score") >= 80)).alias("critical_alerts"),
        F.coalesce(mean_half_up(risk0()), F.lit(0.0)).alias("mean_risk_score"),
        F.count_distinct("entity_id").alias("active_entities"),
        F.count_if(normal_known).alias("_neg"),
        F.count_if(normal_known & flagged).alias("_fp"),
    )
    fpr = F.when(F.col("_neg") > 0,
                 round_half_up(F.col("_fp") * F.lit(100.0) / F.col("_neg"), 2)).otherwise(0.0)
    return row.select(
        F.col("total_events").cast("long"),
        F.col("anomalies_detected").cast("long"),
        F.col("anomalies_detected").cast("long").alias("alerts_today"),
        F.col("critical_alerts").cast("long"),
        F.col("mean_risk_score").cast("double"),
        F.col("active_entities").cast("long"),
        fpr.cast("double").alias("false_positive_rate"),
    )


def attack_distribution(cur: DataFrame) -> DataFrame:
    """Flagged alerts per predicted attack type; a null type is 'unknown'."""
    return (cur.filter(F.col("is_anomaly") == F.lit(True))
            .groupBy(F.coalesce(F.col("predicted_attack_type"), F.lit("unknown")).alias("attack_type"))
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


def risk_timeline(cur: DataFrame) -> DataFrame:
    """Hourly totals, flagged counts and mean risk, keyed by the timestamp text's hour."""
    hour = F.substring(F.col("timestamp"), 1, 13)
    return (cur.filter(F.length("timestamp") >= 13)
            .groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("total_events"),
                 F.count_if(F.col("is_anomaly") == F.lit(True)).cast("long").alias("anomaly_count"),
                 mean_half_up(risk0()).alias("avg_risk"))
            .orderBy("hour"))


def risk_quantiles_approx(cur: DataFrame, ps=(0.5, 0.9, 0.95, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate risk percentiles per entity type (rank error about n / accuracy)."""
    probs = F.array(*[F.lit(float(p)) for p in ps])
    per_type = (cur.filter(F.col("risk_score").isNotNull() & F.col("entity_type").isNotNull())
                .groupBy("entity_type")
                .agg(F.percentile_approx("risk_score", probs, accuracy).alias("q"),
                     F.count(F.lit(1)).cast("long").alias("n")))
    return per_type.select(
        "entity_type",
        F.posexplode(F.arrays_zip(probs.alias("p"), F.col("q").alias("v"))).alias("i", "pv"),
        "n",
    ).select("entity_type", F.col("pv.p").alias("p"),
             F.col("pv.v").cast("double").alias("risk_at_p"), "n")


def alert_severity(cur: DataFrame) -> DataFrame:
    return cur.select("event_id", "id", "risk_score", severity(F.col("risk_score")).alias("severity"))


def display_names(alerts: DataFrame) -> DataFrame:
    """Readable names of every feature named in any stored explanation."""
    feats = (alerts.select(F.explode("explanation.top_factors.feature").alias("feature"))
             .filter(F.col("feature").isNotNull()).distinct())
    return feats.select("feature", display_name(F.col("feature")).alias("display_name"))


def _type_test(col: str, value: str | None) -> Column | None:
    if value is None or value == "" or value == "all":
        return None
    return F.col(col) == F.lit(value)


def filter_condition(attack_type=None, entity_type=None, min_risk=None, max_risk=None) -> Column:
    """AND of the optional alert-list filters; bounds inclusive, null risk as 0."""
    tests = [t for t in (_type_test("predicted_attack_type", attack_type),
                         _type_test("entity_type", entity_type)) if t is not None]
    if min_risk is not None:
        tests.append(risk0() >= F.lit(float(min_risk)))
    if max_risk is not None:
        tests.append(risk0() <= F.lit(float(max_risk)))
    cond = F.lit(True)
    for t in tests:
        cond = cond & F.coalesce(t, F.lit(False))
    return cond


def filter_alerts(cur: DataFrame, attack_type=None, entity_type=None,
                  min_risk=None, max_risk=None) -> DataFrame:
    return (cur.filter(filter_condition(attack_type, entity_type, min_risk, max_risk))
            .select("event_id", "id", "entity_id", "entity_type", "predicted_attack_type", "risk_score"))


def search_condition(q: str | None) -> Column:
    """Case-blind literal substring test over entity, address, resource and city."""
    q = (q or "").strip().lower()
    if q == "":
        return F.lit(True)
    lit = F.lit(q)
    cond = F.lit(False)
    for c in ("entity_id", "source_ip", "resource_accessed", "geo_location"):
        cond = cond | F.coalesce(F.contains(F.lower(F.col(c)), lit), F.lit(False))
    return cond


def search_alerts(cur: DataFrame, q: str | None) -> DataFrame:
    return (cur.filter(search_condition(q))
            .select("event_id", "id", "entity_id", "source_ip", "resource_accessed", "geo_location"))


def quick_search(cur: DataFrame, q: str | None, k: int = 10) -> DataFrame:
    """The k riskiest alerts whose space-joined text fields contain q (a match may span fields)."""
    q = (q or "").strip().lower()
    fields = ["entity_id", "entity_type", "source_ip", "geo_location", "resource_accessed",
              "predicted_attack_type"]
    parts = [F.coalesce(F.col(c), F.lit("")) for c in fields]
    parts.append(F.coalesce(F.col("explanation.natural_language"), F.lit("")))
    text = F.lower(F.concat_ws(" ", *parts))
    top = (cur.filter(F.contains(text, F.lit(q)))
           .select("id", "event_id", "entity_id", "risk_score", risk0().alias("_r"))
           .orderBy(F.col("_r").desc(), F.col("id").asc()).limit(k))
    w = Window.orderBy(F.col("_r").desc(), F.col("id").asc())  # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "id", "event_id", "entity_id", "risk_score")


def alert_queue(cur: DataFrame, attack_type=None, entity_type=None, min_risk=None,
                max_risk=None, q=None, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of the ranked queue with severity and the total before paging."""
    passing = cur.filter(filter_condition(attack_type, entity_type, min_risk, max_risk)
                         & search_condition(q))
    total = passing.agg(F.count(F.lit(1)).cast("long").alias("total"))
    page = (passing.select("id", "event_id", "entity_id", "risk_score", risk0().alias("_r"))
            .orderBy(F.col("_r").desc(), F.col("id").asc()).offset(offset).limit(limit))
    w = Window.orderBy(F.col("_r").desc(), F.col("id").asc())  # at most `limit` rows
    page = page.select(
        (F.row_number().over(w) - 1 + F.lit(offset)).cast("long").alias("position"),
        "id", "event_id", "entity_id", "risk_score",
        severity(F.col("risk_score")).alias("severity"))
    return page.crossJoin(F.broadcast(total))  # total is one row


def alert_detail(cur: DataFrame, alert_id: int) -> DataFrame:
    return (cur.filter(F.col("id") == F.lit(alert_id))
            .select("id", "event_id", "entity_id", "entity_type", "timestamp", "source_ip",
                    "risk_score", "is_anomaly", "predicted_attack_type", "true_label",
                    severity(F.col("risk_score")).alias("severity")))


def alert_explanation(cur: DataFrame, alert_id: int) -> DataFrame:
    return (cur.filter(F.col("id") == F.lit(alert_id))
            .select("id", "entity_id", "risk_score", "predicted_attack_type",
                    F.col("explanation.natural_language").alias("natural_language"),
                    F.coalesce(F.col("explanation.top_factors"),
                               F.array().cast("array<struct<feature:string,display_name:string,"
                                              "contribution:double,direction:string>>"))
                    .alias("top_factors")))


def entity_history(cur: DataFrame, entity_id: str, n: int = 100) -> DataFrame:
    """The entity's latest n alerts, numbered oldest first."""
    newest = (cur.filter(F.col("entity_id") == F.lit(entity_id))
              .orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc()).limit(n))
    w = Window.orderBy(F.col("timestamp").asc_nulls_first(), F.col("id").asc())  # at most n rows
    return newest.select(F.row_number().over(w).cast("int").alias("position"),
                         "id", "event_id", "timestamp", "risk_score", "is_anomaly",
                         "predicted_attack_type")


def entity_risk(cur: DataFrame) -> DataFrame:
    """Per-entity risk summary: type, volumes, last seen, mean and max risk, status."""
    rows = cur.filter(F.col("entity_id").isNotNull())
    agg = rows.groupBy("entity_id").agg(
        F.min_by("entity_type", F.struct(F.col("timestamp").isNull(), F.col("timestamp"),
                                         F.col("id"))).alias("entity_type"),
        F.count(F.lit(1)).cast("long").alias("total_events"),
        F.count_if(F.col("is_anomaly") == F.lit(True)).cast("long").alias("anomaly_count"),
        F.max("timestamp").alias("last_seen"),
        mean_half_up(risk0()).alias("avg_risk_score"),
        F.max(risk0()).alias("max_risk_score"),
    )
    return agg.select("entity_id", "entity_type", "total_events", "anomaly_count", "last_seen",
                      "avg_risk_score", "max_risk_score",
                      entity_status(F.col("avg_risk_score")).alias("status"))


def top_entities(cur: DataFrame, k: int = 10) -> DataFrame:
    """The k entities with the highest rounded mean risk, with its severity band."""
    per = (cur.filter(F.col("entity_id").isNotNull()).groupBy("entity_id")
           .agg(mean_half_up(risk0()).alias("avg_risk_score")))
    top = per.orderBy(F.col("avg_risk_score").desc(), F.col("entity_id").asc()).limit(k)
    w = Window.orderBy(F.col("avg_risk_score").desc(), F.col("entity_id").asc())  # k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity_id",
                      "avg_risk_score", severity(F.col("avg_risk_score")).alias("band"))


def entity_risk_heatmap(cur: DataFrame) -> DataFrame:
    """Per entity and hour of day (from the timestamp text): alerts, mean risk and flagged count.

    The grid behind an entity-by-hour risk heatmap; alerts without a readable
    hour are left out.
    """
    hour = F.substring(F.col("timestamp"), 12, 2)
    rows = cur.filter(F.col("entity_id").isNotNull() & hour.rlike("^[0-9]{2}$"))
    return (rows.groupBy("entity_id", hour.cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).cast("long").alias("alerts"),
                 mean_half_up(risk0()).alias("avg_risk_score"),
                 F.count_if(F.col("is_anomaly") == F.lit(True)).cast("long").alias("flagged")))
