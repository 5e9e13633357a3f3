"""Analyst-layer jobs over the alert store of a data folder.

Each job takes ``(spark, data_dir)``, reads ``alerts`` (and other tables when
needed) with its declared schema, keeps the current alert per event and runs
one operator. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the tests compare both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import analyst as A
from riskweave.operators import evaluation as V
from riskweave.session import materialize, state_dir
from riskweave.sources.alerts import AlertStore, current_alerts, load_alert_store as _load, read_alert_store
from riskweave.sources.tables import read_table

# Shared SQL: the current alert per event (exact repeats once, newest score wins).
CURRENT_ALERTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY scored_at DESC, id DESC) AS rn
  FROM alerts) WHERE rn = 1
"""


def _cur(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_alerts(read_table(spark, data_dir, "alerts"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.kpi_summary(_cur(spark, data_dir))


KPI_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomalies_detected,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS alerts_today,
       count(*) FILTER (WHERE is_anomaly AND risk_score >= 80)::BIGINT AS critical_alerts,
       coalesce(round(avg(coalesce(risk_score, 0)::DECIMAL(20,6)), 1), 0)::DOUBLE AS mean_risk_score,
       count(DISTINCT entity_id)::BIGINT AS active_entities,
       CASE WHEN count(*) FILTER (WHERE true_label = 'normal' AND is_anomaly IS NOT NULL) > 0
            THEN floor(100.0 * count(*) FILTER (WHERE true_label = 'normal' AND is_anomaly)
                 / count(*) FILTER (WHERE true_label = 'normal' AND is_anomaly IS NOT NULL) * 100 + 0.5) / 100
            ELSE 0 END::DOUBLE AS false_positive_rate
FROM cur
"""


def attack_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.attack_distribution(_cur(spark, data_dir))


ATTACK_DISTRIBUTION_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT coalesce(predicted_attack_type, 'unknown') AS attack_type, count(*)::BIGINT AS n
FROM cur WHERE is_anomaly GROUP BY 1
"""


def risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.risk_timeline(_cur(spark, data_dir))


RISK_TIMELINE_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT substr("timestamp", 1, 13) AS hour, count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count,
       round(avg(coalesce(risk_score, 0)::DECIMAL(20,6)), 1)::DOUBLE AS avg_risk
FROM cur WHERE length("timestamp") >= 13 GROUP BY 1 ORDER BY 1
"""


def risk_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.risk_quantiles_approx(_cur(spark, data_dir))


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_severity(_cur(spark, data_dir))


ALERT_SEVERITY_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT event_id, id, risk_score,
       CASE WHEN coalesce(risk_score, 0) >= 80 THEN 'critical'
            WHEN coalesce(risk_score, 0) >= 60 THEN 'high'
            WHEN coalesce(risk_score, 0) >= 40 THEN 'medium' ELSE 'low' END AS severity
FROM cur
"""


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.display_names(read_table(spark, data_dir, "alerts"))


# Default parameters of the registered filter and search jobs.
DEFAULT_FILTER = {"attack_type": "brute_force", "entity_type": "all",
                  "min_risk": 40.0, "max_risk": 100.0}
DEFAULT_QUERY = "res_1"


def filter_alerts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    p = {**DEFAULT_FILTER, **params}
    return A.filter_alerts(_cur(spark, data_dir), **p)


FILTER_ALERTS_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT event_id, id, entity_id, entity_type, predicted_attack_type, risk_score FROM cur
WHERE predicted_attack_type = 'brute_force'
  AND coalesce(risk_score, 0) >= 40 AND coalesce(risk_score, 0) <= 100
"""


def search_alerts(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    return A.search_alerts(_cur(spark, data_dir), q)


SEARCH_ALERTS_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT event_id, id, entity_id, source_ip, resource_accessed, geo_location FROM cur
WHERE coalesce(contains(lower(entity_id), 'res_1'), false)
   OR coalesce(contains(lower(source_ip), 'res_1'), false)
   OR coalesce(contains(lower(resource_accessed), 'res_1'), false)
   OR coalesce(contains(lower(geo_location), 'res_1'), false)
"""


def quick_search(spark: SparkSession, data_dir: str, q: str = "brute") -> DataFrame:
    return A.quick_search(_cur(spark, data_dir), q)


QUICK_SEARCH_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL}),
m AS (
  SELECT id, event_id, entity_id, risk_score FROM cur
  WHERE contains(lower(concat_ws(' ', coalesce(entity_id, ''), coalesce(entity_type, ''),
        coalesce(source_ip, ''), coalesce(geo_location, ''), coalesce(resource_accessed, ''),
        coalesce(predicted_attack_type, ''), coalesce(explanation.natural_language, ''))), 'brute'))
SELECT (row_number() OVER (ORDER BY coalesce(risk_score, 0) DESC, id))::INTEGER AS rank,
       id, event_id, entity_id, risk_score
FROM m QUALIFY rank <= 10
"""


def alert_queue(spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 0,
                **params) -> DataFrame:
    return A.alert_queue(_cur(spark, data_dir), limit=limit, offset=offset, **params)


ALERT_QUEUE_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL}),
r AS (SELECT (row_number() OVER (ORDER BY coalesce(risk_score, 0) DESC, id) - 1)::BIGINT AS position,
             id, event_id, entity_id, risk_score,
             CASE WHEN coalesce(risk_score, 0) >= 80 THEN 'critical'
                  WHEN coalesce(risk_score, 0) >= 60 THEN 'high'
                  WHEN coalesce(risk_score, 0) >= 40 THEN 'medium' ELSE 'low' END AS severity,
             (count(*) OVER ())::BIGINT AS total
      FROM cur)
SELECT * FROM r WHERE position < 100
"""


def _riskiest_id(cur: DataFrame):
    row = cur.orderBy(A.risk0().desc(), F.col("id").asc()).select("id").first()
    return row[0] if row else -1


def alert_detail(spark: SparkSession, data_dir: str, alert_id: int | None = None) -> DataFrame:
    """Detail of one alert; by default the head of the ranked queue."""
    cur = _cur(spark, data_dir)
    return A.alert_detail(cur, _riskiest_id(cur) if alert_id is None else alert_id)


def alert_explanation(spark: SparkSession, data_dir: str, alert_id: int | None = None) -> DataFrame:
    """Stored explanation of one alert; by default the head of the ranked queue."""
    cur = _cur(spark, data_dir)
    return A.alert_explanation(cur, _riskiest_id(cur) if alert_id is None else alert_id)


def _busiest_entity(cur: DataFrame):
    row = (cur.filter(F.col("entity_id").isNotNull()).groupBy("entity_id").count()
           .orderBy(F.col("count").desc(), F.col("entity_id")).first())
    return row[0] if row else ""


def entity_history(spark: SparkSession, data_dir: str, entity_id: str | None = None,
                   n: int = 100) -> DataFrame:
    """Latest alerts of one entity; by default the entity with the most current alerts."""
    cur = _cur(spark, data_dir)
    return A.entity_history(cur, _busiest_entity(cur) if entity_id is None else entity_id, n)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _new_store(spark: SparkSession, name: str) -> str:
    return state_dir(spark, f"{name}-{uuid.uuid4().hex}")


def refresh_entity_risk(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Overwrite the stored entity risk table, which the entity pages read."""
    return _stored(A.entity_risk(_cur(spark, data_dir)), out_path or _new_store(spark, "entity-risk"))


REFRESH_ENTITY_RISK_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT entity_id,
       (list(entity_type ORDER BY "timestamp" NULLS LAST, id))[1] AS entity_type,
       count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomaly_count,
       max("timestamp") AS last_seen,
       round(avg(coalesce(risk_score, 0)::DECIMAL(20,6)), 1)::DOUBLE AS avg_risk_score,
       max(coalesce(risk_score, 0)) AS max_risk_score,
       CASE WHEN round(avg(coalesce(risk_score, 0)::DECIMAL(20,6)), 1) > 60 THEN 'critical'
            WHEN round(avg(coalesce(risk_score, 0)::DECIMAL(20,6)), 1) > 30 THEN 'warning'
            ELSE 'normal' END AS status
FROM cur WHERE entity_id IS NOT NULL GROUP BY entity_id
"""


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_entities(_cur(spark, data_dir))


TOP_ENTITIES_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL}),
e AS (SELECT entity_id, round(avg(coalesce(risk_score, 0)::DECIMAL(20,6)), 1)::DOUBLE AS avg_risk_score
      FROM cur WHERE entity_id IS NOT NULL GROUP BY entity_id)
SELECT (row_number() OVER (ORDER BY avg_risk_score DESC, entity_id))::INTEGER AS rank, entity_id,
       avg_risk_score,
       CASE WHEN avg_risk_score >= 80 THEN 'critical' WHEN avg_risk_score >= 60 THEN 'high'
            WHEN avg_risk_score >= 40 THEN 'medium' ELSE 'low' END AS band
FROM e QUALIFY rank <= 10
"""


def load_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current alerts; none if the store is missing or can't be read."""
    return _load(read_alert_store(spark, f"{data_dir}/alerts.parquet"))


LOAD_ALERT_STORE_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT id, event_id, entity_id, entity_type, "timestamp",
       coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S.%f'),
                try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS ts,
       risk_score, is_anomaly, predicted_attack_type, true_label, model_version, scored_at
FROM cur
"""


def upsert_alerts(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the later scoring run (model 2026.07-b) into the stored alerts of the earlier one."""
    alerts = read_table(spark, data_dir, "alerts")
    store = AlertStore(spark, store_path or _new_store(spark, "alert-store"))
    store.merge(alerts.filter(F.col("model_version") == "2026.06-a"))
    store.merge(alerts.filter(F.col("model_version") == "2026.07-b"))
    return store.current().select("event_id", "id", "model_version", "scored_at",
                                             "risk_score")


UPSERT_ALERTS_SQL = f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY scored_at DESC, id DESC) AS rn
    FROM alerts WHERE model_version IN ('2026.06-a', '2026.07-b')) WHERE rn = 1)
SELECT event_id, id, model_version, scored_at, risk_score FROM cur
"""


# ---- detection quality over the current alerts ----------------------------------------

def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.scored_alerts(_cur(spark, data_dir))


def binary_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.binary_confusion(_scored(spark, data_dir))


SCORED_SQL = f"""
SELECT id, true_label <> 'normal' AS y, is_anomaly AS pred, risk_score, risk_score / 100.0 AS score
FROM ({CURRENT_ALERTS_SQL}) WHERE risk_score IS NOT NULL AND is_anomaly IS NOT NULL
"""

BINARY_CONFUSION_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT count(*) FILTER (WHERE NOT y AND NOT pred)::BIGINT AS tn,
       count(*) FILTER (WHERE NOT y AND pred)::BIGINT AS fp,
       count(*) FILTER (WHERE y AND NOT pred)::BIGINT AS fn,
       count(*) FILTER (WHERE y AND pred)::BIGINT AS tp
FROM s
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.binary_metrics(_scored(spark, data_dir))


BINARY_METRICS_SQL = f"""
WITH c AS ({BINARY_CONFUSION_SQL}),
r AS (SELECT CASE WHEN tn+fp+fn+tp > 0 THEN (tp+tn)::DOUBLE/(tn+fp+fn+tp) ELSE 0 END AS acc,
             CASE WHEN tp+fp > 0 THEN tp::DOUBLE/(tp+fp) ELSE 0 END AS p,
             CASE WHEN tp+fn > 0 THEN tp::DOUBLE/(tp+fn) ELSE 0 END AS r,
             CASE WHEN fp+tn > 0 THEN fp::DOUBLE/(fp+tn) ELSE 0 END AS fpr FROM c)
SELECT floor(acc*10000+0.5)/10000 AS accuracy, floor(p*10000+0.5)/10000 AS precision,
       floor(r*10000+0.5)/10000 AS recall,
       floor(CASE WHEN p+r > 0 THEN 2*p*r/(p+r) ELSE 0 END*10000+0.5)/10000 AS f1,
       floor(fpr*10000+0.5)/10000 AS false_positive_rate
FROM r
"""


def precision_at_budget(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return V.precision_at_budget(_scored(spark, data_dir), share)


PRECISION_AT_BUDGET_SQL = f"""
WITH s AS ({SCORED_SQL}),
k AS (SELECT greatest(1, floor(0.01 * count(*)))::BIGINT AS k, count(*) AS n FROM s),
r AS (SELECT y, row_number() OVER (ORDER BY risk_score DESC, id) AS rn FROM s)
SELECT k.k, (count(*) FILTER (WHERE r.y))::DOUBLE / k.k AS precision_at_k
FROM r, k WHERE r.rn <= k.k AND k.n > 0 GROUP BY k.k
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.roc_curve(_scored(spark, data_dir))


_CURVE_COUNTS_SQL = f"""
WITH s AS ({SCORED_SQL}),
g AS (SELECT score, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg
      FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g)
"""

ROC_CURVE_SQL = _CURVE_COUNTS_SQL + """
SELECT score AS threshold, CASE WHEN N > 0 THEN fp::DOUBLE / N ELSE 0 END AS fpr,
       CASE WHEN P > 0 THEN tp::DOUBLE / P ELSE 0 END AS tpr FROM c
UNION ALL SELECT NULL, 0.0, 0.0
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.roc_auc(_scored(spark, data_dir))


ROC_AUC_SQL = f"""
WITH pts AS ({ROC_CURVE_SQL}),
o AS (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY fpr, tpr) AS f0, lag(tpr) OVER (ORDER BY fpr, tpr) AS t0 FROM pts),
s AS ({SCORED_SQL})
SELECT floor(CASE WHEN (SELECT count(*) FILTER (WHERE y) FROM s) > 0
                   AND (SELECT count(*) FILTER (WHERE NOT y) FROM s) > 0
             THEN coalesce(sum((fpr - f0) * (tpr + t0) / 2), 0) ELSE 0 END * 10000 + 0.5) / 10000 AS auc_roc
FROM o
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.pr_curve(_scored(spark, data_dir))


PR_CURVE_SQL = _CURVE_COUNTS_SQL + """
SELECT score AS threshold, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN P > 0 THEN tp::DOUBLE / P ELSE 0 END AS recall FROM c
UNION ALL SELECT NULL, 1.0, 0.0
"""


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.pr_auc(_scored(spark, data_dir))


PR_AUC_SQL = f"""
WITH pts AS ({PR_CURVE_SQL}),
o AS (SELECT recall, precision, lag(recall) OVER (ORDER BY recall, precision) AS r0,
             lag(precision) OVER (ORDER BY recall, precision) AS p0 FROM pts)
SELECT floor(coalesce(sum((recall - r0) * (precision + p0) / 2), 0) * 10000 + 0.5) / 10000 AS pr_auc FROM o
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.class_report(V.class_pairs(_cur(spark, data_dir)))


CLASS_REPORT_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL}),
f AS (SELECT true_label AS t, predicted_attack_type AS p FROM cur
      WHERE is_anomaly AND predicted_attack_type IS NOT NULL),
cls AS (SELECT t AS c FROM f UNION SELECT p FROM f),
per AS (SELECT c, (SELECT count(*) FROM f WHERE t = c) AS support,
               (SELECT count(*) FROM f WHERE p = c) AS predicted,
               (SELECT count(*) FROM f WHERE t = c AND p = c) AS tp FROM cls),
m AS (SELECT c, support, tp,
             CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0 END AS pr,
             CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0 END AS rc FROM per),
m2 AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM m),
allr AS (
  SELECT c AS class, pr AS precision, rc AS recall, f1, support FROM m2
  UNION ALL SELECT 'accuracy', sum(tp)::DOUBLE / sum(support), sum(tp)::DOUBLE / sum(support),
                   sum(tp)::DOUBLE / sum(support), sum(support) FROM m2 HAVING count(*) > 0
  UNION ALL SELECT 'macro avg', avg(pr), avg(rc), avg(f1), sum(support) FROM m2 HAVING count(*) > 0
  UNION ALL SELECT 'weighted avg', sum(pr * support) / sum(support), sum(rc * support) / sum(support),
                   sum(f1 * support) / sum(support), sum(support) FROM m2 HAVING count(*) > 0)
SELECT class, floor(precision * 10000 + 0.5) / 10000 AS precision,
       floor(recall * 10000 + 0.5) / 10000 AS recall, floor(f1 * 10000 + 0.5) / 10000 AS f1,
       support::BIGINT AS support FROM allr
"""


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.class_confusion(_cur(spark, data_dir))


CLASS_CONFUSION_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL}),
cls AS (SELECT unnest(['brute_force', 'credential_stuffing', 'device_spoofing', 'impossible_travel',
                       'insider_drift', 'lateral_movement', 'low_and_slow_exfiltration']) AS c)
SELECT a.c AS true_label, b.c AS predicted_label,
       (SELECT count(*) FROM cur WHERE is_anomaly AND true_label = a.c
                                   AND predicted_attack_type = b.c)::BIGINT AS n
FROM cls a, cls b
"""


def evaluation_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the metrics, the per-class report and the class confusion counts; return the metrics."""
    out = out_path or _new_store(spark, "evaluation")
    cur = materialize(_cur(spark, data_dir), "current-alerts")
    _stored(V.class_report(V.class_pairs(cur)), f"{out}/class_report")
    _stored(V.class_confusion(cur), f"{out}/class_confusion")
    return _stored(V.evaluation_report(V.scored_alerts(cur)), f"{out}/metrics")


def export_alerts_csv(spark: SparkSession, data_dir: str, attack_type: str = "all",
                      min_risk: float | None = None, out_path: str | None = None) -> DataFrame:
    """Rank, renumber and write the analyst CSV report (one file); return its rows."""
    from riskweave.operators.export import export_rows, write_export_csv
    rows = materialize(export_rows(_cur(spark, data_dir), attack_type, min_risk), "export")
    write_export_csv(rows, out_path or _new_store(spark, "export"))
    return rows


def entity_risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.entity_risk_heatmap(_cur(spark, data_dir))


ENTITY_RISK_HEATMAP_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT entity_id, substr("timestamp", 12, 2)::INTEGER AS hour_of_day, count(*)::BIGINT AS alerts,
       round(avg(coalesce(risk_score, 0)::DECIMAL(20,6)), 1)::DOUBLE AS avg_risk_score,
       count(*) FILTER (WHERE is_anomaly)::BIGINT AS flagged
FROM cur WHERE entity_id IS NOT NULL AND regexp_matches(substr("timestamp", 12, 2), '^[0-9]{{2}}$')
GROUP BY 1, 2
"""


_SEVERITY_SQL = """CASE WHEN coalesce(risk_score, 0) >= 80 THEN 'critical'
            WHEN coalesce(risk_score, 0) >= 60 THEN 'high'
            WHEN coalesce(risk_score, 0) >= 40 THEN 'medium' ELSE 'low' END"""

EXPORT_ALERTS_CSV_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL})
SELECT (row_number() OVER (ORDER BY coalesce(risk_score, 0) DESC, id) - 1)::BIGINT AS id,
       entity_id, entity_type, "timestamp", source_ip, geo_location, resource_accessed, auth_method,
       session_duration, risk_score, {_SEVERITY_SQL} AS severity, predicted_attack_type,
       coalesce(explanation.natural_language, '') AS explanation
FROM cur
"""

_HEAD_ID_SQL = f"(SELECT id FROM ({CURRENT_ALERTS_SQL}) ORDER BY coalesce(risk_score, 0) DESC, id LIMIT 1)"

ALERT_DETAIL_SQL = f"""
SELECT id, event_id, entity_id, entity_type, "timestamp", source_ip, risk_score, is_anomaly,
       predicted_attack_type, true_label, {_SEVERITY_SQL} AS severity
FROM ({CURRENT_ALERTS_SQL}) WHERE id = {_HEAD_ID_SQL}
"""

ALERT_EXPLANATION_SQL = f"""
SELECT id, entity_id, risk_score, predicted_attack_type, explanation.natural_language AS natural_language,
       coalesce(explanation.top_factors, []) AS top_factors
FROM ({CURRENT_ALERTS_SQL}) WHERE id = {_HEAD_ID_SQL}
"""

ENTITY_HISTORY_SQL = f"""
WITH cur AS ({CURRENT_ALERTS_SQL}),
e AS (SELECT entity_id FROM cur WHERE entity_id IS NOT NULL GROUP BY entity_id
      ORDER BY count(*) DESC, entity_id LIMIT 1),
h AS (SELECT * FROM cur WHERE entity_id = (SELECT entity_id FROM e)
      ORDER BY "timestamp" DESC NULLS LAST, id DESC LIMIT 100)
SELECT (row_number() OVER (ORDER BY "timestamp" ASC NULLS FIRST, id))::INTEGER AS position,
       id, event_id, "timestamp", risk_score, is_anomaly, predicted_attack_type
FROM h
"""


def _display_names_sql() -> str:
    from riskweave.functions.columns import DISPLAY_NAMES
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DISPLAY_NAMES.items())
    fallback = ("list_aggr(list_transform(string_split(lower(feature), '_'), "
                "lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ')")
    return f"""
SELECT feature, coalesce(CASE feature {cases} ELSE NULL END, {fallback}) AS display_name
FROM (SELECT DISTINCT unnest(list_transform(explanation.top_factors, lambda f: f.feature)) AS feature
      FROM alerts) WHERE feature IS NOT NULL
"""


DISPLAY_NAMES_SQL = _display_names_sql()

EVALUATION_REPORT_SQL = f"""
WITH m AS ({BINARY_METRICS_SQL}), a AS ({ROC_AUC_SQL}), p AS ({PR_AUC_SQL}), k AS ({PRECISION_AT_BUDGET_SQL})
SELECT 'accuracy' AS metric, accuracy AS value FROM m
UNION ALL SELECT 'precision', precision FROM m
UNION ALL SELECT 'recall', recall FROM m
UNION ALL SELECT 'f1', f1 FROM m
UNION ALL SELECT 'false_positive_rate', false_positive_rate FROM m
UNION ALL SELECT 'auc_roc', auc_roc FROM a
UNION ALL SELECT 'pr_auc', pr_auc FROM p
UNION ALL SELECT 'precision_at_top_1_percent', floor(coalesce((SELECT precision_at_k FROM k), 0) * 10000 + 0.5) / 10000
"""
