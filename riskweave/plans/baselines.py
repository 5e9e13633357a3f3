"""Jobs on what is usual for each entity of the access log; SQL states each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import baselines as B
from riskweave.plans.features import log_events
from riskweave.sources.tables import read_table


def population_fallback_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.fallback_baselines(log_events(spark, data_dir), read_table(spark, data_dir, "live_events"))


def privilege_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.privilege_footprint(log_events(spark, data_dir))


def entity_baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.baseline_drift(log_events(spark, data_dir))


_LOG = """SELECT DISTINCT ON (event_id) *, hour("timestamp") AS h FROM access_log
          WHERE entity_id IS NOT NULL AND "timestamp" IS NOT NULL"""

POPULATION_FALLBACK_BASELINES_SQL = f"""
WITH e AS ({_LOG}),
own AS (SELECT entity_id, count(*) AS n, coalesce(avg(session_duration), 0) AS a, coalesce(nullif(stddev_samp(session_duration), 0), 1) AS b,
               avg(h) AS c, coalesce(stddev_samp(h), 1) AS d FROM e GROUP BY 1),
everyone AS (SELECT coalesce(avg(session_duration), 0) AS a, coalesce(nullif(stddev_samp(session_duration), 0), 1) AS b,
                    avg(h) AS c, coalesce(stddev_samp(h), 1) AS d FROM e),
known AS (SELECT entity_id FROM e UNION SELECT entity_id FROM live_events WHERE entity_id IS NOT NULL)
SELECT entity_id, coalesce(n, 0)::BIGINT AS n_events, (coalesce(n, 0) < 20)::INTEGER AS is_cold_start,
       CASE WHEN coalesce(n, 0) < 20 THEN p.a ELSE own.a END AS avg_session_duration,
       CASE WHEN coalesce(n, 0) < 20 THEN p.b ELSE own.b END AS std_session_duration,
       CASE WHEN coalesce(n, 0) < 20 THEN p.c ELSE own.c END AS typical_hour_mean,
       CASE WHEN coalesce(n, 0) < 20 THEN p.d ELSE own.d END AS typical_hour_std
FROM known LEFT JOIN own USING (entity_id) CROSS JOIN everyone p
"""

PRIVILEGE_FOOTPRINT_SQL = f"""
WITH e AS ({_LOG}),
d AS (SELECT DISTINCT entity_id, "timestamp"::DATE AS day, resource_accessed AS r FROM e),
f AS (SELECT *, min(day) OVER (PARTITION BY entity_id, r) = day AS fresh FROM d),
n AS (SELECT *, count(*) OVER (PARTITION BY entity_id) AS n FROM e WHERE label = 'normal'),
u AS (SELECT entity_id, resource_accessed AS r FROM n GROUP BY 1, 2 HAVING 100 * count(*) >= 3 * any_value(n)),
k AS (SELECT entity_id, count(*) AS n_usual FROM u GROUP BY 1)
SELECT entity_id, day, count(*)::BIGINT AS resources, count(*) FILTER (WHERE fresh)::BIGINT AS new_resources,
       (sum(count(*) FILTER (WHERE fresh)) OVER (PARTITION BY entity_id ORDER BY day))::BIGINT AS total_resources,
       coalesce(count(u.r) / (count(*) + any_value(n_usual) - count(u.r)), 0)::DOUBLE AS resource_overlap_ratio
FROM f LEFT JOIN u USING (entity_id, r) LEFT JOIN k USING (entity_id) GROUP BY entity_id, day
"""


def _drift_sql() -> str:
    kinds = {"hour": ("h", "INTEGER"), "device": ("device_fingerprint", "VARCHAR"), "resource": ("resource_accessed", "VARCHAR")}
    tables, columns, joins = [], [], []
    for kind, (column, of) in kinds.items():
        tables.append(f"""{kind} AS (SELECT entity_id, list(v) FILTER (WHERE NOT late) AS a, list(v) FILTER (WHERE late) AS b FROM (
            SELECT entity_id, late, {column} AS v FROM s WHERE {column} IS NOT NULL GROUP BY 1, 2, 3
            HAVING 100 * count(*) >= 3 * any_value(size)) GROUP BY 1)""")
        a, b = f"coalesce({kind}.a, [])", f"coalesce({kind}.b, [])"
        columns.append(f"""list_sort(list_filter({b}, lambda x: NOT list_contains({a}, x)))::{of}[] AS new_{kind}s,
            list_sort(list_filter({a}, lambda x: NOT list_contains({b}, x)))::{of}[] AS dropped_{kind}s,
            len(list_intersect({a}, {b})) / nullif(len(list_distinct(list_concat({a}, {b}))), 0) AS {kind}_overlap""")
        joins.append(f"LEFT JOIN {kind} USING (entity_id)")
    return f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY "timestamp", event_id) AS k,
                  count(*) OVER (PARTITION BY entity_id) AS n FROM ({_LOG}) WHERE label = 'normal'),
s AS (SELECT *, k > n // 2 AS late, CASE WHEN k > n // 2 THEN n - n // 2 ELSE n // 2 END AS size FROM o WHERE n >= 2),
{", ".join(tables)}
SELECT entity_id, e.events, {", ".join(columns)}
FROM (SELECT entity_id, count(*)::BIGINT AS events FROM s GROUP BY 1) e {" ".join(joins)}
"""


ENTITY_BASELINE_DRIFT_SQL = _drift_sql()
