"""Analyst and evaluation jobs against their SQL statements, on the clean and the odd tables."""

import pytest

from riskweave.plans import analyst as P
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    ("kpi_summary", None),
    ("attack_distribution", ["attack_type"]),
    ("risk_timeline", None),
    ("alert_severity", ["event_id"]),
    ("filter_alerts", ["event_id"]),
    ("search_alerts", ["event_id"]),
    ("quick_search", None),
    ("alert_queue", None),
    ("refresh_entity_risk", ["entity_id"]),
    ("top_entities", None),
    ("load_alert_store", ["event_id"]),
    ("upsert_alerts", ["event_id"]),
    ("binary_confusion", None),
    ("binary_metrics", None),
    ("precision_at_budget", None),
    ("roc_curve", ["threshold"]),
    ("roc_auc", None),
    ("pr_curve", ["threshold"]),
    ("pr_auc", None),
    ("class_report", ["class"]),
    ("class_confusion", ["true_label", "predicted_label"]),
    ("entity_risk_heatmap", ["entity_id", "hour_of_day"]),
    ("export_alerts_csv", ["id"]),
    ("alert_detail", ["id"]),
    ("alert_explanation", ["id"]),
    ("entity_history", ["position"]),
    ("display_names", ["feature"]),
    ("evaluation_report", ["metric"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, folder, name, keys):
    d = sf_dir(folder)
    df = getattr(P, name)(spark, d)
    sql = getattr(P, name.upper() + "_SQL")
    assert_same(df, duck(d), sql, keys=keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_quantiles_within_one_percent_of_rank(spark, folder):
    import math
    d = sf_dir(folder)
    got = P.risk_quantiles_approx(spark, d).collect()
    con = duck(d)
    for r in got:
        vals = sorted(v for (v,) in con.execute(
            f"SELECT risk_score FROM ({P.CURRENT_ALERTS_SQL}) "
            f"WHERE risk_score IS NOT NULL AND entity_type = ?", [r["entity_type"]]).fetchall())
        n = len(vals)
        assert r["n"] == n
        target = math.ceil(r["p"] * n)
        lo = max(1, target - math.ceil(0.01 * n))
        hi = min(n, target + math.ceil(0.01 * n))
        assert vals[lo - 1] <= r["risk_at_p"] <= vals[hi - 1], (r, vals[lo - 1], vals[hi - 1])


@pytest.mark.parametrize("params,where", [
    ({"attack_type": "all", "entity_type": "", "max_risk": 30.0}, "coalesce(risk_score, 0) <= 30"),
    ({"attack_type": None, "entity_type": "user", "min_risk": 60.0},
     "entity_type = 'user' AND coalesce(risk_score, 0) >= 60"),
])
def test_filter_edges(spark, params, where):
    from riskweave.operators import analyst as A
    d = sf_dir("odd")
    df = A.filter_alerts(P._cur(spark, d), **params)
    sql = (f"SELECT event_id, id, entity_id, entity_type, predicted_attack_type, risk_score "
           f"FROM ({P.CURRENT_ALERTS_SQL}) WHERE {where}")
    assert_same(df, duck(d), sql, keys=["event_id"])


@pytest.mark.parametrize("q", ["  SVC_0000000 ", "_0000", "%", "SÉ", ""])
def test_search_edges(spark, q):
    from riskweave.operators import analyst as A
    d = sf_dir("odd")
    got = {r["event_id"] for r in A.search_alerts(P._cur(spark, d), q).collect()}
    t = q.strip().lower()
    rows = duck(d).execute(f"SELECT event_id, entity_id, source_ip, resource_accessed, geo_location "
                           f"FROM ({P.CURRENT_ALERTS_SQL})").fetchall()
    exp = {r[0] for r in rows if t == "" or any(v is not None and t in v.lower() for v in r[1:])}
    assert got == exp


def test_current_alerts_thin_copies_before_the_shuffle(spark):
    df = P.kpi_summary(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in P.alert_queue(spark, sf_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
