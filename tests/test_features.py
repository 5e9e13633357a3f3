"""Feature table against its SQL statement, plus hand-made edge cases."""

import datetime as dt
import re

import pytest

from riskweave.operators import features as FE
from riskweave.plans import features as P
from riskweave.sources.schemas import ACCESS_LOG
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_table_matches_sql(spark, folder):
    d = sf_dir(folder)
    assert_same(P.build_feature_table(spark, d), duck(d), P.FEATURES_SQL, keys=["event_id"], tol=1e-6)


@pytest.mark.parametrize("chunk", [86_400, 3 * 86_400])
def test_chunk_size_does_not_change_results(spark, chunk):
    d = sf_dir("odd")
    ev = P.log_events(spark, d)
    a = FE.build_features(ev, chunk_seconds=chunk)
    assert_same(a, duck(d), P.FEATURES_SQL, keys=["event_id"], tol=1e-6)


def _ts(day, h, m, s, us=0):
    return dt.datetime(2024, 1, day, h, m, s, us, tzinfo=dt.timezone.utc)


def _hand_made(spark):
    # Made-up events for the window edge cases: ties, inclusive edges, nulls, one-row entity.
    rows = [
        (1, "A", _ts(5, 22, 0, 0), "ip1", 38.72, -9.14, 100, "success", "f1", "password"),
        (2, "A", _ts(5, 22, 5, 0), "ip1", 38.72, -9.14, 100, "failure", "f1", "password"),
        (3, "A", _ts(5, 22, 5, 0), "ip2", 34.69, 135.5, 400, "failure", "f2", "token"),
        (4, "A", _ts(5, 23, 0, 0, 900000), "ip1", 38.72, -9.14, 200, "success", "f1", "token"),
        (5, "A", _ts(6, 6, 0, 0), "ip3", None, None, 200, "success", "f1", "token"),
        (6, "B", _ts(7, 5, 59, 59), "ip1", 38.72, -9.14, 50, "failure", "f1", "token"),
    ]
    full = [(i, e, "user", t, ip, "c", la, lo, "res_1", au, du, st, "read", fp, "normal", t)
            for (i, e, t, ip, la, lo, du, st, fp, au) in rows]
    return spark.createDataFrame(full, ACCESS_LOG)


def test_hand_made_windows(spark):
    f = {r["event_id"]: r for r in FE.build_features(_hand_made(spark)).collect()}
    counts = {i: (f[i]["login_burst_5min"], f[i]["login_count_1h"], f[i]["login_count_6h"],
                  f[i]["login_count_24h"]) for i in f}
    assert counts == {1: (1, 1, 1, 1), 2: (2, 2, 2, 2), 3: (3, 3, 3, 3), 4: (1, 4, 4, 4),
                      5: (1, 1, 1, 5), 6: (1, 1, 1, 1)}
    assert f[2]["time_since_last_login"] == 300 and f[3]["time_since_last_login"] == 0
    assert abs(f[4]["time_since_last_login"] - 3300.9) < 1e-9
    assert abs(f[3]["failed_auth_ratio_1h"] - 2 / 3) < 1e-9
    assert abs(f[3]["distance_km"] - 11077.7) < 0.1 and f[3]["geo_velocity_kmh"] == 0
    assert abs(f[4]["geo_velocity_kmh"] - 12081.4) < 0.1
    assert f[5]["distance_km"] == 0
    assert (f[1]["is_new_ip"], f[1]["is_new_device"], f[1]["auth_method_changed"]) == (1, 1, 1)
    assert (f[5]["is_new_ip"], f[5]["is_new_device"], f[5]["auth_method_changed"]) == (1, 0, 0)
    assert abs(f[1]["session_duration_zscore"] + 0.8165) < 1e-4
    assert f[6]["std_session_duration"] == 1.0 and f[6]["typical_hour_std"] == 1.0
    assert f[5]["unique_ips_24h"] == 3 and f[5]["total_historical_events"] == 5


@pytest.mark.parametrize("chunk_events", [9, 4_096])
def test_sequences_hold_the_last_ten_vectors(spark, chunk_events):
    feats = FE.build_features(P.log_events(spark, sf_dir("odd"))).cache()
    vectors = {}
    rows = feats.select("entity_id", "timestamp", "event_id", FE.model_vector(feats).alias("v")).collect()
    expected = {}
    for r in sorted(rows, key=lambda r: (r.entity_id, r.timestamp, r.event_id)):
        past = vectors.setdefault(r.entity_id, [])
        past.append(r.v)
        expected[r.event_id] = [[0.0] * len(r.v)] * (10 - len(past)) + past[-10:]
    got = {r.event_id: r.sequence for r in FE.event_sequences(feats, chunk_events=chunk_events).collect()}
    assert got == expected


@pytest.mark.parametrize("cut", ["2026-06-10 00:00:00", "2026-06-29 12:30:00"])
def test_prior_rows_give_same_features(spark, cut):
    from pyspark.sql import functions as F
    ev = P.log_events(spark, sf_dir("odd"))
    later = ev.filter(F.col("timestamp") >= F.lit(cut).cast("timestamp"))
    earlier = ev.filter(F.col("timestamp") < F.lit(cut).cast("timestamp"))
    inc = FE.build_features(later, prior=earlier)
    full = FE.build_features(ev).join(later.select("event_id"), "event_id", "left_semi")
    cols = FE.FEATURE_COLUMNS
    a = {r["event_id"]: r for r in inc.select(*cols).collect()}
    b = {r["event_id"]: r for r in full.select(*cols).collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for k in a:
        for c in cols:
            x, y = a[k][c], b[k][c]
            if isinstance(x, float):
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y)), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)


def test_plan_orders_events_inside_a_second_only(spark):
    df = P.feature_table(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    # Event rows carry the command list; rows per second and per chunk don't.
    on_events = [line for line in windows if "is_new_ip" in line or "_rn" in line]
    assert on_events and all(re.search(r"\[entity_id#\d+, _sec#\d+L?(, event_id#\d+L?)?\]", line) for line in on_events)
    assert not any(k in plan for k in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))


def test_features_do_not_depend_on_the_session_zone(spark):
    rows = _hand_made(spark)
    cols = ["event_id", "hour_of_day", "day_of_week", "is_weekend", "is_off_hours", "typical_hour_mean", "hour_deviation"]
    utc = sorted(map(tuple, FE.build_features(rows).select(*cols).collect()))
    assert utc[0][1:5] == (22, 4, 0, 0)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, FE.build_features(rows).select(*cols).collect())) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_copies_of_events_count_once(spark):
    rows = _hand_made(spark)
    once = sorted(map(tuple, FE.build_features(rows).collect()))
    assert sorted(map(tuple, FE.build_features(rows.union(rows).union(rows.limit(2)), copies=True).collect())) == once
