"""Triage and baseline jobs against their SQL statements."""

import random

import pytest
from pyspark.sql import functions as F

from riskweave.operators.campaigns import alert_campaigns


def test_campaigns_are_what_close_alerts_of_one_address_or_entity_connect(spark):
    """Against linking every pair of alerts, over alerts made up for the test."""
    rng = random.Random(4)
    rows = [(i, rng.choice([None, *"abcdefgh"]), rng.choice("123456789"), rng.randrange(200_000), rng.choice([None, 10.0, 90.5]), rng.random() < 0.9)
            for i in range(300)]
    frame = spark.createDataFrame(rows, "event_id long, entity_id string, source_ip string, at long, risk_score double, is_anomaly boolean")
    got = alert_campaigns(frame.select("*", F.date_format(F.timestamp_seconds("at"), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
                                       F.lit("insider_drift").alias("predicted_attack_type")))
    flagged = [r for r in rows if r[5]]
    label = {r[0]: r[0] for r in flagged}
    changed = True
    while changed:
        changed = False
        for a in flagged:
            for b in flagged:
                if abs(a[3] - b[3]) <= 3600 and (a[2] == b[2] or (a[1] and a[1] == b[1])) and label[a[0]] < label[b[0]]:
                    label[b[0]], changed = label[a[0]], True
    members = {}
    for r in flagged:
        members.setdefault(label[r[0]], []).append(r)
    expected = {k: (len(m), len({r[1] for r in m} - {None}), len({r[2] for r in m}), max(r[4] or 0.0 for r in m), max(r[3] for r in m))
                for k, m in members.items()}
    assert {r.campaign_id: (r.alerts, r.entities, r.source_ips, r.max_risk, int(r.ended_at.timestamp())) for r in got.collect()} == expected
    assert 1 < len(expected) < len(flagged)
