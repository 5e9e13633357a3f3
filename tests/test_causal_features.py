"""Features that hold as of each event: later events change nothing, and statistics match a plain count."""

import math
import statistics

from pyspark.sql import functions as F

from riskweave.operators import features as FE
from riskweave.plans.features import log_events
from tests.conftest import sf_dir

STATISTICS = ["avg_session_duration", "std_session_duration", "typical_hour_mean", "typical_hour_std"]


def test_later_events_change_no_earlier_feature(spark):
    log = log_events(spark, sf_dir("odd"))
    cut = F.lit("2026-06-15 12:00:00+00").cast("timestamp")
    whole = FE.build_features(log, causal=True).where(F.col("timestamp") < cut)
    early = FE.build_features(log.where(F.col("timestamp") < cut), causal=True)
    assert early.count() > 1000
    assert whole.exceptAll(early).count() == early.exceptAll(whole).count() == 0


def test_statistics_match_a_plain_count(spark):
    rows = FE.build_features(log_events(spark, sf_dir("odd")), causal=True).select(
        "entity_id", F.unix_micros("timestamp").alias("us"), "event_id", "session_duration", "hour_of_day", *STATISTICS)
    last = FE.build_features(log_events(spark, sf_dir("odd"))).select("event_id", *STATISTICS).collect()
    last = {r.event_id: r for r in last}
    by_entity = {}
    for r in rows.collect():
        by_entity.setdefault(r.entity_id, []).append(r)
    for events in by_entity.values():
        events.sort(key=lambda r: (r.us, r.event_id))
        for i in sorted({0, 1, len(events) // 2, len(events) - 1} & set(range(len(events)))):
            seen = events[:i + 1]
            lengths = [r.session_duration for r in seen if r.session_duration is not None]
            hours = [r.hour_of_day for r in seen]
            expected = [statistics.fmean(lengths) if lengths else 0.0,
                        (statistics.stdev(lengths) if len(lengths) > 1 else 0) or 1.0,
                        statistics.fmean(hours), statistics.stdev(hours) if len(hours) > 1 else 1.0]
            assert all(math.isclose(getattr(events[i], c), e, rel_tol=1e-9, abs_tol=1e-9) for c, e in zip(STATISTICS, expected))
        # An entity's last event has seen everything.
        assert all(math.isclose(getattr(events[-1], c), last[events[-1].event_id][c], rel_tol=1e-9, abs_tol=1e-6) for c in STATISTICS)
