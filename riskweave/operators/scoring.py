"""From model outputs to alerts: error normalisation, risk, attack type and alert records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions import round_half_up, timestamp_text
from riskweave.session import materialize

DETECTOR_WEIGHT = 0.6
ERROR_WEIGHT = 0.4
FLAG_ABOVE = 50.0


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """Linearly interpolated quantile at position p * (m - 1) of the sorted values.

    The two order statistics around the position are found exactly without a global sort.
    """
    vals = materialize(df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull()),
                       "quantile-input")
    m = vals.count()
    if m == 0:
        return None
    pos = p * (m - 1)
    lo = int(pos)
    ranks = [lo] + ([lo + 1] if lo + 1 < m and pos > lo else [])
    got = [kth_smallest(vals, r, m) for r in ranks]
    if len(got) == 1:
        return got[0]
    return got[0] + (pos - lo) * (got[1] - got[0])


def kth_smallest(vals: DataFrame, k: int, size: int):
    """The k-th smallest (0-based) of the ``size`` values in column ``x``.

    The values next to approximate percentiles around the rank are counted exactly. Either one
    of them is the value, or the search goes on between, below or above them. So ties end it at
    once, and each turn leaves out at least one value.
    """
    spread = 20.0 / 10_000
    while True:
        q = k / max(size - 1, 1)
        low, high = vals.agg(F.percentile_approx("x", [max(q - spread, 0.0), min(q + spread, 1.0)], 10_000)).first()[0]
        x = F.col("x")
        # Percentiles of large integers are rounded, so take the values that are there.
        a, b = vals.agg(F.coalesce(F.max(F.when(x <= low, x)), F.min(x)), F.coalesce(F.min(F.when(x >= high, x)), F.max(x))).first()
        under_a, to_a, under_b, to_b = vals.agg(*(F.count_if(c) for c in (x < a, x <= a, x < b, x <= b))).first()
        if under_a <= k < to_a:
            return a
        if under_b <= k < to_b:
            return b
        if k < under_a:
            vals, size = vals.filter(x < a), under_a
        elif k < under_b:
            vals, k, size = vals.filter((x > a) & (x < b)), k - to_a, under_b - to_a
        else:
            vals, k, size = vals.filter(x > b), k - to_b, size - to_b


def normalize_error(errors: DataFrame, fit_rows: str = "is_fit_row", p: float = 0.95):
    """(threshold, divisor) learned from the fit rows, and the rows with ``norm_error``.

    threshold is the interpolated p-quantile of the fit rows' errors; the divisor
    is max(largest error, 2 * threshold, 1e-9); norm_error = clip(err / divisor, 0, 1).
    """
    thr = exact_quantile(errors.filter(F.col(fit_rows)), "err", p)
    thr = 0.0 if thr is None else thr
    top = errors.agg(F.max("err")).first()[0]
    divisor = max(top if top is not None else 0.0, 2 * thr, 1e-9)
    out = errors.select("*", F.lit(thr).alias("threshold"),
                        F.least(F.greatest(F.col("err") / F.lit(divisor), F.lit(0.0)), F.lit(1.0))
                        .alias("norm_error"))
    return thr, divisor, out


def unrounded_risk(p_col, err_col=None):
    """Risk from 0 to 100: the attack probability, weighed with the normalised error where there is one."""
    raw = F.lit(100.0) * (F.lit(DETECTOR_WEIGHT) * p_col + F.lit(ERROR_WEIGHT) * err_col) \
        if err_col is not None else F.lit(100.0) * p_col
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))


def risk_columns(p_col, err_col=None):
    """(risk_score rounded half up to 1 dp, is_anomaly decided on the unrounded risk)."""
    raw = unrounded_risk(p_col, err_col)
    return round_half_up(raw, 1), raw > F.lit(FLAG_ABOVE)


def risk_score(scored: DataFrame, p: str = "p", err: str | None = "err") -> DataFrame:
    r, flag = risk_columns(F.col(p), F.col(err) if err else None)
    return scored.withColumn("risk_score", r).withColumn("is_anomaly", flag)


def classify_flagged(scored: DataFrame, type_col: str = "model_type",
                     confidence_col: str = "model_confidence") -> DataFrame:
    """Flagged rows keep the model's type and confidence map; others get 'normal' and {}."""
    empty = F.create_map().cast("map<string,double>")
    flagged = F.col("is_anomaly") == F.lit(True)
    return (scored.withColumn("predicted_attack_type",
                              F.when(flagged, F.col(type_col)).otherwise(F.lit("normal")))
            .withColumn("attack_confidence",
                        F.when(flagged, F.col(confidence_col)).otherwise(empty)))


ALERT_FIELDS = ["id", "event_id", "entity_id", "entity_type", "timestamp", "source_ip",
                "geo_location", "resource_accessed", "auth_method", "session_duration",
                "action_status", "command_sequence", "device_fingerprint", "risk_score",
                "is_anomaly", "predicted_attack_type", "attack_confidence", "explanation",
                "true_label"]


def build_alerts(scored: DataFrame, id_col: str = "event_id") -> DataFrame:
    """One nested alert record per scored event; id is the event key, time becomes text."""
    return scored.select(
        F.col(id_col).alias("id"), "event_id", "entity_id", "entity_type",
        timestamp_text(F.col("timestamp")).alias("timestamp"), "source_ip", "geo_location",
        "resource_accessed", "auth_method", F.col("session_duration").cast("double"),
        "action_status", "command_sequence", "device_fingerprint", "risk_score", "is_anomaly",
        "predicted_attack_type", "attack_confidence", "explanation",
        F.col("label").alias("true_label"))
