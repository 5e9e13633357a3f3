"""Feature jobs over the access log of a data folder.

``build_feature_table`` is the full per-event table; the other jobs return the
columns of one feature family from the same builder (Catalyst drops what a job
does not select). ``FEATURES_SQL`` states the whole table in plain SQL with
whole-entity windows, the straightforward single-machine form the tests use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import features as FE
from riskweave.session import materialize
from riskweave.sources.tables import read_table, usable_events


def log_events(spark: SparkSession, data_dir: str, stored: bool = True) -> DataFrame:
    """Distinct access-log events with an entity and a time.

    With ``stored`` the clean log is written once (Parquet in the checkpoint
    folder) so the many branches of a job scan it instead of de-duplicating
    the raw log again each time.
    """
    ev = usable_events(read_table(spark, data_dir, "access_log"))
    return materialize(ev, "clean-log") if stored else ev


def feature_table(spark: SparkSession, data_dir: str, causal: bool = False) -> DataFrame:
    """Features of the log's events; copies are dropped on the way, without storing a clean log first."""
    log = read_table(spark, data_dir, "access_log").filter(F.col("entity_id").isNotNull() & F.col("timestamp").isNotNull())
    return FE.build_features(log, causal=causal, copies=True)


def build_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the feature table and store it as Parquet for the later stages; return what is stored."""
    if out_path is None:
        return materialize(feature_table(spark, data_dir), "features")
    feature_table(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _pick(spark, data_dir, *cols) -> DataFrame:
    return feature_table(spark, data_dir).select("event_id", "entity_id", *cols)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = log_events(spark, data_dir, stored=False)
    cal = FE.calendar_columns(F.col("timestamp"))
    return ev.select("event_id", "entity_id", *[c.alias(n) for n, c in cal.items()])


def command_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from riskweave.functions import command_stats as stats
    n, d = stats(F.col("command_sequence"))
    return log_events(spark, data_dir, stored=False).select("event_id", "entity_id", n.alias("num_commands"),
                                              d.alias("command_diversity"))


def event_gap(spark, data_dir):
    return _pick(spark, data_dir, "time_since_last_login")


def rolling_login_counts(spark, data_dir):
    return _pick(spark, data_dir, "login_count_1h", "login_count_6h", "login_count_24h")


def login_burst(spark, data_dir):
    return _pick(spark, data_dir, "login_burst_5min")


def rolling_failure_rate(spark, data_dir):
    return _pick(spark, data_dir, "failed_auth_ratio_1h")


def hop_distance(spark, data_dir):
    return _pick(spark, data_dir, "distance_km")


def geo_velocity(spark, data_dir):
    return _pick(spark, data_dir, "distance_km", "time_since_last_login", "geo_velocity_kmh")


def geo_anomaly_score(spark, data_dir):
    return _pick(spark, data_dir, "geo_anomaly_score")


def first_seen_flags(spark, data_dir):
    return _pick(spark, data_dir, "is_new_ip", "is_new_device")


def running_distinct_ips(spark, data_dir):
    return _pick(spark, data_dir, "unique_ips_24h")


def value_change_flags(spark, data_dir):
    return _pick(spark, data_dir, "fingerprint_changed", "auth_method_changed")


def session_stats(spark, data_dir):
    return _pick(spark, data_dir, "session_duration", "avg_session_duration",
                 "std_session_duration", "session_duration_zscore")


def typical_hour(spark, data_dir):
    return _pick(spark, data_dir, "hour_of_day", "typical_hour_mean", "typical_hour_std",
                 "hour_deviation")


def cold_start(spark, data_dir):
    return _pick(spark, data_dir, "total_historical_events", "is_cold_start")


def entity_age(spark, data_dir):
    return _pick(spark, data_dir, "entity_age_days")


def sanitize_features(spark, data_dir):
    return FE.sanitize_features(feature_table(spark, data_dir))


def model_matrix(spark, data_dir):
    return FE.model_matrix(feature_table(spark, data_dir))


def event_sequences(spark, data_dir):
    return FE.event_sequences(feature_table(spark, data_dir))


def failed_login_bursts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Entities with the most events combining a 5-minute burst >= 5 and hourly failures >= 0.8."""
    from riskweave.operators.patterns import failed_login_bursts as bursts
    return bursts(feature_table(spark, data_dir), k=k)


# Plain-SQL statement of the feature table over whole-entity windows.
FEATURES_SQL = """
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM access_log
    WHERE entity_id IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1),
b AS (
  SELECT *, epoch_us("timestamp") AS us, floor(epoch_us("timestamp") / 1000000)::BIGINT AS sec,
         CASE WHEN action_status = 'failure' THEN 1 ELSE 0 END AS fail,
         hour("timestamp") AS hr,
         CASE WHEN row_number() OVER (PARTITION BY entity_id, source_ip ORDER BY epoch_us("timestamp"), event_id) = 1
              THEN 1 ELSE 0 END AS is_new_ip,
         CASE WHEN row_number() OVER (PARTITION BY entity_id, device_fingerprint ORDER BY epoch_us("timestamp"), event_id) = 1
              THEN 1 ELSE 0 END AS is_new_device
  FROM ev),
w AS (
  SELECT *,
    lag(us) OVER o AS p_us, lag(lat) OVER o AS p_lat, lag(lon) OVER o AS p_lon,
    lag(device_fingerprint) OVER o AS p_fp, lag(auth_method) OVER o AS p_auth,
    lag(event_id) OVER o AS p_id,
    row_number() OVER o AS pos,
    sum(is_new_ip) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uniq_ips,
    count(*) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_all,
    sum(fail) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_fail,
    count(*) OVER (PARTITION BY entity_id ORDER BY sec RANGE BETWEEN UNBOUNDED PRECEDING AND 301 PRECEDING) AS old_300,
    count(*) OVER (PARTITION BY entity_id ORDER BY sec RANGE BETWEEN UNBOUNDED PRECEDING AND 3601 PRECEDING) AS old_3600,
    count(*) OVER (PARTITION BY entity_id ORDER BY sec RANGE BETWEEN UNBOUNDED PRECEDING AND 21601 PRECEDING) AS old_21600,
    count(*) OVER (PARTITION BY entity_id ORDER BY sec RANGE BETWEEN UNBOUNDED PRECEDING AND 86401 PRECEDING) AS old_86400,
    coalesce(sum(fail) OVER (PARTITION BY entity_id ORDER BY sec RANGE BETWEEN UNBOUNDED PRECEDING AND 3601 PRECEDING), 0) AS old_fail,
    avg(session_duration) OVER e AS s_avg, stddev_samp(session_duration) OVER e AS s_std,
    avg(hr) OVER e AS h_avg, stddev_samp(hr) OVER e AS h_std, min(us) OVER e AS first_us
  FROM b WINDOW o AS (PARTITION BY entity_id ORDER BY us, event_id), e AS (PARTITION BY entity_id)),
x AS (
  SELECT *,
    CASE WHEN p_id IS NULL THEN 0.0 ELSE (us - p_us) / 1e6 END AS gap,
    CASE WHEN p_lat IS NULL OR p_lon IS NULL OR lat IS NULL OR lon IS NULL THEN 0.0
         ELSE 2 * 6371 * asin(sqrt(least(
              pow(sin((radians(lat) - radians(p_lat)) / 2), 2)
              + cos(radians(p_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(p_lon)) / 2), 2), 1)))
    END AS dist,
    coalesce(s_avg, 0.0) AS sa,
    CASE WHEN s_std IS NULL OR s_std = 0 THEN 1.0 ELSE s_std END AS ss
  FROM w)
SELECT event_id, entity_id, entity_type, "timestamp", source_ip, geo_location, lat, lon,
  resource_accessed, auth_method, session_duration, action_status, command_sequence,
  device_fingerprint, label,
  hr::INTEGER AS hour_of_day, (isodow("timestamp") - 1)::INTEGER AS day_of_week,
  (CASE WHEN isodow("timestamp") IN (6, 7) THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
  (CASE WHEN hr < 6 OR hr > 22 THEN 1 ELSE 0 END)::INTEGER AS is_off_hours,
  gap AS time_since_last_login,
  (cum_all - old_3600)::BIGINT AS login_count_1h,
  (cum_all - old_21600)::BIGINT AS login_count_6h,
  (cum_all - old_86400)::BIGINT AS login_count_24h,
  (cum_fail - old_fail)::DOUBLE / (cum_all - old_3600) AS failed_auth_ratio_1h,
  dist AS distance_km,
  CASE WHEN gap > 0 THEN least(dist / (gap / 3600.0), 30000.0) ELSE 0.0 END AS geo_velocity_kmh,
  uniq_ips::BIGINT AS unique_ips_24h, is_new_ip::INTEGER AS is_new_ip,
  (CASE WHEN p_id IS NULL OR device_fingerprint IS NULL OR p_fp IS NULL OR device_fingerprint <> p_fp
        THEN 1 ELSE 0 END)::INTEGER AS fingerprint_changed,
  is_new_device::INTEGER AS is_new_device,
  (CASE WHEN p_id IS NULL OR auth_method IS NULL OR p_auth IS NULL OR auth_method <> p_auth
        THEN 1 ELSE 0 END)::INTEGER AS auth_method_changed,
  (CASE WHEN command_sequence IS NULL THEN 0 ELSE len(list_distinct(string_split(command_sequence, ','))) END)::INTEGER AS command_diversity,
  (CASE WHEN command_sequence IS NULL THEN 0 ELSE len(string_split(command_sequence, ',')) END)::INTEGER AS num_commands,
  CASE WHEN session_duration IS NULL THEN 0.0 ELSE (session_duration - sa) / ss END AS session_duration_zscore,
  pos::BIGINT AS total_historical_events,
  (CASE WHEN pos < 20 THEN 1 ELSE 0 END)::INTEGER AS is_cold_start,
  (us - first_us) / 86400e6 AS entity_age_days,
  sa AS avg_session_duration, ss AS std_session_duration,
  h_avg AS typical_hour_mean, coalesce(h_std, 1.0) AS typical_hour_std,
  abs(hr - h_avg) AS hour_deviation,
  (cum_all - old_300)::BIGINT AS login_burst_5min,
  least(dist, 20000.0) / 20000.0 AS geo_anomaly_score
FROM x
"""


def feature_sql(*cols: str) -> str:
    """SQL of selected feature columns (with event_id and entity_id)."""
    sel = ", ".join(["event_id", "entity_id", *cols])
    return f"SELECT {sel} FROM ({FEATURES_SQL})"
