"""Scalar Column expressions: rounding, ratios, distances, calendar, bands and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 model inputs, in the order the detector and every explanation use.
MODEL_FEATURES = [
    "session_duration", "hour_of_day", "day_of_week", "is_weekend", "is_off_hours",
    "time_since_last_login", "login_count_1h", "login_count_6h", "login_count_24h",
    "failed_auth_ratio_1h", "geo_velocity_kmh", "unique_ips_24h", "is_new_ip",
    "fingerprint_changed", "is_new_device", "auth_method_changed", "command_diversity",
    "num_commands", "session_duration_zscore", "total_historical_events", "is_cold_start",
    "entity_age_days", "avg_session_duration", "std_session_duration", "typical_hour_mean",
    "typical_hour_std", "hour_deviation", "login_burst_5min", "geo_anomaly_score",
]

# Readable names of model features shown to analysts (feature -> label).
DISPLAY_NAMES = {
    "geo_velocity_kmh": "Geo-Velocity (km/h)",
    "distance_km": "Distance from Last Login",
    "time_since_last_login": "Time Since Last Login",
    "login_count_1h": "Logins in Last Hour",
    "login_count_6h": "Logins in Last 6 Hours",
    "login_count_24h": "Logins in Last 24 Hours",
    "failed_auth_ratio_1h": "Failed Auth Ratio (1h)",
    "is_off_hours": "Off-Hours Access",
    "is_weekend": "Weekend Access",
    "hour_of_day": "Hour of Day",
    "session_duration_zscore": "Session Duration Anomaly",
    "fingerprint_changed": "Device Fingerprint Changed",
    "is_new_device": "New Device Detected",
    "is_new_ip": "New IP Address",
    "unique_ips_24h": "Unique IPs (24h)",
    "command_diversity": "Command Diversity",
    "is_cold_start": "New Entity (Cold Start)",
    "login_burst_5min": "Login Burst (5min)",
    "auth_method_changed": "Auth Method Changed",
    "hour_deviation": "Hour Deviation from Norm",
    "geo_anomaly_score": "Geo-Location Anomaly",
    "total_historical_events": "Total Historical Events",
    "entity_age_days": "Entity Age (Days)",
}

EARTH_RADIUS_KM = 6371.0

DAY_MICROS = 86_400_000_000


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half up (towards +inf on a half) on doubles: floor(x * 10^d + 0.5) / 10^d."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.floor(c.cast("double") * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; 0 when any coordinate is null.

    The inner term is capped at 1 before the arcsine, and the null test comes
    first because ``least`` ignores nulls.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(any_null, F.lit(0.0)).otherwise(dist)


def command_stats(seq: Column) -> tuple[Column, Column]:
    """(number of tokens, number of distinct tokens) of a comma-joined command list.

    Split on every comma with no trimming; empty tokens count; null gives 0, 0.
    """
    parts = F.split(seq, ",", -1)
    n = F.coalesce(F.size(parts), F.lit(0))
    d = F.coalesce(F.size(F.array_distinct(parts)), F.lit(0))
    n = F.when(seq.isNull(), F.lit(0)).otherwise(n).cast("int")
    d = F.when(seq.isNull(), F.lit(0)).otherwise(d).cast("int")
    return n, d


def severity(risk: Column) -> Column:
    """Analyst severity band of a 0-100 risk (null as 0): >=80, >=60, >=40, else low."""
    r = F.coalesce(risk, F.lit(0.0))
    return (F.when(r >= 80, "critical").when(r >= 60, "high")
            .when(r >= 40, "medium").otherwise("low"))


def entity_status(avg_risk: Column) -> Column:
    """Entity status from a rounded mean risk: > 60 critical, > 30 warning, else normal."""
    return (F.when(avg_risk > 60, "critical").when(avg_risk > 30, "warning")
            .otherwise("normal"))


def display_name(feature: Column) -> Column:
    """Readable name of a feature: the fixed table, else words split on '_' and capitalised."""
    pairs = []
    for k, v in DISPLAY_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    table = F.create_map(*pairs)
    fallback = F.initcap(F.lower(F.regexp_replace(feature, "_", " ")))
    return F.coalesce(F.try_element_at(table, feature), fallback)


def parse_timestamp_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with an optional 1-6 digit fraction as a UTC time; else null."""
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X"))


def utc_date(ts: Column) -> Column:
    """The day in UTC, whatever the session's time zone."""
    us = F.unix_micros(ts)
    days = (us - F.pmod(us, F.lit(DAY_MICROS))) / DAY_MICROS
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def timestamp_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, plus '.ffffff' when the microseconds are not zero."""
    of_day = F.floor(F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS)) / 1_000_000)
    hour, minute = F.floor(of_day / 3_600), F.floor(of_day / 60) % 60
    clock = [F.lpad(part.cast("string"), 2, "0") for part in (hour, minute, of_day % 60)]
    base = F.concat_ws(" ", utc_date(ts).cast("string"), F.concat_ws(":", *clock))
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.lpad(micros.cast("string"), 6, "0")
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        micros == 0, base).otherwise(F.concat(base, F.lit("."), frac))
