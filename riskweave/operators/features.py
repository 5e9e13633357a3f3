"""Per-event behaviour features of the access log (the 29 model inputs plus distance).

Every entity's events form a time series ordered by (timestamp, event_id).
One account can hold a large share of all rows, so the series is never handled as
one group, nor is a day of it:

* all trailing windows count whole seconds, so they run on a table with one row
  per (entity, second): counts, failures, new addresses and the last event. A day of
  an entity has at most 86,400 such rows, however many events there are;
* that table is cut into week chunks, each with a copy of the entity's last day in the
  previous chunk (the halo), so windows of up to a day are exact inside a chunk;
* running totals over the whole history (event position, distinct addresses) are
  a sum inside the chunk plus the chunk's offset, from a table with one row per
  (entity, chunk), which also has the last event before the chunk;
* event rows are only ordered inside their own second, and take the rest from the
  row of that second;
* first use of an address or device is an aggregate per (entity, value) whose
  result rows travel as markers to the second of that first event;
* whole-history statistics are sums over an entity's chunks. On request they hold as of
  each event instead: then they come from running sums, kept in the same way as the totals;
* repeated rows of an event meet in their second anyway and are dropped there, so a log
  with copies needs no pass of its own to become clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions import MODEL_FEATURES, command_stats, haversine_km

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS
# Trailing windows (seconds) of the rolling counts; all must fit in one chunk.
ROLLING_WINDOWS = {"login_burst_5min": 300, "login_count_1h": 3_600,
                   "login_count_6h": 21_600, "login_count_24h": 86_400}
FAILURE_WINDOW = 3_600
LONGEST_WINDOW = max(*ROLLING_WINDOWS.values(), FAILURE_WINDOW)
COLD_START_EVENTS = 20
MAX_VELOCITY_KMH = 30_000.0
GEO_SCALE_KM = 20_000.0

LOG_COLUMNS = ["event_id", "entity_id", "entity_type", "timestamp", "source_ip",
               "geo_location", "lat", "lon", "resource_accessed", "auth_method",
               "session_duration", "action_status", "command_sequence",
               "device_fingerprint", "label"]

# What the next event of an entity needs to know of the one before, in order of time.
LAST_EVENT = ["_us", "event_id", "lat", "lon", "device_fingerprint", "auth_method"]

# Sums from which the mean and spread of session lengths and hours follow at any time. They are
# whole numbers, so they don't depend on the order of adding.
MOMENTS = ["_sessions", "_session_sum", "_session_squares", "_hour_sum", "_hour_squares"]

FEATURE_COLUMNS = LOG_COLUMNS + [
    "hour_of_day", "day_of_week", "is_weekend", "is_off_hours", "time_since_last_login",
    "login_count_1h", "login_count_6h", "login_count_24h", "failed_auth_ratio_1h",
    "distance_km", "geo_velocity_kmh", "unique_ips_24h", "is_new_ip", "fingerprint_changed",
    "is_new_device", "auth_method_changed", "command_diversity", "num_commands",
    "session_duration_zscore", "total_historical_events", "is_cold_start", "entity_age_days",
    "avg_session_duration", "std_session_duration", "typical_hour_mean", "typical_hour_std",
    "hour_deviation", "login_burst_5min", "geo_anomaly_score",
]

# Model inputs that may be missing or non-finite before cleaning.
SANITIZED = ["session_duration", "time_since_last_login", "session_duration_zscore",
             "geo_velocity_kmh", "failed_auth_ratio_1h"]


# Model inputs that only ever grow. Past the end of a log they take values that no training row had.
GROWING = ["total_historical_events", "entity_age_days", "unique_ips_24h"]


def finite_or_zero(c: Column) -> Column:
    """Null, NaN and +/-infinity become 0."""
    d = c.cast("double")
    bad = d.isNull() | F.isnan(d) | (d == float("inf")) | (d == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def utc_hour(ts: Column) -> Column:
    """Hour of the day in UTC, whatever the session's time zone."""
    return F.pmod(floor_div(F.unix_micros(ts), 3_600_000_000), F.lit(24)).cast("int")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour_of_day 0-23, day_of_week Monday 0, weekend and off-hours flags, in UTC."""
    hour = utc_hour(ts)
    day = floor_div(F.unix_micros(ts), DAY_SECONDS * 1_000_000)
    dow = F.pmod(day + 3, F.lit(7))  # day 0 was a Thursday
    return {
        "hour_of_day": hour.cast("int"),
        "day_of_week": dow.cast("int"),
        "is_weekend": dow.isin(5, 6).cast("int"),
        "is_off_hours": ((hour < 6) | (hour > 22)).cast("int"),
    }


def with_time_keys(events: DataFrame, chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``_us`` (epoch micros), ``_sec`` (whole epoch seconds) and ``_chunk``."""
    us = F.unix_micros("timestamp")
    return (events.withColumn("_us", us)
            .withColumn("_sec", floor_div(F.col("_us"), 1_000_000))
            .withColumn("_chunk", floor_div(F.col("_sec"), chunk_seconds)))


def floor_div(c: Column, d: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


def first_use_markers(ev: DataFrame) -> DataFrame:
    """One marker row per entity's first event with each address and each device.

    Markers carry the first event's (entity_id, second, event_id) and a 1 in
    ``_mk_ip`` or ``_mk_dev``; they are partial aggregates, so only one row per
    (entity, value) moves.
    """
    def first(col, flag):
        f = (ev.groupBy("entity_id", col).agg(F.min(F.struct("_us", "event_id")).alias("_f"))
             .select("entity_id", F.col("_f._us").alias("_fu"), F.col("_f.event_id").alias("event_id")))
        return f.select("entity_id", floor_div(F.col("_fu"), 1_000_000).alias("_sec"), "event_id",
                        F.lit(1 if flag == "ip" else 0).alias("_mk_ip"),
                        F.lit(1 if flag == "dev" else 0).alias("_mk_dev"),
                        F.lit(0).alias("_real"))
    return first("source_ip", "ip").unionByName(first("device_fingerprint", "dev"))


def entity_statistics(events: DataFrame) -> DataFrame:
    """Whole-history statistics per entity, as partial aggregates merged after the shuffle."""
    hour = utc_hour(F.col("timestamp"))
    return events.groupBy("entity_id").agg(
        F.avg("session_duration").alias("_sess_avg"),
        F.stddev_samp("session_duration").alias("_sess_std"),
        F.avg(hour).alias("_hour_avg"),
        F.stddev_samp(hour).alias("_hour_std"),
        F.min("_us").alias("_first_us"),
    )


def with_moments(ev: DataFrame) -> DataFrame:
    """Each event's part in the sums of ``MOMENTS``."""
    length = F.coalesce(F.col("session_duration").cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    hour = F.pmod(floor_div(F.col("_us"), 3_600_000_000), F.lit(24))
    return ev.withColumns(dict(zip(MOMENTS, [
        F.col("session_duration").isNotNull().cast("long"), length, length * length, hour, hour * hour])))


def mean_and_deviation(n: Column, total: Column, squares: Column) -> tuple[Column, Column]:
    """Mean and sample deviation from a count and sums of whole numbers; null without enough values."""
    spread = (n * squares - total * total).cast("double") / (n * (n - 1)).cast("double")
    return (F.when(n > 0, total.cast("double") / n.cast("double")),
            F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)))))


def _with_halo(df: DataFrame, chunk_seconds: int) -> DataFrame:
    """Each row in its own chunk; rows that windows of the next chunk reach also come there, marked as context."""
    own = F.struct(F.col("_chunk").alias("_c"), F.lit(False).alias("_halo"))
    context = F.struct((F.col("_chunk") + 1).alias("_c"), F.lit(True).alias("_halo"))
    reached = F.pmod("_sec", F.lit(chunk_seconds)) >= chunk_seconds - LONGEST_WINDOW
    return (df.select("*", F.explode(F.when(reached, F.array(own, context)).otherwise(F.array(own))).alias("_h"))
            .drop("_chunk").withColumn("_chunk", F.col("_h._c"))
            .withColumn("_halo", F.col("_h._halo")).drop("_h"))


def _timeline(ev: DataFrame, markers: DataFrame, chunk_seconds: int, running: list[str], copies: bool) -> DataFrame:
    """One row per (entity, second) with what came before that second, and the entity's statistics.

    ``_in_<window>`` and ``_failed_in_window`` count the events inside the trailing windows,
    ``_n_before`` and ``_ips_before`` those since the entity's first event, and ``_prev`` is
    the last event before. The sums ``running`` (of ``MOMENTS``) are those before the second too.
    """
    new_ips = markers.filter(F.col("_mk_ip") == 1).select("entity_id", "_sec", "event_id", F.lit(1).alias("_ip"))
    counted = (ev.select("entity_id", "_sec", *LAST_EVENT, "_fail", "session_duration", F.lit(0).alias("_ip"))
               .unionByName(new_ips, allowMissingColumns=True))
    if copies:
        counted = counted.repartition("entity_id", "_sec").distinct()
    seconds = (with_moments(counted).groupBy("entity_id", "_sec")
               .agg(F.sum(1 - F.col("_ip")).alias("_n"), F.coalesce(F.sum("_fail"), F.lit(0)).alias("_fail"), F.sum("_ip").alias("_ip"),
                    F.max(F.when(F.col("_ip") == 0, F.struct(*LAST_EVENT))).alias("_last"), F.min("_us").alias("_first_us"),
                    *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in MOMENTS))
               .withColumn("_chunk", floor_div(F.col("_sec"), chunk_seconds)))

    part = ["entity_id", "_chunk"]
    by_second = Window.partitionBy(*part).orderBy("_sec")

    def up_to(col: Column, seconds_ago: int) -> Column:
        """Sum over the rows at least so many seconds earlier."""
        frame = by_second.rangeBetween(Window.unboundedPreceding, -seconds_ago)
        return F.coalesce(F.sum(col).over(frame), F.lit(0))

    own = (~F.col("_halo")).cast("int")
    # The last event before a chunk comes with the chunk's offsets, so context rows go without theirs.
    local = _with_halo(seconds.drop("_first_us"), chunk_seconds).withColumn("_last", F.when(~F.col("_halo"), F.col("_last"))).withColumns({
        "_own_n": up_to(own * F.col("_n"), 1),
        "_own_ips": up_to(own * F.col("_ip"), 1),
        "_near": F.lag("_last").over(by_second),
        "_failed_in_window": up_to(F.col("_fail"), 1) - up_to(F.col("_fail"), FAILURE_WINDOW + 1),
        **{"_in_" + name: up_to(F.col("_n"), 1) - up_to(F.col("_n"), w + 1)
           for name, w in ROLLING_WINDOWS.items()},
        **{"_own" + c: up_to(own * F.col(c), 1) for c in running},
    }).filter(~F.col("_halo"))

    by_chunk = Window.partitionBy("entity_id").orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n, sessions, lengths, squares, hours, hour_squares = (F.sum(c).over(whole) for c in ["_n", *MOMENTS])
    statistics = dict(zip(["_sess_avg", "_sess_std", "_hour_avg", "_hour_std"],
                          mean_and_deviation(sessions, lengths, squares) + mean_and_deviation(n, hours, hour_squares)))
    offsets = (seconds.groupBy(*part).agg(F.sum("_n").alias("_n"), F.sum("_ip").alias("_ip"), F.max("_last").alias("_last"),
                                          F.min("_first_us").alias("_first_us"), *(F.sum(c).alias(c) for c in MOMENTS))
               .select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset_n"),
                       F.coalesce(F.sum("_ip").over(before), F.lit(0)).alias("_offset_ips"),
                       F.lag("_last").over(by_chunk).alias("_far"), F.min("_first_us").over(whole).alias("_first_us"),
                       *(c.alias(name) for name, c in statistics.items()),
                       *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias("_offset" + c) for c in running)))
    return local.join(offsets, part).select(
        "entity_id", "_sec", "_failed_in_window", *["_in_" + name for name in ROLLING_WINDOWS],
        (F.col("_offset_n") + F.col("_own_n")).alias("_n_before"),
        (F.col("_offset_ips") + F.col("_own_ips")).alias("_ips_before"),
        F.coalesce("_near", "_far").alias("_prev"), "_first_us", *statistics,
        *((F.col("_offset" + c) + F.col("_own" + c)).alias("_before" + c) for c in running))


def build_features(events: DataFrame, chunk_seconds: int = WEEK_SECONDS, prior: DataFrame | None = None,
                   causal: bool = False, copies: bool = False) -> DataFrame:
    """The feature table: one row per event with the 15 log columns and 29 derived ones.

    ``events`` must hold only rows with an entity and a timestamp, and each event once (see
    ``sources.tables.usable_events``); with ``copies`` it may also hold exact copies of its rows,
    which count once. ``chunk_seconds`` must be at least the longest trailing window (one day).

    ``prior`` optionally holds the same entities' earlier events, each before
    the entity's first row in ``events``. The rows of ``events`` then get the
    features they have in the table of ``prior`` and ``events`` together, but
    only the last chunk of ``prior`` (and its last event) enters the windows:
    the rest contributes through per-entity aggregates (counts, first uses,
    statistics). This keeps incremental scoring proportional to the new rows.

    With ``causal``, an entity's usual session length and hour are those of its events up to
    and including each event, so later events change no earlier row. Neither it nor ``copies``
    can be combined with ``prior``.
    """
    if causal and prior is not None:
        raise ValueError("statistics as of each event need the whole history in events")
    if copies and prior is not None:
        raise ValueError("with earlier events, each event must come once")
    if chunk_seconds < LONGEST_WINDOW:
        raise ValueError("chunk_seconds must cover the longest trailing window")
    ev = with_time_keys(events.select(*LOG_COLUMNS), chunk_seconds).withColumn("_warm", F.lit(False))
    everything = ev
    older = None
    if prior is not None:
        pr = with_time_keys(prior.select(*LOG_COLUMNS), chunk_seconds)
        start = ev.groupBy("entity_id").agg(F.min("_us").alias("_start"))
        pr = pr.join(start, "entity_id")
        last = (pr.groupBy("entity_id").agg(F.max(F.struct("_us", "event_id")).alias("_m"))
                .select(F.col("_m.event_id").alias("event_id"), F.lit(True).alias("_is_last")))
        pr = pr.join(last, "event_id", "left")
        warm_cond = (F.col("_us") >= F.col("_start") - F.lit((LONGEST_WINDOW + 1) * 1_000_000)) | \
            F.col("_is_last").isNotNull()
        warm = pr.filter(warm_cond).select(*ev.columns[:-1]).withColumn("_warm", F.lit(True))
        older = pr.filter(~warm_cond).select(*ev.columns[:-1])
        everything = ev.unionByName(warm).unionByName(older.withColumn("_warm", F.lit(True)))
        ev = ev.unionByName(warm)

    sums = MOMENTS if causal else []
    if causal:
        ev = with_moments(ev)
    ev = ev.withColumn("_fail", F.coalesce((F.col("action_status") == "failure").cast("int"), F.lit(0)))
    # First use of an address or device: one marker row per (entity, value), sent to the
    # second of that first event, so the flag travels with the shuffle of the events.
    markers = first_use_markers(everything)
    if older is not None:
        in_window = markers.join(ev.select("event_id"), "event_id", "left_semi")
        older_markers = (markers.join(ev.select("event_id"), "event_id", "left_anti")
                  .join(ev.select("entity_id").distinct(), "entity_id", "left_semi"))
        markers = in_window
    second = ["entity_id", "_sec"]
    both = (ev.withColumn("_real", F.lit(1)).unionByName(markers, allowMissingColumns=True)
            .repartition(*second))
    per_event = Window.partitionBy(*second, "event_id").orderBy(F.col("_real").desc())
    rows_of_event = per_event.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = (both.withColumns({"is_new_ip": F.coalesce(F.max("_mk_ip").over(rows_of_event), F.lit(0)),
                                 "is_new_device": F.coalesce(F.max("_mk_dev").over(rows_of_event), F.lit(0)),
                                 **({"_copy": F.row_number().over(per_event)} if copies else {})})
               .filter((F.col("_real") == 1) & (F.col("_copy") == 1 if copies else F.lit(True)))
               .drop("_real", "_mk_ip", "_mk_dev", "_chunk", "_copy"))
    order = Window.partitionBy(*second).orderBy("_us", "event_id")
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = flagged.withColumns({
        "_prev_in_second": F.lag(F.struct(*LAST_EVENT)).over(order),
        "_rn": F.row_number().over(order),
        "_fails": F.sum("_fail").over(run),
        "_new_ips": F.sum("is_new_ip").over(run),
        **{c: F.sum(c).over(run) for c in sums},
    })

    timeline = _timeline(ev, markers, chunk_seconds, sums, copies)
    if older is not None:
        timeline = timeline.drop("_first_us", "_sess_avg", "_sess_std", "_hour_avg", "_hour_std").join(entity_statistics(everything), "entity_id")
        prior_counts = (older.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_n_older"))
                        .join(older_markers.filter(F.col("_mk_ip") == 1).groupBy("entity_id")
                              .agg(F.count(F.lit(1)).alias("_ips_older")), "entity_id", "full"))
        timeline = (timeline.join(prior_counts, "entity_id", "left")
                    .withColumn("_n_before", F.col("_n_before") + F.coalesce("_n_older", F.lit(0)))
                    .withColumn("_ips_before", F.col("_ips_before") + F.coalesce("_ips_older", F.lit(0)))
                    .drop("_n_older", "_ips_older"))

    feats = local.join(timeline, second).withColumn("_p", F.coalesce("_prev_in_second", "_prev"))
    return derive(feats, causal).filter(~F.col("_warm")).select(*FEATURE_COLUMNS)


def derive(feats: DataFrame, causal: bool = False) -> DataFrame:
    """Add the derived feature columns to events that know what came before them.

    ``feats`` holds the log columns, the event before (``_p``), the counts before the event's
    second and those inside it; with ``causal`` also the sums of ``MOMENTS``.
    """
    if causal:
        count, *session, hours, squares = (F.col(c) + F.col("_before" + c) for c in MOMENTS)
        usual_session = mean_and_deviation(count, *session)
        usual_hour = mean_and_deviation(F.col("_n_before") + F.col("_rn"), hours, squares)
        feats = feats.withColumns(dict(zip(["_sess_avg", "_sess_std", "_hour_avg", "_hour_std"], usual_session + usual_hour)))
    gap = F.coalesce((F.col("_us") - F.col("_p._us")) / F.lit(1e6), F.lit(0.0))
    dist = haversine_km(F.col("_p.lat"), F.col("_p.lon"), F.col("lat"), F.col("lon"))
    cal = calendar_columns(F.col("timestamp"))
    n_cmd, d_cmd = command_stats(F.col("command_sequence"))
    sess_avg = F.coalesce(F.col("_sess_avg"), F.lit(0.0))
    sess_std = F.when(F.col("_sess_std").isNull() | (F.col("_sess_std") == 0), F.lit(1.0)) \
        .otherwise(F.col("_sess_std"))
    hour_std = F.coalesce(F.col("_hour_std"), F.lit(1.0))
    total = (F.col("_n_before") + F.col("_rn")).cast("long")
    counts = {name: (F.col("_in_" + name) + F.col("_rn")).cast("long") for name in ROLLING_WINDOWS}
    fail_in_hour = F.col("_failed_in_window") + F.col("_fails")

    derived = {
        **cal,
        "time_since_last_login": gap,
        **counts,
        "failed_auth_ratio_1h": fail_in_hour / counts["login_count_1h"],
        "distance_km": dist,
        "geo_velocity_kmh": F.when(gap > 0, F.least(dist / (gap / F.lit(3600.0)),
                                                    F.lit(MAX_VELOCITY_KMH))).otherwise(0.0),
        "unique_ips_24h": (F.col("_ips_before") + F.col("_new_ips")).cast("long"),
        "fingerprint_changed": F.coalesce(
            F.col("device_fingerprint") != F.col("_p.device_fingerprint"), F.lit(True)).cast("int"),
        "auth_method_changed": F.coalesce(
            F.col("auth_method") != F.col("_p.auth_method"), F.lit(True)).cast("int"),
        "command_diversity": d_cmd,
        "num_commands": n_cmd,
        "session_duration_zscore": F.when(
            F.col("session_duration").isNull(), F.lit(0.0))
        .otherwise((F.col("session_duration") - sess_avg) / sess_std),
        "total_historical_events": total,
        "is_cold_start": (total < COLD_START_EVENTS).cast("int"),
        "entity_age_days": (F.col("_us") - F.col("_first_us")) / F.lit(86_400e6),
        "avg_session_duration": sess_avg,
        "std_session_duration": sess_std,
        "typical_hour_mean": F.col("_hour_avg"),
        "typical_hour_std": hour_std,
        "hour_deviation": F.abs(cal["hour_of_day"] - F.col("_hour_avg")),
        "geo_anomaly_score": F.least(dist, F.lit(GEO_SCALE_KM)) / F.lit(GEO_SCALE_KM),
    }
    out = feats.withColumns(derived)
    doubles = [c for c in derived if c not in cal and c not in counts
               and c not in ("unique_ips_24h", "fingerprint_changed", "auth_method_changed",
                             "command_diversity", "num_commands", "total_historical_events",
                             "is_cold_start")]
    return out.withColumns({c: finite_or_zero(F.col(c)) for c in doubles})


def model_vector(features: DataFrame) -> Column:
    """The 29 model inputs as an array of doubles, null as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MODEL_FEATURES])


def without_growing(features: DataFrame) -> DataFrame:
    """The feature table with 0 for the inputs that grow with time, for models that score later events.

    Otherwise trees learn when attacks fell in the log, not what they look like.
    """
    return features.withColumns({c: F.lit(0).cast(features.schema[c].dataType) for c in GROWING})


def model_matrix(features: DataFrame, *more: str) -> DataFrame:
    """event_id, entity_id, the 29-value input vector, the binary and multi-class targets, and ``more`` columns."""
    return features.select(
        "event_id", "entity_id", model_vector(features).alias("features"),
        (F.col("label") != F.lit("normal")).cast("int").alias("y_binary"),
        F.col("label").alias("y_multi"), *more)


def sanitize_features(features: DataFrame) -> DataFrame:
    """The five model inputs that can be missing, cleaned to finite numbers."""
    return features.select("event_id", "entity_id",
                           *[finite_or_zero(F.col(c)).alias(c) for c in SANITIZED])


def event_sequences(features: DataFrame, length: int = 10, chunk_events: int = 4_096) -> DataFrame:
    """Per event, its entity's last ``length`` input vectors (this one last), zero-padded in front."""
    rows = features.select("event_id", "entity_id", "total_historical_events", model_vector(features).alias("features"))
    return with_sequences(rows, length, chunk_events).select("event_id", "entity_id", "sequence")


def with_sequences(rows: DataFrame, length: int = 10, chunk_events: int = 4_096) -> DataFrame:
    """Add each event's ``sequence`` to rows that hold ``features`` and ``total_historical_events``.

    An entity's history is cut by event position (``total_historical_events``), so every chunk
    has at most ``chunk_events`` rows of its own, plus the ``length - 1`` before it as context.
    """
    keep = length - 1
    if chunk_events < keep:
        raise ValueError("a chunk must hold the events that a sequence looks back on")
    at = F.col("total_historical_events") - 1
    rows = rows.withColumns({"_at": at, "_chunk": floor_div(at, chunk_events)})
    carries = F.pmod("_at", F.lit(chunk_events)) >= chunk_events - keep
    own = F.array(F.col("_chunk"))
    both = rows.withColumn("_to", F.explode(
        F.when(carries, F.array(F.col("_chunk"), F.col("_chunk") + 1)).otherwise(own)))
    w = (Window.partitionBy("entity_id", "_to").orderBy("_at")
         .rowsBetween(-keep, Window.currentRow))
    seq = both.withColumn("_s", F.collect_list("features").over(w)).filter(F.col("_to") == F.col("_chunk"))
    pad = F.array_repeat(F.array_repeat(F.lit(0.0), len(MODEL_FEATURES)), F.lit(length) - F.size("_s"))
    return seq.withColumn("sequence", F.concat(pad, F.col("_s"))).drop("_s", "_at", "_chunk", "_to")
