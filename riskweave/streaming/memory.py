"""What a stream remembers of every entity, so that new events get their features without the history.

The memory of an entity is its timeline: one row per second with what happened in it, cut back to
the last days, with everything older added up in one row. First uses of addresses and devices are
kept as hashes beside it. It starts from the access log and stands in Spark's state store, in one
value per entity, as each call to the store costs far more than the few kilobytes it moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from riskweave.operators import features as FE
from riskweave.sources.schemas import ACCESS_LOG

#: Seconds of its timeline that an entity keeps: the longest window, and two days for late events.
KEPT_SECONDS = 3 * FE.DAY_SECONDS
#: An entity without events for so long is forgotten.
FORGET_MS = 90 * FE.DAY_SECONDS * 1000
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fields(types: dict[str, str]) -> StructType:
    out = StructType()
    for name, kind in types.items():
        out.add(name, kind)
    return out


SUMS = ["_n", "_fail", "_ip", *FE.MOMENTS]
LAST = {"_us": "long", "event_id": "long", "lat": "double", "lon": "double", "device_fingerprint": "string", "auth_method": "string"}
TIMELINE = _fields({"_sec": "long"} | dict.fromkeys(SUMS, "long") | {f"last_{c}": t for c, t in LAST.items()})
STARTED = StructType([*TIMELINE.fields]).add("first_us", "long").add("used", "long").add("is_use", "boolean")
STORED = StructType([StructField(f.name, ArrayType(f.dataType)) for f in TIMELINE.fields]) \
    .add("used", ArrayType(LongType())).add("used_us", ArrayType(LongType())).add("first_us", "long")
USES = {"source_ip": "is_new_ip", "device_fingerprint": "is_new_device"}

#: Events as ``features.derive`` takes them. The counts before an event's second include all others.
KNOWN = StructType([ACCESS_LOG[c] for c in FE.LOG_COLUMNS] + TIMELINE.fields[-len(LAST):] + _fields(
    {"_us": "long", "_first_us": "long", "_warm": "boolean"} | dict.fromkeys([
        *USES.values(), "_rn", "_fails", "_new_ips", "_n_before", "_ips_before", "_failed_in_window",
        *(f"_in_{name}" for name in FE.ROLLING_WINDOWS), *FE.MOMENTS, *(f"_before{c}" for c in FE.MOMENTS)], "long")).fields)


ARRIVING = [*FE.LOG_COLUMNS, "_us", "_sec", "_fail", *FE.MOMENTS, *(f"used_{c}" for c in USES)]


def use(column: str) -> Column:
    return F.xxhash64(F.lit(column), column)


def memories(log: DataFrame) -> DataFrame:
    """The memory of every entity of the log, as rows of ``STARTED`` with its id.

    ``log`` holds each event once, with an entity and a time.
    """
    ev = FE.with_moments(FE.with_time_keys(log.select(*FE.LOG_COLUMNS))).withColumn(
        "_fail", F.coalesce((F.col("action_status") == "failure").cast("int"), F.lit(0)))
    recent = F.col("_sec") > F.lit((ev.agg(F.max("_sec")).first()[0] or 0) - KEPT_SECONDS)
    uses = ev.select("entity_id", "_us", F.explode(F.array(*(F.struct(F.lit(c).alias("column"), use(c).alias("used")) for c in USES))).alias("u")) \
        .groupBy("entity_id", "u").agg(F.min("_us").alias("first_us")).select("entity_id", "u.*", "first_us")
    new_ips = uses.where("column = 'source_ip'").select(
        "entity_id", FE.floor_div(F.col("first_us"), 1_000_000).alias("_sec"), F.lit(1).alias("_ip"))
    happened = ev.select("*", F.lit(1).alias("_n"), F.struct(*LAST).alias("_last")).unionByName(new_ips, allowMissingColumns=True)
    seconds = happened.groupBy("entity_id", F.when(recent, F.col("_sec")).alias("_at")).agg(
        F.max("_sec").alias("_sec"), *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in SUMS),
        F.max("_last").alias("_last"), F.min("_us").alias("first_us"))
    timeline = seconds.select("entity_id", "_sec", *SUMS, *(F.col(f"_last.{c}").alias(f"last_{c}") for c in LAST), "first_us")
    both = timeline.withColumn("is_use", F.lit(False)).unionByName(
        uses.select("entity_id", "used", "first_us", F.lit(True).alias("is_use")), allowMissingColumns=True)
    # Without nulls, pandas keeps whole numbers whole.
    return both.fillna(0, [f.name for f in STARTED if f.dataType == LongType()]).select("entity_id", *STARTED.names)


def folded(timeline: pd.DataFrame) -> pd.DataFrame:
    """One row per second in order of time, with all that is too old to be kept in the first one."""
    old = timeline["_sec"] <= timeline["_sec"].max() - KEPT_SECONDS
    at = timeline["_sec"].where(~old, -1)
    ordered = timeline.sort_values(["last__us", "last_event_id"], kind="stable")
    last = ordered.groupby(at, sort=True).tail(1).set_index(at[ordered.groupby(at).tail(1).index]).sort_index()
    last[SUMS] = timeline.groupby(at, sort=True)[SUMS].sum()
    return last.reset_index(drop=True)


def recall(timeline: pd.DataFrame, events: pd.DataFrame) -> pd.DataFrame:
    """``events`` (of one entity, in order of time) with what happened before each of them.

    Events of the timeline count as earlier than new ones of the same second.
    """
    then, now = timeline["_sec"].to_numpy(), events["_sec"].to_numpy()
    before = {c: np.concatenate([[0], timeline[c].cumsum()]) for c in SUMS}
    so_far = {c: np.concatenate([[0], events[c].cumsum()]) for c in SUMS}
    up_to, index = np.searchsorted(then, now, "right"), np.arange(1, len(events) + 1)

    def total(column: str, seconds: int | None = None) -> np.ndarray:
        out = before[column][up_to] + so_far[column][index]
        if seconds is None:
            return out
        return out - before[column][np.searchsorted(then, now - seconds)] - so_far[column][np.searchsorted(now, now - seconds)]

    out = events.assign(
        _n_before=total("_n"), _ips_before=total("_ip"), _failed_in_window=total("_fail", FE.FAILURE_WINDOW),
        _rn=0, _fails=0, _new_ips=0, _warm=False,
        **{f"_in_{name}": total("_n", seconds) for name, seconds in FE.ROLLING_WINDOWS.items()},
        **{f"_before{c}": total(c) for c in FE.MOMENTS}, **{c: 0 for c in FE.MOMENTS})
    # The event before is the last one of the timeline or of the new events, whichever is later.
    own = events[[f"last_{c}" for c in LAST]].shift(1)
    at = up_to - 1
    at -= (at >= 0) & (timeline["last__us"].to_numpy()[at] > events["_us"].to_numpy()) if len(timeline) else 0
    known = timeline[own.columns].reindex(at).set_index(own.index)
    later = own["last__us"].notna() & ~(known["last__us"] > own["last__us"])
    out[own.columns] = own.where(later, known)
    return out


class Memory:
    """One entity's timeline, first uses and first event, as the state store holds them."""

    def __init__(self, stored: tuple | None):
        columns = stored[:len(TIMELINE)] if stored else [[] for _ in TIMELINE.fields]
        dtypes = {"long": "int64", "double": "float64"}
        self.timeline = pd.DataFrame({f.name: pd.Series(values, dtype=dtypes.get(f.dataType.typeName(), "object"))
                                      for f, values in zip(TIMELINE.fields, columns)})
        self.uses = dict(zip(*stored[len(TIMELINE):-1])) if stored else {}
        self.first_us = stored[-1] if stored else None

    def add(self, seconds: pd.DataFrame, first_us: int) -> None:
        self.timeline = folded(pd.concat([self.timeline, seconds], ignore_index=True) if len(self.timeline) else seconds)
        self.first_us = int(first_us if self.first_us is None else min(first_us, self.first_us))

    def stored(self) -> tuple:
        columns = [self.timeline[c].astype(object).where(self.timeline[c].notna(), None).tolist() for c in TIMELINE.names]
        return *columns, list(self.uses), list(self.uses.values()), self.first_us

    def mark_first_uses(self, events: pd.DataFrame) -> None:
        """Flag the first use of each address and device; an earlier use than was known takes its place."""
        for column, flag in USES.items():
            events[flag] = 0
            first = events[~events[f"used_{column}"].duplicated()]
            for at, value, us in zip(first.index, first[f"used_{column}"].tolist(), first["_us"].tolist()):
                known = self.uses.get(value)
                if known is None or us < known:
                    events.loc[at, flag] = 1
                    self.uses[value] = us
                    if known is not None and column == "source_ip":
                        place = max(self.timeline["_sec"].searchsorted(known // 1_000_000, "right") - 1, 0)
                        self.timeline.loc[place, "_ip"] -= 1
        events["_ip"] = events["is_new_ip"]


class EntityMemory(StatefulProcessor):
    """Gives each new event of an entity what ``features.derive`` needs, and remembers it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("memory", STORED, FORGET_MS)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        memory = Memory(self.state.get())
        is_use = initialState["is_use"].astype(bool)
        memory.uses.update(initialState.loc[is_use, ["used", "first_us"]].itertuples(index=False, name=None))
        seconds = initialState[~is_use]
        if len(seconds):
            memory.add(seconds[TIMELINE.names], seconds["first_us"].min())
        self.state.update(memory.stored())

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Spark renames columns that begin with an underscore in some batches, so name them again.
        events = pd.concat([part.set_axis(ARRIVING, axis=1) for part in rows], ignore_index=True)
        events = events.sort_values(["_us", "event_id"], ignore_index=True)
        memory = Memory(self.state.get())
        memory.mark_first_uses(events)
        events = events.assign(_n=1, **{f"last_{c}": events[c] for c in LAST})
        known = recall(memory.timeline, events)
        memory.add(events[TIMELINE.names], events["_us"].iloc[0])
        self.state.update(memory.stored())
        yield known.assign(_first_us=memory.first_us)[KNOWN.names]


def with_memory(events: DataFrame, log: DataFrame) -> DataFrame:
    """The feature table of a stream of events (log layout), each seen with its entity's memory.

    An event is seen once, when its batch arrives, with all that the log and the stream had
    brought up to then; statistics hold as of the event.
    """
    keyed = FE.with_moments(FE.with_time_keys(events.select(*FE.LOG_COLUMNS))).withColumn(
        "_fail", F.coalesce((F.col("action_status") == "failure").cast("long"), F.lit(0)))
    keyed = keyed.withColumns({c: F.col(c).cast("long") for c in FE.MOMENTS} | {f"used_{c}": use(c) for c in USES}).select(*ARRIVING)
    known = keyed.groupBy("entity_id").transformWithStateInPandas(
        EntityMemory(), KNOWN, "Append", "ProcessingTime", memories(log).groupBy("entity_id"))
    before = F.when(F.col("last__us").isNotNull(), F.struct(*(F.col(f"last_{c}").alias(c) for c in LAST)))
    return FE.derive(known.withColumn("_p", before), causal=True).select(*FE.FEATURE_COLUMNS)
