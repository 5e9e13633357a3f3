"""Put documents into shards of equal count so that linked ones stay together.

Balanced label propagation: documents start in hashed shards. In each turn every group of
linked documents is drawn to the shard that already holds most of it, and moves as far as there
is room, counting what leaves that shard in the same turn. Turns end when no group moves or they
stop helping; groups still apart then go together all the same. Last, shards above their quota
hand over the surplus, unlinked documents first, in an order that keeps groups together. Counts
end at most one apart, whatever share of the documents is linked.

Only built-in functions; what the driver sees is one number per pair of shards.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ordering import global_row_number
from riskweave.session import materialize

#: Turns go on while each leaves at most this share of the rows that wanted to move before it.
HELPS = 0.9


def _by_shard(values: dict[int, float], shard: Column) -> Column:
    return F.create_map(*(F.lit(x) for kv in values.items() for x in (int(kv[0]), float(kv[1]))))[shard]


def _sums(df: DataFrame, shard: str, value: Column, shards: int) -> dict[int, float]:
    found = {r[0]: r[1] or 0 for r in df.groupBy(shard).agg(F.sum(value)).collect()}
    return {j: found.get(j, 0) for j in range(shards)}


def _granted(flow: dict[tuple[int, int], int], room: dict[int, float]) -> dict[int, float]:
    """The share of the moves into each shard that fits, counting the granted moves out of it."""
    wanted = Counter()
    for (_, to), n in flow.items():
        wanted[to] += n
    share = {j: 1.0 for j in room}
    while True:
        leaving = Counter()
        for (start, to), n in flow.items():
            leaving[start] += n * share[to]
        new = {j: min(share[j], (room[j] + leaving[j]) / wanted[j]) if wanted[j] else 1.0 for j in room}
        if all(share[j] - new[j] < 0.001 for j in room):
            return new
        share = new


def propagate(docs: DataFrame, shards: int) -> DataFrame:
    """(link, origin, shard, all): where the members of each link group that began in ``origin`` go, and its size."""
    parts = docs.groupBy("link", "origin").agg(F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy("link").agg(F.sum("n").alias("all")).where(F.col("all") > 1)
    state = materialize(parts.join(groups, "link").withColumn("shard", F.col("origin")), "labels")
    sizes = _sums(docs, "origin", F.lit(1), shards)
    quota = sum(sizes.values()) / shards
    before, turn = math.inf, 0
    while True:
        # Chance settles ties, anew in each turn, so that about as many groups go one way as the other.
        here = state.groupBy("link", "shard").agg(F.sum("n").alias("here"), F.max("all").alias("all"))
        # Groups that take much of a shard keep away from full ones; to small groups that makes no difference.
        above = _by_shard({j: max(n / quota - 1, 0) for j, n in sizes.items()} if quota else sizes, F.col("shard"))
        score = F.round(F.col("here") / F.col("all") - above * F.col("all") / max(quota, 1.0), 2)
        best = here.groupBy("link").agg(F.max(F.struct(score.alias("score"), F.xxhash64("link", "shard", F.lit(turn)).alias("chance"), "shard")).alias("top"))
        moves = materialize(state.join(best.select("link", F.col("top.shard").alias("to")), "link"), "moves")
        flow = {(r[0], r[1]): r[2] for r in moves.where("shard <> to").groupBy("shard", "to").agg(F.sum("n")).collect()}
        apart = sum(flow.values())
        if apart > HELPS * before or not apart:
            return moves.select("link", "origin", F.col("to").alias("shard"), "all")
        share = _granted(flow, {j: max(quota - n, 0) for j, n in sizes.items()})
        chance = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1_000_003)) / 1_000_003
        goes = chance < _by_shard(share, F.col("to"))
        moved = materialize(moves.withColumn("now", F.when(goes, F.col("to")).otherwise(F.col("shard"))), "labels")
        left, came = (_sums(moved, c, F.col("n"), shards) for c in ("shard", "now"))
        sizes = {j: n - left[j] + came[j] for j, n in sizes.items()}
        state = moved.drop("shard", "to").withColumnRenamed("now", "shard")
        before, turn = apart, turn + 1


def _in_parts(docs: DataFrame, shards: int) -> Column:
    """The link column, with groups above a shard's quota cut into parts that fit.

    There are fewer such groups than shards.
    """
    quota = max(docs.count() / shards, 1.0)
    large = docs.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > quota) & F.col("link").isNotNull()).collect()
    link = F.col("link")
    for r in large:
        part = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(math.ceil(r["n"] / quota)))
        link = F.when(F.col("link") == r["link"], F.xxhash64("link", part)).otherwise(link)
    return link


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0, without gaps) to rows with ``link`` and ``key``.

    Rows of equal ``link`` (a long; null links nothing) belong together; ``key`` deals out the first shards and settles ties.
    """
    kept = [F.col(f"row.{c}").alias(c) for c in docs.columns if c not in ("shard", "slot")]
    docs = materialize(docs.select(F.struct("*").alias("row"), "link", "key",
                                   F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("origin")), "items")
    docs = docs.withColumn("link", _in_parts(docs, shards))
    labels = propagate(docs, shards)
    placed = docs.join(labels, ["link", "origin"], "left").select(
        "row", "link", "key", F.coalesce("shard", "origin").alias("home"), F.col("shard").isNull().alias("alone"), (-F.coalesce("all", F.lit(1))).alias("order"))
    # Single documents come last and small groups before them, so that those are handed over first.
    by = [F.col(c) for c in ("alone", "order", "link", "key")]
    ranked = global_row_number(placed, [F.col("home"), *by], "at")

    size = {j: int(n) for j, n in _sums(ranked, "home", F.lit(1), shards).items()}
    total = sum(size.values())
    fullest = sorted(size, key=lambda j: (-size[j], j))
    quota = {j: total // shards + (k < total % shards) for k, j in enumerate(fullest)}
    first, at = {}, 0
    for j in range(shards):
        first[j], at = at, at + size[j]
    slot = (F.col("at") - _by_shard(first, F.col("home"))).cast("long")
    ranked = ranked.withColumn("slot", slot)
    over = F.col("slot") >= _by_shard(quota, F.col("home"))
    stay = ranked.where(~over).select(*kept, F.col("home").alias("shard"), "slot")
    surplus = global_row_number(ranked.where(over).select("row", "link", "key", "alone", "order"), by, "at")

    gaps, at = [], 0
    for j in range(shards):
        if size[j] < quota[j]:
            gaps.append((j, at, at + quota[j] - size[j], size[j]))
            at += quota[j] - size[j]
    shard = F.lit(None).cast("int")
    slot = F.lit(None).cast("long")
    for j, start, end, taken in gaps:
        inside = (F.col("at") >= start) & (F.col("at") < end)
        shard, slot = F.when(inside, j).otherwise(shard), F.when(inside, F.col("at") - start + taken).otherwise(slot)
    return stay.union(surplus.select(*kept, shard.alias("shard"), slot.alias("slot")))
