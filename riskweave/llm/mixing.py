"""Mix sources to target weights by entropy balancing.

Each document gets a rate: how often it should occur in the mix. Among all rates that give
every source its target of words, those are taken that stay closest to one another in relative
entropy, while the share of each stratum (such as a language) is drawn to its share of the
corpus. Their form is ``limit / (1 + exp(-(source's multiplier + stratum's multiplier)))``, and
Newton steps on the convex dual find the multipliers. The sums of a step run over one row per
source and stratum. Rates then become whole copies whose running total follows that of the
rates through the whole source, smallest documents first, so a source misses its target by about
its largest document, however many strata it has.

Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ordering import global_row_number, running_totals
from riskweave.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
LIMIT = 2
#: How firmly a stratum keeps its share of the corpus; sources meet their targets in any case.
PULL = 0.5
TOLERANCE = 1e-5
#: Rates are summed as whole numbers of this part of a copy, so that reruns agree.
ONE = 1 << 26


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, limit: int = LIMIT) -> DataFrame:
    """(source, source_size, target) from (source, size): weights go to the sources in order, null last.

    The mix has ``share`` times all words. No target is above ``limit`` times its source; what
    is left over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(totals, [F.col("source").isNull(), F.col("source")], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    table = materialize(ranked.select("source", "source_size", weight.alias("weight"), (limit * F.col("source_size")).alias("most")), "sources")
    wanted = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_limit = F.col("most") <= F.col("weight") * level
        n, taken, open_weight = table.agg(F.count_if(at_limit), F.sum(F.when(at_limit, F.col("most")).otherwise(0)),
                                          F.sum(F.when(at_limit, 0).otherwise(F.col("weight")))).first()
        if n == full or not open_weight:
            break
        full, level = n, (wanted - taken) / open_weight
    return table.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def _rate(limit: int) -> Column:
    return F.when(F.col("at_limit"), float(limit)).otherwise(limit / (1 + F.exp(-(F.col("of_source") + F.col("of_stratum")))))


def balanced_rates(cells: DataFrame, limit: int = LIMIT, pull: float = PULL, steps: int = 40) -> DataFrame:
    """Add ``rate`` to cells (source, stratum, words, source_size, target)."""
    total, mix = cells.agg(F.sum("words"), F.sum(F.col("target") * F.col("words") / F.greatest("source_size", F.lit(1)))).first()
    ratio = (mix or 0) / (total or 1)
    part = F.least(F.col("target") / (limit * F.greatest("source_size", F.lit(1))), F.lit(1.0))
    tiny = F.lit(1e-12)
    state = materialize(cells.withColumns({
        "at_limit": part >= 1 - 1e-9, "of_source": F.log(F.greatest(part, tiny) / F.greatest(1 - part, tiny)),
        "of_stratum": F.lit(0.0)}), "cells")

    def newton(state: DataFrame, by: str, multiplier: str, goal: Column, weight: Column) -> tuple[DataFrame, float]:
        """One step for the multipliers of ``by``; the largest relative gap before it."""
        rate, words = _rate(limit), F.col("words")
        slope = F.when(F.col("at_limit"), 0.0).otherwise(words * rate * (1 - rate / limit))
        sums = state.groupBy(by).agg(F.sum(words * rate).alias("now"), F.sum(slope).alias("slope"), F.max(goal).alias("goal"),
                                     F.max(weight).alias("weight"), F.max(multiplier).alias("old"), F.max("at_limit").alias("fixed"))
        gap = F.col("goal") - F.col("now") - F.col("weight") * F.col("old")
        move = F.greatest(F.least(gap / F.greatest(F.col("slope") + F.col("weight"), tiny), F.lit(2.0)), F.lit(-2.0))
        held = (F.col("fixed") & F.lit(by == "source")) | (F.col("slope") + F.col("weight") <= 0)
        step = materialize(sums.select(F.col(by).alias("key"), F.when(held, 0.0).otherwise(move).alias("move"),
                                       F.when(held, 0.0).otherwise(F.abs(gap) / F.greatest("goal", F.lit(1.0))).alias("gap")), "step")
        moved = state.join(step, F.col(by).eqNullSafe(F.col("key"))).withColumn(multiplier, F.col(multiplier) + F.col("move"))
        return materialize(moved.select(state.columns), "cells"), step.agg(F.max("gap")).first()[0] or 0.0

    strata = cells.groupBy("stratum").agg(F.sum("words").alias("stratum_words")).withColumnRenamed("stratum", "s")
    state = materialize(state.join(strata, F.col("stratum").eqNullSafe(F.col("s"))).drop("s"), "cells")
    for k in range(steps):
        if k % 3 == 0 and k < steps // 2 and pull:
            state, _ = newton(state, "stratum", "of_stratum", ratio * F.col("stratum_words"), F.col("stratum_words") / pull)
        state, gap = newton(state, "source", "of_source", F.col("target"), F.lit(0.0))
        if gap < TOLERANCE and k > 6:
            break
    return state.select("source", "stratum", _rate(limit).alias("rate"))


def copies(docs: DataFrame, key: Column, text: str = "text", source: str = "source", stratum: str = "lang",
           weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, limit: int = LIMIT) -> DataFrame:
    """(key, size, source_size, target, copies) per document; ``key`` names it and settles ties.

    Null sources form one source, null texts have no words. Reruns give the same copies.
    """
    sized = materialize(docs.select(key.alias("key"), F.col(source).alias("source"), F.col(stratum).alias("stratum"),
                                    F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sized, weights, share, limit).withColumnRenamed("source", "of")
    cells = sized.groupBy("source", "stratum").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
    cells = materialize(cells.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "cells")
    rates = balanced_rates(cells, limit).select(F.col("source").alias("c_source"), F.col("stratum").alias("c_stratum"), "rate")

    same = F.col("source").eqNullSafe(F.col("c_source")) & F.col("stratum").eqNullSafe(F.col("c_stratum"))
    cells = materialize(cells.join(rates, same).select(
        "c_source", "c_stratum", "source_size", "target", F.round(F.col("rate") * ONE).cast("long").alias("rate")), "rates")
    rated = running_totals(sized.join(cells, same), [F.col("source"), F.col("size"), F.col("key")], {"before": F.col("rate")})
    whole = lambda total: F.shiftright(total + ONE // 2, 26)
    return rated.select("key", "size", "source_size", "target",
                        (whole(F.col("before") + F.col("rate")) - whole(F.col("before"))).alias("copies"))


def mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", stratum: str = "lang") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    place = F.xxhash64(F.struct("*"))
    taken = copies(docs, place, text, source, stratum).groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), place.alias("key")).dropDuplicates(["key"])
    return rows.join(materialize(taken, "copies"), "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
