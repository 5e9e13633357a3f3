"""Global ordering helpers that never funnel every row through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Add a 0-based consecutive row number in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted in parallel, materialised in the
    checkpoint folder so their partitions are fixed, and numbered as the
    partition's offset (from a table of one count per partition) plus the
    position inside the partition.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = cut_lineage(ranged).withColumn("_mid", F.monotonically_increasing_id())
    fixed = fixed.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, run = [], 0
    for r in sorted(counts, key=lambda r: r["_part"]):  # one row per partition
        offsets.append((r["_part"], run))
        run += r["_n"]
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "_part long, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (fixed.join(F.broadcast(off), "_part")
            .withColumn(name, (F.col("_off") + local).cast("long"))
            .drop("_mid", "_part", "_off"))


def running_totals(df: DataFrame, order: list[Column], amounts: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add, by name, the totals of whole numbers over all rows before each row in ``order``.

    Totals run inside ranges of rows and go on from those of the ranges before.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.withColumns({f"_{name}": amount.cast("long") for name, amount in amounts.items()})
    fixed = cut_lineage(ranged.repartitionByRange(n, *order).sortWithinPartitions(*order)).withColumn("_mid", F.monotonically_increasing_id())
    fixed = fixed.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    sums = fixed.groupBy("_part").agg(*(F.sum(f"_{name}").alias(name) for name in amounts)).collect()
    offsets, run = [], [0] * len(amounts)
    for r in sorted(sums, key=lambda r: r["_part"]):  # one row per partition
        offsets.append((r["_part"], *run))
        run = [so_far + (r[name] or 0) for so_far, name in zip(run, amounts)]
    schema = ", ".join(["_part long", *(f"_off_{name} long" for name in amounts)])
    off = df.sparkSession.createDataFrame(offsets, schema)
    before = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    totals = {name: F.col(f"_off_{name}") + F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)) for name in amounts}
    return fixed.join(F.broadcast(off), "_part").select(*df.columns, *(total.alias(name) for name, total in totals.items()))
