"""Contiguous shards of near equal byte size, from prefix sums over a distributed order.

Rows are range-partitioned by the hash of their group, so equal texts lie side by side.
Each partition reports its total size; sums of the totals before it tell where it begins in
the whole, and a running sum inside it does the rest.  Cutting the whole at equal distances
gives the shards; a row belongs where its middle lies.  A cut that falls inside a group moves to the group's nearer end if that
is close, so only large groups are split.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir

SLACK = 0.01                # share of a shard's size by which a cut may move


def assign_shards(rows: DataFrame, size: Column, group: Column, order: Column, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    ``size`` counts bytes (null: 0), ``group`` is what should stay together, ``order`` ranks
    rows within a group.  Shard sizes differ by at most twice SLACK and one row.  All rows and
    other columns are kept, repeats too; columns named like the three new ones are replaced.
    The rows are stored once in the shared folder, in their final order.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "shard-order")
    (rows.drop("shard", "slot").withColumns({"size": F.coalesce(size, F.lit(0)).cast("long"), "_group": F.xxhash64(group), "_tie": F.xxhash64(order)})
     .repartitionByRange("_group", "_tie").sortWithinPartitions("_group", "_tie").withColumn("_part", F.spark_partition_id())
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder))
    stored = spark.read.parquet(folder)

    sizes = sorted(stored.groupBy("_part").agg(F.sum("size")).collect())     # one row for each partition
    starts = [(part, before) for (part, _), before in zip(sizes, accumulate((b for _, b in sizes), initial=0))]
    total = sum(b for _, b in sizes)
    before = F.broadcast(spark.createDataFrame(starts, "_part int, _before long"))
    inside = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored.join(before, "_part").withColumn("_end", F.col("_before") + F.sum("size").over(inside))

    cuts = [total * k // shards for k in range(1, shards)]
    cut_groups = [r._group for r in _straddling(placed, cuts).select("_group").distinct().collect()]       # at most one for each cut
    edges = placed.where(F.col("_group").isin(cut_groups)).groupBy("_group").agg(
        F.min(F.col("_end") - F.col("size")).alias("low"), F.max("_end").alias("high")).collect() if cut_groups else []
    near = SLACK * total / shards
    moved = []
    for cut in cuts:
        ends = [e for g in edges if g.low < cut < g.high for e in (g.low, g.high)]
        best = min(ends, key=lambda e: abs(e - cut), default=cut)
        moved.append(best if abs(best - cut) <= near else cut)
    shard = sum((F.when(F.col("_end") - F.col("size") / 2 >= cut, 1).otherwise(0) for cut in moved), F.lit(0))
    placed = placed.withColumn("shard", shard)

    counted = placed.groupBy("shard", "_part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slots = counted.select("shard", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_slots"))
    own = Window.partitionBy("_part", "shard").orderBy("_at")
    return (placed.join(F.broadcast(slots), ["shard", "_part"]).withColumn("slot", F.col("_slots") + F.row_number().over(own) - 1)
            .drop("_part", "_at", "_before", "_end", "_group", "_tie", "_slots"))


def _straddling(placed: DataFrame, cuts: list[int]) -> DataFrame:
    """Rows on either side of each cut."""
    near = F.lit(False)
    for cut in cuts:
        near |= (F.col("_end") - F.col("size") <= cut) & (F.col("_end") >= cut)
    return placed.where(near)
