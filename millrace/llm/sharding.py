"""Shards of near-equal size through a fixed number of virtual slots.

A record's id decides its slot for good. A small versioned map says which
shard holds each slot; rebalancing edits that map and moves whole slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_loads(sized: DataFrame, *, id_col: str = "doc_id", size_col: str = "size", slots: int = SLOTS) -> dict[int, int]:
    """Bytes of every slot, 0 for slots without records, so that a map of them places any later record."""
    slot = F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")
    used = sized.groupBy(slot.alias("virtual_slot")).agg(F.sum(size_col).alias("bytes")).collect()
    return dict.fromkeys(range(slots), 0) | {r["virtual_slot"]: r["bytes"] or 0 for r in used}


def balanced_map(loads: dict[int, int], shards: int) -> dict[int, int]:
    """Slot to shard: the largest slot left goes to the emptiest shard."""
    free = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot, size in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        used, shard = heapq.heappop(free)
        placed[slot] = shard
        heapq.heappush(free, (used + max(size, 1), shard))
    return placed


def rebalanced_map(current: dict[int, int], loads: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for changed loads or more shards that moves few slots.

    Slots new to the map go to the emptiest shard. Then, while it narrows the
    gap, the best-fitting slot of the fullest shard moves to the emptiest one.
    """
    placed = dict(current)
    held: list[set[int]] = [set() for _ in range(shards)]
    used = [0] * shards
    for slot in sorted(loads, key=lambda s: (s not in placed, -loads[s], s)):
        if placed.get(slot, shards) >= shards:
            placed[slot] = min(range(shards), key=lambda s: (used[s], s))
        held[placed[slot]].add(slot)
        used[placed[slot]] += loads[slot]
    while True:
        full = max(range(shards), key=lambda s: (used[s], -s))
        empty = min(range(shards), key=lambda s: (used[s], s))
        gap = used[full] - used[empty]
        fits = [s for s in held[full] if 0 < loads[s] < gap]
        if not fits:
            return placed
        slot = min(fits, key=lambda s: (abs(gap - 2 * loads[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        used[full] -= loads[slot]
        used[empty] += loads[slot]
        placed[slot] = empty


def write_map(spark: SparkSession, placed: dict[int, int], folder: str, version: int) -> None:
    """Stores one version of the map; an existing version is never overwritten."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def place(sized: DataFrame, slot_map: DataFrame, *, id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Adds virtual_slot, shard and position, the row's place in its shard from 0.

    Positions are numbered within each virtual slot and shifted by the rows of
    the shard's earlier slots, so no task needs the rows of a whole shard. Ids
    decide the order; they must be unique, and a null id has a slot like any other.
    The map has one row per slot and is small enough to send to every task.
    Existing columns named like the added ones are replaced, and an empty table
    gives an empty result.
    """
    added = ("virtual_slot", "shard", "position")
    kept = [c for c in sized.columns if c.lower() not in added]
    slot = F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")
    rows = sized.withColumn("_slot", slot)
    in_slot = Window.partitionBy("_slot").orderBy(id_col)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(F.col("_slot").alias("virtual_slot")).agg(F.count("*").alias("n"))
    starts = counts.join(F.broadcast(slot_map), "virtual_slot").select(
        F.struct("virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).alias("_at")
    )
    placed = rows.withColumn("_place", F.row_number().over(in_slot) - 1)
    position = (F.col("_at.start") + F.col("_place")).alias("position")
    return placed.join(F.broadcast(starts), F.col("_slot") == F.col("_at.virtual_slot")).select(
        *kept, "_at.virtual_slot", "_at.shard", position
    )
