"""Ordering within groups: full rankings, per-group peaks and top-k lists.

A full ranking with ``row_number().over(Window.partitionBy(group))`` sends a
whole group to one task; with few groups (years) or one hot group (a popular
author) that task holds a large share of the data. :func:`rank_within_groups`
instead sorts globally, so range partitioning splits large groups over many
tasks, and then adds to each row the count of its group's rows that landed
in earlier partitions. The sorted rows are written once and read for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import stored


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _join_segments(rows: DataFrame, table: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Left-joins a small per-(partition, group) table, broadcast, matching null groups too."""
    renamed = table.select(
        F.col("_part").alias("_t_part"), *[F.col(g).alias(f"_t_{g}") for g in group], *values
    )
    cond = F.col("_part") == F.col("_t_part")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_t_{g}"))
    return rows.join(F.broadcast(renamed), cond, "left").drop("_t_part", *[f"_t_{g}" for g in group])


def rank_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], rank: str = "rank"
) -> DataFrame:
    """Adds ``rank`` = 1, 2, ... within each group in ``order``.

    ``order`` should be a total order inside a group; rows tied on every
    group and order column may take each other's ranks. Steps:

    1. Sort the whole frame by (group, order). Range partitioning cuts the
       sorted sequence into balanced partitions, whatever the group sizes.
    2. Number rows inside each partition (``monotonically_increasing_id``)
       and rank them within their (partition, group) segment. Segments are at
       most one partition long, so this window is never skewed.
    3. A group that starts in an earlier partition continues only at the
       start of a later one. The per-partition offsets form a table with at
       most one row per partition, which is broadcast.
    """
    group_cols = list(group)
    keys = [*_cols(group_cols), *_cols(order)]
    # Written once: sorting again could cut the partitions at other places.
    tagged = stored(
        df.orderBy(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "sorted-groups",
    )
    segments = tagged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        segments.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .where(F.col("_offset") > 0)
        .select("_part", *group_cols, "_offset")
    )
    local = Window.partitionBy("_part", *group_cols).orderBy("_pos")
    ranked = tagged.withColumn("_local", F.row_number().over(local))
    joined = _join_segments(ranked, offsets, group_cols, ["_offset"])
    return joined.withColumn(rank, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")).drop(
        "_part", "_pos", "_local", "_offset"
    )


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group in ``order``, with ``rank``.

    For k up to Spark's window-group-limit threshold (1000 by default) the
    limit is applied in each task before the shuffle, so even a hot group
    sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def peak_per_group(df: DataFrame, group: Sequence[str], best: Sequence[str | Column], keep: Sequence[str]) -> DataFrame:
    """One row per group: the ``keep`` columns of the row that is smallest in ``best``.

    Computed as a min over a struct, so partial aggregation applies and no
    group is ever collected.
    """
    chosen = F.min(F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(_cols(best))], *[F.col(c) for c in keep]))
    return df.groupBy(*group).agg(chosen.alias("_best")).select(*group, *[F.col(f"_best.{c}").alias(c) for c in keep])


def top_days(df: DataFrame, ts: str, value: str, k: int = 10, group: str = "year") -> DataFrame:
    """``[<group>, rank, day, max_<value>]``: per group, the k calendar days with the highest daily maximum.

    Days are first reduced to their maximum (partial aggregation), then
    ranked by that maximum descending and the earlier day first.
    """
    best = f"max_{value}"
    daily = df.groupBy(group, F.to_date(F.col(ts)).alias("day")).agg(F.max(value).alias(best))
    ranked = top_k(daily, [group], [F.col(best).desc(), F.col("day").asc()], k)
    return ranked.select(group, "rank", "day", best)
