"""Friendship-graph operators: neighbour sets, degrees and second-degree pairs.

A hub with d friends yields d * (d - 1) pairs, all of which are the result.
They are made block by block, by the same rule for every node, so that no
task holds or makes all pairs of a hub.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import stored

# Neighbours per block when pairs of neighbours are made.
BLOCK_SIZE = 1000
# Pairs that a task makes, on average.
TASK_PAIRS = 4_000_000


def neighbours(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``[node, neighbour]``: each edge in both directions, duplicates removed."""
    forward = F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
    backward = F.struct(F.col(dst).alias("node"), F.col(src).alias("neighbour"))
    return edges.select(F.inline(F.array(forward, backward))).distinct()


def node_degrees(nbrs: DataFrame) -> DataFrame:
    """``[node, degree]``: size of every node's neighbour set."""
    return nbrs.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def pair_tasks(nbrs: DataFrame, degrees: DataFrame) -> int:
    """Into how many tasks all pairs of neighbours are dealt."""
    pairs = degrees.agg(F.sum(F.col("degree").cast("double") * F.col("degree"))).first()[0] or 0
    return max(int(nbrs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(pairs // TASK_PAIRS) + 1)


def neighbour_pairs(nbrs: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``[via, a, b]``: every pair of entries of each node's neighbour set, ``a = b`` included.

    A node's neighbours are dealt into blocks of about ``block_size``, and
    every pair of blocks is joined on its own key. A task thus makes about
    ``block_size`` squared pairs per key, and a hub's pairs come from many tasks.
    The number of tasks follows from the number of pairs, not from that of the
    rows they are made of, so that none has to hold more as the graph grows.
    """
    degrees = stored(node_degrees(nbrs), "node-degrees")
    tasks = pair_tasks(nbrs, degrees)
    blocks = F.ceil(F.col("degree") / block_size).cast("int")
    dealt = (
        nbrs.join(degrees, "node")
        .select(F.col("node").alias("via"), "neighbour", blocks.alias("_blocks"))
        .withColumn("_own", F.pmod(F.xxhash64("neighbour"), F.col("_blocks")).cast("int"))
        .repartition("via", "neighbour")  # a hub's rows multiply next: spread them first
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    left = dealt.select("via", F.col("neighbour").alias("a"), F.col("_own").alias("_i"), F.col("_other").alias("_j"))
    right = dealt.select("via", F.col("neighbour").alias("b"), F.col("_other").alias("_i"), F.col("_own").alias("_j"))
    key = ["via", "_i", "_j"]
    return left.repartition(tasks, *key).join(right.repartition(tasks, *key).hint("merge"), key).select("via", "a", "b")


def second_degree(nbrs: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``[a, b, via]``: every ordered pair of different neighbours of ``via``.

    A pair linked through several nodes appears once per node; direct
    friends are not excluded, and a self-loop puts a node in its own set.
    """
    return neighbour_pairs(nbrs, block_size).where("a <> b").select("a", "b", "via")


def mutual_friend_counts(nbrs: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``[a, b, mutual]``: non-adjacent pairs (a < b) with their number of shared friends.

    Pairs are dealt into as many tasks as made them, so that no task counts more
    of them as the graph grows.
    """
    tasks = pair_tasks(nbrs, node_degrees(nbrs))
    pairs = neighbour_pairs(nbrs, block_size).select("a", "b", F.lit(False).alias("friends"))
    adjacent = nbrs.select(F.col("node").alias("a"), F.col("neighbour").alias("b"), F.lit(True).alias("friends"))
    both = pairs.unionByName(adjacent).where("a < b").repartition(tasks, "a", "b")
    counts = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("mutual"), F.max("friends").alias("friends"))
    return counts.where("NOT friends").drop("friends")


def separation_degrees(nbrs: DataFrame, landmarks: Sequence[str]) -> DataFrame:
    """``[node, landmark, degree]``: friendships in the shortest chain from each node to each landmark.

    Breadth-first: each step joins the nodes reached last with their
    friends and keeps the new ones. Every step is stored, so that a lost
    executor repeats one step only. Unlinked pairs have no row.
    """
    start = nbrs.where(F.col("node").isin(list(landmarks))).select("node", F.col("node").alias("landmark")).distinct()
    frontier = stored(start.withColumn("degree", F.lit(0)), "separation")
    reached = frontier
    while not frontier.isEmpty():
        step = frontier.join(nbrs, "node").select(
            F.col("neighbour").alias("node"), "landmark", (F.col("degree") + 1).alias("degree")
        )
        frontier = stored(step.distinct().join(reached, ["node", "landmark"], "left_anti"), "separation")
        reached = reached.unionByName(frontier)
    return reached


def triangles(nbrs: DataFrame) -> DataFrame:
    """``[node, friends, triangles, clustering]`` of every node; self-loops don't count.

    Every friendship points from the person with fewer friends to the one with more.
    A triangle then has one corner that points to the other two, and no one points
    to more than about the square root of twice all friendships, however many
    friends they have: hubs make no pairs of all their friends.
    """
    loops = F.col("node") == F.col("neighbour")
    degrees = stored(nbrs.groupBy("node").agg(F.count(F.when(~loops, 1)).alias("friends")), "friend-counts")
    other = degrees.select(F.col("node").alias("neighbour"), F.col("friends").alias("_friends"))
    order = F.struct("friends", "node") < F.struct("_friends", "neighbour")
    pointed = nbrs.where(~loops).join(degrees, "node").join(other, "neighbour").where(order)
    pointed = stored(pointed.select("node", "neighbour", F.struct("_friends", "neighbour").alias("place")), "pointed-friends")
    first = pointed.select(F.col("node").alias("a"), F.col("neighbour").alias("b"), F.col("place").alias("_b"))
    second = pointed.select(F.col("node").alias("a"), F.col("neighbour").alias("c"), F.col("place").alias("_c"))
    closing = pointed.select(F.col("node").alias("b"), F.col("neighbour").alias("c"))
    found = first.join(second, "a").where("_b < _c").join(closing, ["b", "c"])
    corners = found.select(F.explode(F.array("a", "b", "c")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    pairs = F.col("friends") * (F.col("friends") - 1) / 2
    counted = degrees.join(corners, "node", "left").fillna(0, ["triangles"])
    return counted.withColumn("clustering", F.when(F.col("friends") > 1, F.col("triangles") / pairs))
