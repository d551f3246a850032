"""Groups of rows that are connected by links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: id, component_id.

    ``links`` has the columns a and b. Each round replaces every node's links by
    links to its smallest neighbour, first for its larger and then for its
    smaller neighbours; the number of rounds grows with the logarithm of the
    longest path. A round reads and writes finished tables, so it survives lost
    executors, and sends at most one row per link.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = stored(links, "links"), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "least-neighbours")
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct(), "links")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "least-neighbours")
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
        links = stored(smaller.unionByName(least.withColumnRenamed("low", "b")).distinct(), "links")
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.toDF("id", "component_id").unionByName(roots.withColumn("component_id", F.col("id")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def smallest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids with any link in a matrix of ``left`` by ``right`` ids, and the smallest id each is connected with.

    One pair per linked row and column stands for all links of the matrix.
    """
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked, ids = linked[np.ix_(rows, columns)], np.concatenate([left[rows], right[columns]])
    _, same = np.unique(ids, return_inverse=True)
    low, before, none = ids, None, np.iinfo(np.int64).max
    while len(low) and (before is None or (low != before).any()):
        before = low
        from_right = np.where(linked, low[len(rows) :], none).min(1)
        from_left = np.where(linked, low[: len(rows), None], none).min(0)
        best = np.full(same.max() + 1, none)
        np.minimum.at(best, same, np.minimum(low, np.concatenate([from_right, from_left])))
        low = best[same]
    return ids, low
