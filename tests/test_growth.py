"""The number of tasks follows from the rows they make, and blocks aren't copied for each meeting."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from millrace.operators import feed, graph
from millrace.operators.blocks import meetings


def test_pairs_of_a_hub_are_dealt_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_PAIRS", 10)
    nbrs = graph.neighbours(spark.range(20).select(F.lit("hub").alias("src"), F.col("id").cast("string").alias("dst")))
    counts = graph.mutual_friend_counts(nbrs)
    assert counts.count() == 190
    assert counts.rdd.getNumPartitions() == 43  # 20 * 20 + 20 pairs


def test_readers_of_a_popular_author_are_dealt_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(feed, "TASK_ROWS", 10)
    monkeypatch.setattr(feed, "READERS", 3)
    start = datetime.datetime(2017, 1, 1)
    posts = spark.createDataFrame([(1, i, start + datetime.timedelta(i)) for i in range(8)], "author_id long, post_id long, ts timestamp")
    found = feed.newest_of_followees(posts, spark.range(30).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("followee_id")), 100)
    assert found.distinct().count() == found.count() == 240
    assert found.rdd.getNumPartitions() == 25


def test_blocks_meet_without_a_copy_for_each_meeting(spark):
    left, right = spark.range(5).toDF("a"), spark.range(7).toDF("b")
    pairs = meetings(left, right, "a", "b", F.col("a") <= F.col("b"))
    assert sorted(map(tuple, pairs.collect())) == [(a, b) for a in range(5) for b in range(a, 7)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan
