"""Plan shape: skew-safe ranking, pushdown, pruning, and no Python in the hot path."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import graph
from millrace.operators.feed import latest_posts
from millrace.operators.ranking import rank_within_groups
from millrace.plans import calls, feed, sightings, text, traffic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_ranking_with_one_hot_group(spark, coalesce):
    # One group holds 90% of the rows; ties inside it are broken by a unique id.
    rows = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 == 0, (F.col("id") % 7).cast("string")).otherwise(F.lit("hot")).alias("g"),
        (F.col("id") * 7919 % 1000).alias("score"),
        F.col("id"),
        F.concat(F.lit("line "), F.col("id").cast("string")).alias("line"),
    )
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.exchange.reuse", coalesce)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        order = [F.col("score").desc(), F.col("id").asc()]
        ranked = rank_within_groups(rows, ["g"], order)
        expected = rows.withColumn("expected", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        joined = ranked.join(expected, ["g", "id"])
        assert joined.count() == 20000
        assert joined.where(F.col("rank") != F.col("expected")).count() == 0
        if coalesce == "false":
            spread = rows.orderBy("g", *order).select(F.spark_partition_id().alias("p"), "g").where("g = 'hot'")
            assert spread.select("p").distinct().count() > 8
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_key_range_reaches_parquet(spark, tmp_path, folder):
    path = str(tmp_path / "store")
    calls.load_calls(calls.call_log(spark, folder), path)
    from millrace.operators import records

    scan = records.key_range(spark.read.parquet(path), "138", "139")
    plan = plan_text(scan)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(row_key,138)" in plan and "LessThan(row_key,139)" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_text(traffic.traffic_totals(spark, folder))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize(
    "job", [text.tf_idf, text.inverted_index, text.segment_with_dictionary, sightings.dwell_time, traffic.traffic_totals]
)
def test_no_python_evaluation(spark, folder, job):
    plan = plan_text(job(spark, folder))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_gaps_use_one_window_per_subscriber_day_and_slot(spark, folder):
    plan = plan_text(sightings.stay_intervals(spark, folder))
    assert plan.count("Window [lead(ts") == 1 and "Join" not in plan


def test_late_posts_are_filtered_at_the_scan(spark, folder):
    late = feed.feed_posts(spark, folder).where(F.col("ts") >= F.to_timestamp(F.lit(feed.INBOX_CUTOFF)))
    assert "GreaterThanOrEqual(ts," in plan_text(latest_posts(late))


def test_hub_pairs_come_from_many_tasks(spark):
    # A hub with 300 friends and 50 people with two friends each.
    hub = spark.range(300).select(F.lit("hub").alias("src"), F.format_string("f%d", "id").alias("dst"))
    others = spark.range(100).select(F.format_string("p%d", F.floor(F.col("id") / 2)).alias("src"), F.format_string("q%d", "id").alias("dst"))
    nbrs = graph.neighbours(hub.unionByName(others))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = graph.second_degree(nbrs, block_size=50).withColumn("task", F.spark_partition_id())
        rows = pairs.where("via = 'hub'").groupBy("task").count().collect()
        assert len(rows) > 4 and sum(r["count"] for r in rows) == 300 * 299
        assert pairs.select("a", "b", "via").distinct().count() == 300 * 299 + 50 * 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
