"""Invariants the jobs must keep on the stored tables, independent of any expected output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import feed, graph, ingest, mobility, text
from millrace.plans import calls, payments, quality, sightings
from millrace.plans import feed as feedplans
from millrace.plans import graph as graphplans
from millrace.plans import text as textplans
from millrace.sources.lines import read_table

LINE_TABLES = {
    "post_lines": ingest.ingest_posts,
    "reading_lines": ingest.ingest_readings,
    "traffic_lines": ingest.ingest_traffic,
    "sighting_lines": ingest.ingest_sightings,
    "edge_lines": ingest.ingest_edges,
}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_tf_sums_to_term_count_and_df_is_bounded(spark, folder):
    docs = textplans.accepted_posts(spark, folder)
    tokens = text.segment(docs).select(F.explode("terms").alias("t")).count()
    tf = text.term_frequency(docs)
    assert tf.agg(F.sum("tf")).first()[0] == tokens
    n = text.corpus_size(docs).first().n_docs
    bounds = text.document_frequency(tf).agg(F.min("df"), F.max("df")).first()
    assert 1 <= bounds[0] and bounds[1] <= n
    assert text.tf_idf(docs).where(F.col("weight") < 0).count() == 0


def test_second_degree_size_and_symmetry(spark, folder):
    nbrs = graphplans.neighbour_pairs(spark, folder)
    expected = graph.node_degrees(nbrs).agg(F.sum(F.col("degree") * (F.col("degree") - 1))).first()[0]
    pairs = graph.second_degree(nbrs)
    assert pairs.count() == expected
    flipped = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "via")
    assert pairs.exceptAll(flipped).count() == 0
    assert nbrs.exceptAll(nbrs.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"))).count() == 0


def test_dwell_never_exceeds_the_slot(spark, folder):
    dwell = sightings.dwell_time(spark, folder)
    lengths = {label: upper - lower for lower, upper, label in mobility.slot_labels(mobility.DEFAULT_BOUNDS)}
    per_slot = dwell.groupBy("imsi", "day", "slot").agg(F.sum("minutes").alias("m")).collect()
    assert per_slot and all(r.m <= lengths[r.slot] * 60 + 1e-9 for r in per_slot)
    gaps = sightings.stay_intervals(spark, folder)
    assert gaps.where(F.col("gap_seconds") < 1).count() == 0


@pytest.mark.parametrize("table", sorted(LINE_TABLES))
def test_accepted_plus_rejected_is_input(spark, folder, table):
    lines = read_table(spark, folder, table)
    checked = LINE_TABLES[table](lines)
    assert checked.count() == lines.count()
    rejected = quality.reject_counts(spark, folder).where(F.col("source_table") == table).agg(F.sum("n")).first()[0] or 0
    assert ingest.accepted(checked).count() + rejected == lines.count()


def test_shop_totals_add_up_to_the_sale_day(spark, folder):
    shops = payments.sales_by_shop(spark, folder).agg(*[F.sum(c) for c in ("orders", "list_total", "promo_total", "paid_total")]).first()
    day = payments.sales_by_day(spark, folder).where(F.col("day") == F.lit(payments.SALE_DAY).cast("date")).first()
    assert tuple(shops) == (day.orders, day.list_total, day.promo_total, day.paid_total)
    counters = {r.name: r.value for r in payments.sale_day_totals_stream(spark, folder).collect()}
    assert counters["orderTotalNum"] == day.orders and counters["orderTotalRealPay"] == day.paid_total


def test_quarantine_groups_to_reject_counts(spark, folder):
    grouped = quality.rejected_rows(spark, folder).groupBy("source_table", "reject_reason").count()
    counts = quality.reject_counts(spark, folder).withColumnRenamed("n", "count")
    assert sorted(map(tuple, grouped.collect())) == sorted(map(tuple, counts.collect()))


def test_publishing_and_updating_twice_changes_nothing(spark, folder):
    posts = feedplans.publish_posts(spark, folder)
    again = feed.publish_posts(posts, feedplans.feed_posts(spark, folder))
    assert posts.exceptAll(again).count() == 0 and again.exceptAll(posts).count() == 0
    follows = feedplans.following(spark, folder)
    inbox = feed.home_timeline(posts, follows)
    newer = posts.where(F.col("ts") >= F.to_timestamp(F.lit(feedplans.INBOX_CUTOFF)))
    once = feed.update_inbox(inbox, newer, follows)
    twice = feed.update_inbox(once, newer, follows)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_append_equals_load(spark, folder):
    loaded = calls.call_store_load(spark, folder)
    appended = calls.call_store_append(spark, folder)
    assert loaded.exceptAll(appended).count() == 0 and appended.exceptAll(loaded).count() == 0
