"""Stateful streams give the batch answer however the input is cut, and after a stop and restart."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.operators import ingest
from millrace.plans import feed, payments, sightings
from millrace.sources.counters import read_latest_rows
from millrace.sources.lines import stream_table
from millrace.sources.messages import MESSAGE_SCHEMA
from millrace.streaming import inbox, settlement, visits

from .compare import duck, normal, rows_of, sql_rows

LINES = "file_name string, line_no bigint, value string"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_visits_in_batches_with_a_restart(spark, folder, tmp_path):
    lines = sightings.sighting_lines(spark, folder)
    expected = sql_rows(duck(folder), sightings.VISIT_SESSIONS_STREAM_SQL)
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    rejected = 0
    for i in range(2):  # the second half arrives after the first run has stopped
        part = lines.where(F.pmod(F.xxhash64("file_name", "line_no"), F.lit(2)) == i)
        part.repartition(2).write.mode("append").parquet(str(tmp_path / "sighting_lines.parquet"))
        query = visits.run_visits(stream_table(spark, str(tmp_path), "sighting_lines", LINES, 1), output, checkpoint)
        query.awaitTermination()
        rejected += visits.rejected_lines(query)
    assert rows_of(visits.read_visits(read_latest_rows(spark, output, visits.KEY))) == expected
    assert rejected == ingest.ingest_sightings(lines).where("reject_reason IS NOT NULL").count()


def plain_totals(spark, messages):
    """The rule applied message by message, in order of arrival."""
    decoded = ingest.accepted(ingest.ingest_payments(messages, carry=["ingest_ts"])).where("order_id <> ''")
    last, totals, replays = {}, defaultdict(lambda: [0, 0, 0, 0]), 0
    for r in sorted(decoded.collect(), key=lambda r: (r.ingest_ts, r.partition, r.offset)):
        if r.order_id in last and r.ingest_ts - last[r.order_id] <= datetime.timedelta(days=7):
            replays += 1
            continue
        last[r.order_id] = r.ingest_ts
        if r.create_order_time and str(r.create_order_time)[:10] == payments.SALE_DAY:
            for i, value in enumerate([1, r.product_price, r.promotion_price, r.pay_price]):
                totals[r.shop_id][i] += value
    return sorted((normal((shop, *values)) for shop, values in totals.items()), key=repr), replays


def test_orders_count_once(spark, folder):
    expected, _ = plain_totals(spark, payments.payment_messages(spark, folder))
    assert rows_of(payments.settle_once_stream(spark, folder)) == expected


def test_orders_count_once_in_batches_with_a_restart(spark, data_root, tmp_path):
    """Replays are added 6 and 12 days later: the first is dropped, the second counts as a new order."""
    rows = payments.payment_messages(spark, os.path.join(data_root, "sf0.001"))
    later = [rows.withColumns({"ingest_ts": F.timestamp_add("DAY", F.lit(d), "ingest_ts"), "offset": F.col("offset") + d * 10**6}) for d in (6, 12)]
    rows = rows.unionByName(later[0]).unionByName(later[1]).select("partition", "offset", "ingest_ts", "value")
    expected, replays = plain_totals(spark, rows)
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    ordered = rows.orderBy("ingest_ts", "partition", "offset").toPandas()
    size = len(ordered) // 4 + 1
    for i in range(4):
        part = spark.createDataFrame(ordered[i * size : (i + 1) * size], MESSAGE_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "payment_messages.parquet"))
        stream = stream_table(spark, str(tmp_path), "payment_messages", MESSAGE_SCHEMA, 1)
        settlement.run_settlement(stream, payments.SALE_DAY, output, checkpoint).awaitTermination()
    assert rows_of(settlement.read_totals(spark, output)) == expected
    assert spark.read.parquet(f"{output}/replays").agg(F.sum("replays")).first()[0] == replays > 0


@pytest.mark.parametrize("k", [1000, 7])
def test_inboxes_in_batches_with_a_restart(spark, folder, tmp_path, k):
    """Posts and actions come mixed, in an order unlike that of their times; short inboxes fill up again after unfollows."""
    expected = sql_rows(duck(folder), feed.LIVE_INBOX_STREAM_SQL.replace("rank <= 1000", f"rank <= {k}"))
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    tables = {"feed_posts": (feed.feed_posts(spark, folder), inbox.POSTS), "follow_actions": (feed.follow_actions(spark, folder), inbox.ACTIONS)}
    for i in range(2):  # the second half arrives after the first run has stopped
        streams = []
        for name, (rows, schema) in tables.items():
            part = rows.where(F.pmod(F.xxhash64("ts"), F.lit(2)) == i)
            part.repartition(2).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
            streams.append(stream_table(spark, str(tmp_path), name, schema, 1))
        inbox.run_inboxes(*streams, output, checkpoint, k).awaitTermination()
    assert rows_of(inbox.read_inboxes(spark, output)) == expected


def test_orders_are_judged_without_a_python_call_each(spark):
    """Made-up orders; `a` was counted before, so its first message is a replay and its second is not."""
    day = 86_400 * 10**6
    rows = [("a", 7 * day, 0, 1, "s"), ("a", 8 * day, 0, 2, "s"), ("b", 0, 0, 3, "t"), ("b", 0, 0, 4, "t")]
    orders = spark.createDataFrame(rows, "order_id string, at long, partition int, offset long, shop_id string")
    judged = settlement.judged_orders(orders, spark.createDataFrame([("a", 0), ("c", 5)], settlement.KNOWN))
    got = {r.order_id: (r.last, [m.offset for m in r.counted], r.replays) for r in judged.collect()}
    assert got == {"a": (8 * day, [2], 1), "b": (0, [3], 1), "c": (5, [], 0)}
    assert "Python" not in judged._jdf.queryExecution().toString() and "Pandas" not in judged._jdf.queryExecution().toString()


def test_visits_of_many_pairs_at_once():
    found = pa.array([[7300, 0, 3600], [7201], [], [3601, 0]], pa.list_(pa.int64()))
    first, last, sizes = (part.to_pylist() for part in visits.visits_of(found, 3600))
    assert first == [[0, 7300], [7201], [], [0, 3601]]
    assert last == [[3600, 7300], [7201], [], [0, 3601]]
    assert sizes == [[2, 1], [1], [], [1, 1]]
