"""Streaming jobs give the batch answer however the input is split, and across restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from millrace.sources import counters, messages
from millrace.streaming import payments as pay_stream
from millrace.streaming import words as word_stream

SENTENCES = ["Red  fox red", "fox fox.", "", None, "ΟΔΟΣ  Σ end", "İstanbul red"]
PAYMENTS = [
    '{"orderId":"o1","createOrderTime":"Nov 11, 2015 12:00:00 AM","productPrice":100,"promotionPrice":80,"payPrice":70,"num":3}',
    '{"orderId":"o2","createOrderTime":"Nov 11, 2015 11:59:59 PM","productPrice":50,"payPrice":45}',
    '{"orderId":"o3","createOrderTime":"Nov 12, 2015 12:00:00 AM","productPrice":9,"promotionPrice":9,"payPrice":9}',
    "{oops",
    '{"orderId":"o1","createOrderTime":"Nov 11, 2015 12:00:00 AM","productPrice":100,"promotionPrice":80,"payPrice":70,"num":3}',
    None,
]


def write_part(spark, folder, values, first_offset):
    rows = [(0, first_offset + i, dt.datetime(2015, 11, 11), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, messages.MESSAGE_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture
def dirs(tmp_path):
    return {name: str(tmp_path / name) for name in ("topic", "out", "checkpoint")}


def test_word_counts_survive_restart(spark, dirs):
    write_part(spark, dirs["topic"], SENTENCES[:3], 0)
    stream = messages.topic_stream(spark, dirs["topic"], max_files_per_trigger=1)
    run(word_stream.run_running_word_count(stream, dirs["out"], dirs["checkpoint"]))
    write_part(spark, dirs["topic"], SENTENCES[3:5], 3)
    write_part(spark, dirs["topic"], SENTENCES[5:], 5)
    stream = messages.topic_stream(spark, dirs["topic"], max_files_per_trigger=1)
    run(word_stream.run_running_word_count(stream, dirs["out"], dirs["checkpoint"]))
    got = {r.word: r.n for r in counters.read_latest_rows(spark, dirs["out"], ["word"]).collect()}
    batch = spark.read.parquet(dirs["topic"])
    want = {r.word: r.n for r in word_stream.running_word_count(batch).collect()}
    assert got == want
    assert got["red"] == 3 and got["οδος"] == 1 and got["σ"] == 1 and got["i̇stanbul"] == 1
    assert spark.read.parquet(dirs["out"]).select("batch_id").distinct().count() == 3


def test_sale_totals_survive_restart(spark, dirs):
    write_part(spark, dirs["topic"], PAYMENTS[:2], 0)
    stream = messages.topic_stream(spark, dirs["topic"], max_files_per_trigger=1)
    run(pay_stream.run_sale_day_totals(stream, "2015-11-11", dirs["out"], dirs["checkpoint"]))
    first = {r.name: r.value for r in counters.read_counters(spark, dirs["out"]).collect()}
    assert first["orderTotalNum"] == 2
    write_part(spark, dirs["topic"], PAYMENTS[2:4], 2)
    write_part(spark, dirs["topic"], PAYMENTS[4:], 4)
    stream = messages.topic_stream(spark, dirs["topic"], max_files_per_trigger=1)
    run(pay_stream.run_sale_day_totals(stream, "2015-11-11", dirs["out"], dirs["checkpoint"]))
    got = {r.name: r.value for r in counters.read_counters(spark, dirs["out"]).collect()}
    assert [got[n] for n in pay_stream.SALE_COUNTERS] == [3, 250, 160, 185, 3]
    assert got[pay_stream.REJECT_COUNTER] == 2


def test_consumed_messages_exactly_once(spark, dirs):
    write_part(spark, dirs["topic"], PAYMENTS[:3], 0)
    stream = messages.topic_stream(spark, dirs["topic"], max_files_per_trigger=1)
    run(messages.to_folder(stream, dirs["out"], dirs["checkpoint"]).trigger(availableNow=True).start())
    write_part(spark, dirs["topic"], PAYMENTS[3:], 3)
    stream = messages.topic_stream(spark, dirs["topic"], max_files_per_trigger=1)
    run(messages.to_folder(stream, dirs["out"], dirs["checkpoint"]).trigger(availableNow=True).start())
    got = sorted((r.offset, r.value) for r in spark.read.parquet(dirs["out"]).collect())
    assert got == [(i, v) for i, v in enumerate(PAYMENTS)]


def test_sale_day_filter_stream(spark, dirs):
    write_part(spark, dirs["topic"], PAYMENTS, 0)
    stream = pay_stream.on_sale_day(messages.topic_stream(spark, dirs["topic"]), "2015-11-11")
    run(messages.to_folder(stream, dirs["out"], dirs["checkpoint"]).trigger(availableNow=True).start())
    assert sorted(r.offset for r in spark.read.parquet(dirs["out"]).collect()) == [0, 1, 4]


def test_split_words_stream(spark, dirs):
    write_part(spark, dirs["topic"], SENTENCES, 0)
    stream = word_stream.split_words(messages.topic_stream(spark, dirs["topic"]))
    run(messages.to_folder(stream, dirs["out"], dirs["checkpoint"]).trigger(availableNow=True).start())
    got = sorted((r.offset, r.word) for r in spark.read.parquet(dirs["out"]).collect())
    assert got == sorted(
        [(0, "red"), (0, "fox"), (0, "red"), (1, "fox"), (1, "fox."), (4, "οδος"), (4, "σ"), (4, "end"), (5, "i̇stanbul"), (5, "red")]
    )


def test_word_counts_in_rocksdb_state(spark, dirs):
    from millrace.session import use_rocksdb_state

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    use_rocksdb_state(spark)
    try:
        write_part(spark, dirs["topic"], SENTENCES[:3], 0)
        run(word_stream.run_running_word_count(messages.topic_stream(spark, dirs["topic"]), dirs["out"], dirs["checkpoint"]))
        write_part(spark, dirs["topic"], SENTENCES[3:], 3)
        run(word_stream.run_running_word_count(messages.topic_stream(spark, dirs["topic"]), dirs["out"], dirs["checkpoint"]))
    finally:
        spark.conf.set(key, before)
    got = {r.word: r.n for r in counters.read_latest_rows(spark, dirs["out"], ["word"]).collect()}
    want = {r.word: r.n for r in word_stream.running_word_count(spark.read.parquet(dirs["topic"])).collect()}
    assert got == want


def test_compacted_word_counts_read_the_same(spark, dirs, tmp_path):
    write_part(spark, dirs["topic"], SENTENCES[:3], 0)
    run(word_stream.run_running_word_count(messages.topic_stream(spark, dirs["topic"]), dirs["out"], dirs["checkpoint"]))
    compacted = str(tmp_path / "compacted")
    counters.compact_latest_rows(spark, dirs["out"], ["word"], compacted)
    write_part(spark, dirs["topic"], SENTENCES[3:], 3)
    run(word_stream.run_running_word_count(messages.topic_stream(spark, dirs["topic"]), dirs["out"], dirs["checkpoint"]))
    full = sorted(map(tuple, counters.read_latest_rows(spark, dirs["out"], ["word"]).collect()))
    since = sorted(map(tuple, counters.read_latest_rows(spark, dirs["out"], ["word"], compacted).collect()))
    assert full == since and dict(full)["red"] == 3
