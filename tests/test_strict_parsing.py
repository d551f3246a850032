"""Inputs that look almost right, and topics stored in several files. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.functions.numbers import strict_int, strict_long
from millrace.functions.text import space_words
from millrace.operators import ingest
from millrace.plans import payments, temperature


def test_numbers_with_a_line_end_are_rejected(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("+7",)], "v string")
    got = rows.select(strict_long(F.col("v")).alias("a"), strict_int(F.col("v")).alias("b")).collect()
    assert [tuple(r) for r in got] == [(12, 12), (None, None), (None, None), (7, 7)]


def test_text_after_a_json_object_is_rejected(spark):
    values = ['{"orderId":"a"}', '{"orderId":"a"} junk', '{"orderId":"a"}{"orderId":"b"}', '{"orderId":"a"}, {}', "[]", None]
    messages = [(0, i, v) for i, v in enumerate(values)]
    rows = spark.createDataFrame(messages, "partition int, offset long, value string")
    got = ingest.ingest_payments(rows).orderBy("offset").select("reject_reason").collect()
    assert [r[0] for r in got] == [None] + ["bad_json"] * 5


def test_sigma_beside_punctuation(spark):
    rows = spark.createDataFrame([("ΑΣ：Α ΑΣ‘Α ΟΔΟΣ",)], "v string")
    assert rows.select(space_words(F.col("v"))).first()[0] == [w.lower() for w in "ΑΣ：Α ΑΣ‘Α ΟΔΟΣ".split()]


def test_lowest_temperature(spark, tmp_path):
    rows = [("f", 1, "2001-02-03 04:05:06\t-2147483648°C"), ("f", 2, "2001-02-03 04:05:07\t-2147483647°C")]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{tmp_path}/reading_lines.parquet")
    assert temperature.yearly_peak(spark, str(tmp_path)).first()["temperature"] == -2147483647


def test_topic_in_one_file_or_several(spark, data_root, tmp_path):
    one = f"{data_root}/sf0.001"
    spark.read.parquet(f"{one}/payment_messages.parquet").repartition(4).write.parquet(f"{tmp_path}/payment_messages.parquet")
    want = payments.consume_messages(spark, one)
    got = payments.consume_messages(spark, str(tmp_path))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(got.columns)).isEmpty()
