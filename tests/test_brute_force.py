"""Jobs checked against plain-Python versions over the stored tables."""

from __future__ import annotations

import decimal
import os

import pytest
import regex
from pyspark.sql import functions as F

from millrace.operators import ingest
from millrace.operators import text as textops
from millrace.plans import text as textplans
from millrace.plans.payments import decoded_payments, publish_payment_messages
from millrace.sources.lines import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def python_terms(text: str) -> list[str]:
    return [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text)]


def python_dictionary_terms(text: str, words: list[str]) -> list[str]:
    longest = max(map(len, words))
    out = []
    for term in python_terms(text):
        for piece in regex.findall(r"[\p{Han}&&\p{L}]+|[^\p{Han}]+|\p{Han}", term, flags=regex.V1):
            if not regex.fullmatch(r"[\p{Han}&&\p{L}]+", piece, flags=regex.V1):
                out.append(piece)
                continue
            i = 0
            while i < len(piece):
                size = next(n for n in range(min(longest, len(piece) - i), 0, -1) if n == 1 or piece[i : i + n] in words)
                out.append(piece[i : i + size])
                i += size
    return out


def test_terms_match_python_lowercasing(spark, folder):
    rows = textplans.segment_terms(spark, folder).join(
        ingest.accepted(ingest.ingest_posts(read_table(spark, folder, "post_lines"))), ["file_name", "line_no", "doc_id"]
    ).collect()
    assert rows
    for r in rows:
        assert r.terms == python_terms(r.text), r.text


def test_dictionary_segmentation_matches_python(spark, folder):
    posts = ingest.accepted(ingest.ingest_posts(read_table(spark, folder, "post_lines")))
    got = textops.segment(posts, dictionary=textplans.USER_DICTIONARY).collect()
    assert any(len(r.terms) != len(python_terms(r.text)) for r in got)
    for r in got:
        assert r.terms == python_dictionary_terms(r.text, textplans.USER_DICTIONARY), r.text


def test_large_dictionary_matches_python(spark, folder):
    posts = ingest.accepted(ingest.ingest_posts(read_table(spark, folder, "post_lines")))
    # Padding words made up for the test: 10,000 of them, in families that share prefixes.
    padded = textplans.USER_DICTIONARY + [chr(0x4E00 + i) + chr(0x4E00 + i + j) + "丁" for i in range(2000) for j in range(5)]
    got = textops.segment(posts, dictionary=padded)
    assert "EvalPython" not in got._jdf.queryExecution().executedPlan().toString()
    for r in got.collect():
        assert r.terms == python_dictionary_terms(r.text, padded)


def test_longest_match_steps_back_to_a_shorter_word(spark):
    words = ["天地人和", "天地", "人"]
    rows = spark.createDataFrame([("天地人天地人和天",)], "text string")
    assert textops.segment(rows, dictionary=words).first().terms == ["天地", "人", "天地人和", "天"]


def _format(weight: float) -> str:
    text = format(decimal.Decimal(weight).quantize(decimal.Decimal("0.00001"), rounding=decimal.ROUND_HALF_EVEN), ",f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text in ("-0", "") else text


def test_tfidf_job_lines(spark, folder):
    weights = textplans.tf_idf(spark, folder).collect()
    expected: dict[str, list[tuple[str, float]]] = {}
    for r in weights:
        expected.setdefault(r.doc_id, []).append((r.term, r.weight))
    written = {r.doc_id: r.vector for r in textplans.tfidf_job(spark, folder).collect()}
    assert set(written) == set(expected)
    for doc_id, pairs in expected.items():
        line = "\t".join(f"{t}:{_format(w)}" for t, w in sorted(pairs, key=lambda p: p[0].encode("utf-8")))
        assert written[doc_id] == line


def test_words_split_at_single_spaces(spark, folder):
    from millrace.streaming.words import split_words

    msgs = read_table(spark, folder, "sentence_messages")
    got = sorted((r.partition, r.offset, r.word) for r in split_words(msgs).collect())
    want = sorted(
        (r.partition, r.offset, w.lower()) for r in msgs.collect() if r.value is not None for w in r.value.split(" ") if w
    )
    assert got == want


def test_published_payments_decode_back(spark, folder):
    published = publish_payment_messages(spark, folder)
    again = ingest.ingest_payments(published.withColumn("ingest_ts", F.current_timestamp()))
    assert again.where(F.col("reject_reason").isNotNull()).count() == 0
    original = sorted(map(tuple, decoded_payments(spark, folder).collect()))
    round_trip = sorted(map(tuple, ingest.accepted(again).collect()))
    assert round_trip == original


def test_payment_json_escapes(spark):
    from millrace.functions.payments import encode_payment
    from millrace.operators.ingest import PAYMENT_COLUMNS

    # A made-up product name holding every character with a special escape.
    name = "a<b>c&d=e'f\"g\\h\ni\tj\u000bk\u001fl\\u000Bm 金"
    row = {c: None for c in PAYMENT_COLUMNS} | {"product_name": name, "product_price": 1, "promotion_price": 2, "pay_price": 3, "num": 4}
    df = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} {_type(c)}" for c in row))
    text = df.select(encode_payment({c: F.col(c) for c in df.columns}).alias("v")).first().v
    assert text == (
        '{"productName":"a\\u003cb\\u003ec\\u0026d\\u003de\\u0027f\\"g\\\\h\\ni\\tj\\u000bk\\u001fl\\\\u000Bm 金",'
        '"productPrice":1,"promotionPrice":2,"payPrice":3,"num":4}'
    )


def _type(column: str) -> str:
    if column in ("create_order_time", "payment_time"):
        return "timestamp"
    if column == "num":
        return "int"
    if column.endswith("price"):
        return "bigint"
    return "string"


def test_file_inventory_matches_directory_walk(spark, tmp_path):
    from millrace.sources.inventory import file_inventory

    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "top.txt").write_text("x" * 10)
    (tmp_path / "a" / "mid.bin").write_bytes(b"\0" * 300)
    (tmp_path / "a" / "b" / "deep.txt").write_text("hello")
    (tmp_path / "a" / "_hidden.txt").write_text("not listed")
    (tmp_path / "a" / ".dot.txt").write_text("not listed")
    want = {}
    for root, _, files in os.walk(tmp_path):
        for name in files:
            if not name.startswith(("_", ".")):
                path = os.path.join(root, name)
                want[os.path.realpath(path)] = os.path.getsize(path)
    got = {os.path.realpath(r.path.removeprefix("file:")): r.length for r in file_inventory(spark, str(tmp_path)).collect()}
    assert got == want
