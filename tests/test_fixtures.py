"""Small hand-built inputs with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.operators import aggregates, feed, graph, ingest, mobility, records, text
from millrace.plans.temperature import hottest_days, rank_readings
from millrace.operators.ranking import peak_per_group
from millrace.sources.lines import read_lines
from millrace.streaming.payments import sale_day_totals
from millrace.streaming.words import running_word_count


def lines(spark, values, file_name="f.txt"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_posts_tf_idf(spark):
    posts = lines(spark, ["p1\ttea tea milk", "p2\ttea rice", "p3\ttea milk soup", "p4\trice\tignored", "p5\t!!!", "p6\t"])
    checked = ingest.ingest_posts(posts)
    reasons = {r.line_no: r.reject_reason for r in checked.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: None, 6: "missing_field"}
    docs = ingest.accepted(checked)
    assert text.corpus_size(docs).first().n_docs == 5
    weights = {(r.doc_id, r.term): (r.tf, r.df, round(r.weight, 5)) for r in text.tf_idf(docs).collect()}
    assert weights == {
        ("p1", "milk"): (1, 2, 0.91629),
        ("p1", "tea"): (2, 3, 1.02165),
        ("p2", "rice"): (1, 2, 0.91629),
        ("p2", "tea"): (1, 3, 0.51083),
        ("p3", "milk"): (1, 2, 0.91629),
        ("p3", "soup"): (1, 1, 1.60944),
        ("p3", "tea"): (1, 3, 0.51083),
        ("p4", "rice"): (1, 2, 0.91629),
    }
    integer = {(r.doc_id, r.term): round(r.weight, 5) for r in text.tf_idf(docs, integer_ratio=True).collect()}
    assert integer[("p1", "tea")] == 0 and integer[("p3", "soup")] == 1.60944 and integer[("p1", "milk")] == 0.69315
    vectors = {r.doc_id: r.vector for r in text.vector_text(text.document_vectors(text.tf_idf(docs))).collect()}
    assert vectors["p1"] == "milk:0.91629\ttea:1.02165"
    assert "p5" not in vectors


def test_posts_trimming_and_odd_lines(spark):
    # Made-up dirty lines: surrounding spaces, a trailing CR, an empty id, no tab.
    posts = lines(spark, ["  d1 \t Hello World \r", "\tno id", "no tab at all", "d2\t\t", "d3\tx\textra"])
    got = [(r.doc_id, r.text, r.reject_reason) for r in ingest.ingest_posts(posts).orderBy("line_no").collect()]
    assert got == [
        ("d1", "Hello World", None),
        (None, None, "missing_field"),
        (None, None, "missing_field"),
        (None, None, "missing_field"),
        ("d3", "x", None),
    ]


def test_text_files(spark, tmp_path):
    (tmp_path / "one.txt").write_text("Aa b b\n", encoding="utf-8")
    (tmp_path / "two.txt").write_text("aa\n", encoding="utf-8")
    raw = read_lines(spark, str(tmp_path))
    assert as_dict(text.char_count(raw), "char", "n") == {"A": 1, "a": 3, "b": 2, " ": 2}
    assert as_dict(text.word_count(raw), "word", "n") == {"Aa": 1, "aa": 1, "b": 2}
    index = {r.term: [tuple(p) for p in r.postings] for r in text.inverted_index(raw).collect()}
    assert index == {"aa": [("one.txt", 1), ("two.txt", 1)], "b": [("one.txt", 2)]}


@pytest.mark.parametrize(
    "value,dictionary,expected",
    [
        ("我买绿茶杯 X2", ["绿茶", "绿茶杯"], ["我", "买", "绿茶杯", "x2"]),
        ("我买绿茶杯 X2", None, ["我买绿茶杯", "x2"]),
        ("白云山水画x2", ["白云", "白云山", "山水", "山水画", "天地"], ["白云山", "水", "画", "x2"]),
        ("ab天地", ["天地"], ["ab", "天地"]),
        ("ΟΔΟΣ İstanbul ΣΑΣ2 Σ", None, ["οδος", "i̇stanbul", "σας2", "σ"]),
        ("!!!", None, []),
    ],
)
def test_segmentation(spark, value, dictionary, expected):
    df = spark.createDataFrame([(value,)], "text string")
    assert text.segment(df, dictionary=dictionary).first().terms == expected


def test_edges(spark):
    cases = {
        "path": (["a b", "b c", "c d", "e d", "e f"], ["ac", "ca", "bd", "db", "ce", "ec", "df", "fd"]),
        "triangle": (["a b", "b c", "c a"], ["ab", "ba", "ac", "ca", "bc", "cb"]),
        "square": (["a b", "b c", "c d", "d a"], ["ac", "ca", "bd", "db"] * 2),
        "repeated": (["a b", "a b", "b a"], []),
        "self loop": (["a a", "a b"], ["ab", "ba"]),
    }
    for name, (edge_lines, pairs) in cases.items():
        edges = ingest.accepted(ingest.ingest_edges(lines(spark, edge_lines)))
        got = sorted(r.a + r.b for r in graph.second_degree(graph.neighbours(edges)).collect())
        assert got == sorted(pairs), name


def test_edge_parsing(spark):
    # Made-up malformed friendship lines.
    df = lines(spark, ["a\tb", "a  b", "A b c", "solo", ""])
    got = [(r.src, r.dst, r.reject_reason) for r in ingest.ingest_edges(df).orderBy("line_no").collect()]
    assert got == [
        (None, None, "missing_field"),
        (None, None, "missing_field"),
        ("A", "b", None),
        (None, None, "missing_field"),
        (None, None, "missing_field"),
    ]


def test_mutual_friends(spark):
    edges = ingest.accepted(ingest.ingest_edges(lines(spark, ["a b", "b c", "c d", "d a", "a c"])))
    got = {(r.a, r.b): r.mutual for r in graph.mutual_friend_counts(graph.neighbours(edges)).collect()}
    assert got == {("b", "d"): 2}


READINGS = [
    "2001-07-01 12:00:00\t30°C",
    "2001-07-01 15:00:00\t33°C",
    "2001-08-02 12:00:00\t33°C",
    "2001-03-05 12:00:00\t9°C",
    "2002-01-10 06:00:00\t-4°C",
    "yesterday\t20°C",
    "2002-02-01 06:00:00\twarm",
    "2002-02-30 06:00:00\t1°C",
    "2002-02-01 24:00:00\t1°C",
    "2002-02-01 06:00:00\t+7°C",
    "2002-02-01 06:00:00\t31 °C",
    "2002-02-01 06:00:00\t75°F",
    "no tab",
]


def test_readings(spark):
    checked = ingest.ingest_readings(lines(spark, READINGS))
    reasons = [r.reject_reason for r in checked.orderBy("line_no").collect()]
    assert reasons == [None] * 5 + ["bad_time", "bad_number", "bad_time", "bad_time", None, "bad_number", "bad_number", "missing_field"]
    accepted = ingest.accepted(checked)
    ranked = rank_readings(accepted).where("year = 2001").orderBy("rank").collect()
    assert [(r.temperature, r.ts.month) for r in ranked] == [(33, 7), (33, 8), (30, 7), (9, 3)]
    peaks = {r.year: (r.ts, r.temperature) for r in peak_per_group(accepted, ["year"], [-F.col("temperature"), F.col("ts")], ["ts", "temperature"]).collect()}
    assert peaks[2001] == (dt.datetime(2001, 7, 1, 15, 0), 33)
    assert peaks[2002] == (dt.datetime(2002, 2, 1, 6, 0), 7)
    top = hottest_days(accepted, 3).where("year = 2001").orderBy("rank").collect()
    assert [(r.day, r.max_temperature) for r in top] == [
        (dt.date(2001, 7, 1), 33),
        (dt.date(2001, 8, 2), 33),
        (dt.date(2001, 3, 5), 9),
    ]


def test_traffic_totals_exceed_32_bits(spark):
    values = [
        "1000\t5550101\tap1\t192.0.2.1\texample.org\t\t2\t3\t100\t2000000000\t200",
        "2000\t5550101\tap1\t192.0.2.1\t\t\t5\t7\t50\t2000000000\t200",
        "3000\t5550102\tap2\t192.0.2.2\t\t\t1\t0\t60\t0\t200",
        "4000\t5550103",
        "5000\t5550104\tap2\t192.0.2.2\t\t\t1e3\t0\t60\t0\t200",
        "6000\t 5550101\tap2\t192.0.2.2\t\t\t1\t0\t1\t0\t200",
    ]
    checked = ingest.ingest_traffic(lines(spark, values))
    assert [r.reject_reason for r in checked.orderBy("line_no").collect()] == [None, None, None, "missing_field", "bad_number", None]
    totals = {r.phone: tuple(r)[1:] for r in aggregates.traffic_totals(ingest.accepted(checked)).collect()}
    assert totals == {"5550101": (7, 10, 150, 4000000000), "5550102": (1, 0, 60, 0), " 5550101": (1, 0, 1, 0)}


def sighting_lines(spark):
    pos = [
        "u1\tx\tx\tA\t2020-05-01 08:00:00",
        "u1\tx\tx\tA\t2020-05-01 08:50:00",
        "u1\tx\tx\tA\t2020-05-01 09:00:00",
        "u1\tx\tx\tC\t2020-05-01 11:01:00",
        "u1\tx\tx\tC\t2020-05-01 16:30:00",
        "u2\tx\tx\tA\t2020-05-01 23:30:00",
    ]
    net = [
        "u1\tx\tB\t2020-05-01 08:20:00",
        "u1\tx\tB\t2020-05-01 10:00:00",
        "u2\tx\tB\t2020-05-01 23:30:00",
        "u2\tx\tB\t2020-05-02 00:10:00",
        "u2\tx\tB\tnoon",
    ]
    return lines(spark, pos, "pos1.txt").unionByName(lines(spark, net, "net1.txt"))


def test_dwell_time(spark):
    checked = ingest.ingest_sightings(sighting_lines(spark))
    rejects = {r.reject_reason: r.n for r in mobility.day_rejects(checked, "2020-05-01").collect()}
    assert rejects == {"bad_time": 1, "out_of_period": 1}
    day = mobility.keep_day(ingest.accepted(checked), "2020-05-01")
    dwell = {(r.imsi, r.slot, r.location): r.minutes for r in mobility.dwell_time(mobility.stay_intervals(day)).collect()}
    assert dwell == {
        ("u1", "00-09", "A"): 30.0,
        ("u1", "00-09", "B"): 30.0,
        ("u1", "09-17", "A"): 60.0,
        ("u1", "09-17", "C"): 30.0,
        ("u2", "17-24", "B"): 30.0,
    }


def test_unknown_sighting_feed_fails(spark):
    bad = lines(spark, ["u1\tx\tB\t2020-05-01 08:20:00"], "other.txt")
    with pytest.raises(Exception, match="unknown sighting feed"):
        ingest.ingest_sightings(bad).collect()


PAYMENTS = [
    '{"orderId":"o1","createOrderTime":"Nov 11, 2015 12:00:00 AM","productPrice":100,"promotionPrice":80,"payPrice":70,"num":3}',
    '{"orderId":"o2","createOrderTime":"Nov 11, 2015 11:59:59 PM","productPrice":50,"payPrice":45}',
    '{"orderId":"o3","createOrderTime":"Nov 12, 2015 12:00:00 AM","productPrice":9,"promotionPrice":9,"payPrice":9}',
    "{oops",
]


def messages(spark, values):
    rows = [(0, i, dt.datetime(2015, 11, 11), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, ingest_ts timestamp, value string")


def test_payment_totals(spark):
    totals = sale_day_totals(messages(spark, PAYMENTS), "2015-11-11").first()
    assert tuple(totals)[:5] == (2, 150, 80, 115, 2) and totals.rejectedMessages == 1
    again = sale_day_totals(messages(spark, PAYMENTS + PAYMENTS[:1]), "2015-11-11").first()
    assert tuple(again)[:5] == (3, 250, 160, 185, 3)
    empty = sale_day_totals(messages(spark, PAYMENTS), "2015-11-20").first()
    assert tuple(empty)[:5] == (0, 0, 0, 0, 0)


def test_payment_decoding_rules(spark):
    # Made-up messages covering each decoding rule.
    values = [
        '{"orderId":"a","payPrice":"21648","num":2}',
        '{"orderId":"b","payPrice":1.5}',
        '{"orderId":7}',
        '{"orderId":"c","createOrderTime":"Nov 31, 2015 1:00:00 PM"}',
        '{"orderId":"d","createOrderTime":"2015-11-11 10:00:00"}',
        '{"orderId":null,"shopName":"x","extra":{"k":1}}',
        "null",
        "[]",
        "",
        None,
        '{"num":3000000000}',
    ]
    got = [(r.order_id, r.pay_price, r.num, r.reject_reason) for r in ingest.ingest_payments(messages(spark, values)).orderBy("offset").collect()]
    assert got == [
        ("a", 21648, 2, None),
        (None, None, None, "bad_json"),
        (None, None, None, "bad_json"),
        (None, None, None, "bad_json"),
        (None, None, None, "bad_json"),
        (None, 0, 0, None),
        (None, None, None, "bad_json"),
        (None, None, None, "bad_json"),
        (None, None, None, "bad_json"),
        (None, None, None, "bad_json"),
        (None, None, None, "bad_json"),
    ]


def test_running_word_count_batches(spark):
    first = messages(spark, ["Red  fox red"])
    assert as_dict(running_word_count(first), "word", "n") == {"red": 2, "fox": 1}
    both = messages(spark, ["Red  fox red", "fox fox."])
    assert as_dict(running_word_count(both), "word", "n") == {"red": 2, "fox": 2, "fox.": 1}


def test_call_cells(spark):
    cells = spark.createDataFrame(
        [
            ("7_100", "cf1", "dest", 1, "5550101"),
            ("7_100", "cf1", "type", 1, "1"),
            ("7_100", "cf1", "type", 2, "2"),
            ("7_1000", "cf1", "type", 1, "1"),
            ("7_200", "cf1", "type", 1, "1"),
        ],
        "row_key string, family string, qualifier string, version bigint, value string",
    )
    latest = {r.row_key: (r.dest, r.type, r.time) for r in records.latest_values(cells).collect()}
    assert latest["7_100"] == ("5550101", "2", None)
    scanned = sorted(r.row_key for r in records.latest_values(records.key_range(cells, "7_100", "7_200")).collect())
    assert scanned == ["7_100", "7_1000"]
    kept = records.retain_versions(cells, 1)
    assert kept.count() == 4 and kept.where("qualifier = 'type' AND row_key = '7_100'").first().version == 2


def test_call_loading(spark, tmp_path):
    calls = spark.createDataFrame(
        [
            (1, "7", "555", "1", "2017-2-5 9:03:04", dt.datetime(2017, 2, 5, 9, 4, 0, 999999)),
            (2, "7", None, "2", "2017-2-5 9:03:04", dt.datetime(2017, 2, 6)),
            (3, "7", "556", None, "2017-2-30 9:03:04", dt.datetime(2017, 2, 6)),
            (4, "8", "557", "3", "2017-02-05 09:03:04", dt.datetime(2017, 2, 6)),
        ],
        "call_id bigint, number string, dest string, call_type string, call_time string, logged_at timestamp",
    )
    cells = records.call_cells(calls)
    key = "7_" + str(int(dt.datetime(2017, 2, 5, 9, 3, 4, tzinfo=dt.timezone.utc).timestamp() * 1000))
    got = sorted((r.row_key, r.qualifier, r.version, r.value) for r in cells.collect() if r.row_key == key)
    first = int(dt.datetime(2017, 2, 5, 9, 4, 0, 999000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    second = int(dt.datetime(2017, 2, 6, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got == [
        (key, "dest", first, "555"),
        (key, "time", first, "2017-2-5"),
        (key, "time", second, "2017-2-5"),
        (key, "type", first, "1"),
        (key, "type", second, "2"),
    ]
    assert records.call_time_rejects(calls).first().rejected == 1
    path = str(tmp_path / "store")
    records.put_cells(cells, path, "errorifexists")
    records.append_cells(spark, cells, path)
    assert spark.read.parquet(path).count() == cells.count()


def test_feed(spark):

    def ts(second):
        return dt.datetime(2017, 1, 1, 0, 0, second)

    posts = spark.createDataFrame(
        [(1, "b", ts(10), "x"), (2, "c", ts(20), None), (3, "b", ts(30), "y"), (4, "d", ts(40), "z")],
        "post_id bigint, author_id string, ts timestamp, text string",
    )
    actions = spark.createDataFrame(
        [("a", "b", "follow", ts(1), 1), ("a", "c", "follow", ts(2), 2), ("a", "d", "follow", ts(3), 3), ("a", "d", "unfollow", ts(4), 4), ("a", "e", None, ts(5), 5)],
        "user_id string, followee_id string, action string, ts timestamp, seq bigint",
    )
    follows = feed.following(actions)
    assert sorted(tuple(r) for r in follows.collect()) == [("a", "b"), ("a", "c")]
    assert sorted(tuple(r) for r in feed.followers(follows).collect()) == [("b", "a"), ("c", "a")]
    own = feed.own_posts(feed.latest_posts(posts)).where("author_id = 'b'").orderBy("rank").collect()
    assert [r.post_id for r in own] == [3, 1]
    timeline = feed.home_timeline(feed.latest_posts(posts), follows, k=2)
    assert [r.post_id for r in timeline.orderBy("rank").collect()] == [3, 2]
    new = spark.createDataFrame([(5, "c", ts(50), "n")], "post_id bigint, author_id string, ts timestamp, text string")
    updated = feed.update_inbox(timeline, feed.latest_posts(new), follows, k=2)
    assert [r.post_id for r in updated.orderBy("rank").collect()] == [5, 3]
    again = feed.update_inbox(updated, feed.latest_posts(new), follows, k=2)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in updated.collect())


def test_publish_posts_newest_wins(spark):
    t = dt.datetime(2017, 1, 1)
    stored = spark.createDataFrame([(1, 9, t, "old"), (2, 9, t, None)], "post_id bigint, author_id bigint, ts timestamp, text string")
    new = spark.createDataFrame(
        [(1, 9, t + dt.timedelta(seconds=1), "new"), (2, 9, t, "b"), (2, 9, t, "a"), (2, 9, t, "b")],
        "post_id bigint, author_id bigint, ts timestamp, text string",
    )
    merged = feed.publish_posts(stored, new)
    assert {r.post_id: r.text for r in merged.collect()} == {1: "new", 2: "b"}
    assert sorted(map(tuple, feed.publish_posts(merged, new).collect())) == sorted(map(tuple, merged.collect()))


def test_selected_keys_and_authors(spark):
    cells = spark.createDataFrame(
        [("7_100", "cf1", "dest", 1, "a"), ("7_200", "cf1", "dest", 1, "b")],
        "row_key string, family string, qualifier string, version bigint, value string",
    )
    keys = spark.createDataFrame([("7_200",), ("7_999",)], "row_key string")
    assert [tuple(r) for r in records.latest_values(cells, keys=keys).collect()] == [("7_200", "b", None, None)]
    posts = spark.createDataFrame(
        [(1, 1, dt.datetime(2017, 1, 1), "x"), (2, 2, dt.datetime(2017, 1, 2), "y"), (3, 1, dt.datetime(2017, 1, 3), "z")],
        "post_id bigint, author_id bigint, ts timestamp, text string",
    )
    users = spark.createDataFrame([(1,)], "author_id bigint")
    assert [(r.post_id, r.rank) for r in feed.own_posts(posts, users).orderBy("rank").collect()] == [(3, 1), (1, 2)]


def test_read_messages_from_folder(spark, tmp_path):
    from millrace.sources.messages import read_messages

    folder = str(tmp_path / "topic")
    messages(spark, PAYMENTS).write.parquet(folder)
    stream = read_messages(spark, "parquet", {"path": folder})
    assert stream.isStreaming and stream.columns == ["partition", "offset", "ingest_ts", "value"]
    with pytest.raises(ValueError):
        read_messages(spark, "socket", {})


def test_writers_never_delete_existing_output(spark, tmp_path):
    from millrace.sources.sinks import write_delimited

    df = spark.createDataFrame([("a", 1)], "k string, n bigint")
    with pytest.raises(ValueError):
        write_delimited(df, str(tmp_path / "out"), mode="overwrite")
    with pytest.raises(ValueError):
        records.put_cells(spark.createDataFrame([], "row_key string, family string, qualifier string, version bigint, value string"), str(tmp_path / "cells"), "overwrite")
