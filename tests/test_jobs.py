"""Jobs on small inputs made up for the tests, with answers worked out by hand or by plain Python."""

from __future__ import annotations

import datetime
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import feed, graph, mobility
from millrace.operators import text as textops
from millrace.plans import payments, text, text_files
from millrace.sources.lines import read_text_folders, write_text_folders

from .compare import duck, rows_of, sql_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def post_files(spark, folder, tmp_path):
    write_text_folders(text.post_lines(spark, folder), str(tmp_path / "files"), ["line_no"])
    return read_text_folders(spark, str(tmp_path / "files"))


def test_text_folders_keep_every_line(spark, folder, post_files):
    assert rows_of(post_files) == rows_of(text.post_lines(spark, folder).select("file_name", "value"))


def test_term_count_with_dictionary(spark, folder, post_files, tmp_path):
    output = str(tmp_path / "counts")
    text_files.run_term_count_job(post_files, output, text.USER_DICTIONARY)
    assert rows_of(text_files.read_term_counts(spark, output)) == sql_rows(duck(folder), text.TERM_COUNT_DICTIONARY_SQL)


def test_index_blocks_with_dictionary(spark, folder, post_files, tmp_path):
    output = str(tmp_path / "index")
    text_files.run_index_blocks_job(post_files, output, text.USER_DICTIONARY)
    got = rows_of(text_files.read_index_blocks(spark, output))
    assert got == sql_rows(duck(folder), text.INDEX_BLOCKS_DICTIONARY_SQL)


def test_long_posting_lists_are_numbered(spark):
    rows = spark.range(250).select(F.format_string("f%03d", "id").alias("file_name"), F.lit("same same").alias("value"))
    blocks = textops.inverted_index_blocks(textops.inverted_index_flat(rows)).orderBy("block").collect()
    assert [(b.block, len(b.postings)) for b in blocks] == [(1, 100), (2, 100), (3, 50)]
    assert [p.file_name for b in blocks for p in b.postings] == [f"f{i:03d}" for i in range(250)]
    assert {p.n for b in blocks for p in b.postings} == {2}


@pytest.mark.parametrize("k", [1, 3, 10, 1000])
def test_timelines_equal_a_plain_join(spark, k):
    rng = random.Random(k)
    posts = [(a, p, datetime.datetime(2020, 1, 1, rng.randrange(24), rng.randrange(3)), "") for a in range(12) for p in range(rng.choice([1, 5, 40]))]
    follows = sorted({(rng.randrange(8), rng.randrange(14)) for _ in range(50)})
    got = feed.home_timeline(
        spark.createDataFrame(posts, "author_id long, post_id long, ts timestamp, text string"),
        spark.createDataFrame(follows, "user_id long, followee_id long"),
        k,
    )
    expected = []
    for user in {u for u, _ in follows}:
        seen = sorted(((ts, p, a) for a, p, ts, _ in posts if (user, a) in follows), reverse=True)[:k]
        expected += [(user, i + 1, a, p) for i, (_, p, a) in enumerate(seen)]
    assert sorted((r.user_id, r["rank"], r.author_id, r.post_id) for r in got.collect()) == sorted(expected)


def test_influence_solves_its_equations(spark):
    rng = random.Random(5)
    # Account 0 is followed by most; accounts from 40 on follow nobody.
    follows = sorted({(u, rng.choice([0, rng.randrange(50)])) for u in range(40) for _ in range(4)} | {(3, 3)})
    got = {r.account_id: r.score for r in feed.influence(spark.createDataFrame(follows, "user_id long, followee_id long")).collect()}
    ids = sorted({x for pair in follows for x in pair})
    place, n = {a: i for i, a in enumerate(ids)}, len(ids)
    share = np.zeros((n, n))
    for u in ids:
        followed = [f for x, f in follows if x == u]
        for f in followed or ids:
            share[place[f], place[u]] += 1 / len(followed or ids)
    exact = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15))
    assert sorted(got) == ids
    assert np.allclose([got[a] for a in ids], exact, rtol=1e-4)


def test_influence_of_nobody(spark):
    assert feed.influence(spark.createDataFrame([], "user_id long, followee_id long")).count() == 0


def test_separation_degrees(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("a", "c"), ("d", "d"), ("x", "y"), ("b", "a")]
    nbrs = graph.neighbours(spark.createDataFrame(edges, "src string, dst string"))
    got = {(r.node, r.landmark): r.degree for r in graph.separation_degrees(nbrs, ["a", "y", "missing"]).collect()}
    assert got == {("a", "a"): 0, ("b", "a"): 1, ("c", "a"): 1, ("d", "a"): 2, ("y", "y"): 0, ("x", "y"): 1}


def test_settlement_counts_replays_once(spark):
    def message(order, paid, shop="s1"):
        return '{"orderId":%s,"shopId":"%s","payPrice":%d,"num":2,"createOrderTime":"Nov 11, 2015 1:05:36 PM"}' % (order, shop, paid)

    at = datetime.datetime(2015, 11, 11, 14)
    later = at + datetime.timedelta(hours=1)
    rows = [
        (0, 5, later, message('"o1"', 99)),
        (1, 1, at, message('"o1"', 10)),
        (0, 6, at, message('"o2"', 5)),
        (0, 7, at, message("null", 7)),
        (0, 8, at, message('""', 7)),
        (0, 9, at, "not json"),
    ]
    topic = spark.createDataFrame(rows, "partition int, offset long, ingest_ts timestamp, value string")
    settled, counts = payments.run_shop_settlement(topic)
    assert [tuple(r) for r in settled.collect()] == [("s1", datetime.date(2015, 11, 11), 2, 4, 15)]
    assert counts == {"messages": 6, "undecodable": 1, "without_order": 2, "replays": 1}


def test_commuter_flows(spark):
    # One subscriber sleeps at A (two cells tie) and works at W; another is seen at night only.
    stays = spark.createDataFrame(
        [("1", "B", "00-09", 600), ("1", "A", "00-09", 600), ("1", "W", "09-17", 60), ("1", "V", "09-17", 4000), ("2", "A", "00-09", 5), ("3", "Z", "17-24", 5)],
        "imsi string, location string, slot string, gap_seconds long",
    )
    assert rows_of(mobility.commuter_flows(stays, "00-09", "09-17")) == sorted([("A", "W", 1), ("A", None, 1)], key=repr)
