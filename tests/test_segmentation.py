"""Likelihood segmentation against all possible cuts, and visitor sketches against exact counts."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction
from math import prod

import pytest
import regex

from millrace.operators import segmentation
from millrace.plans import sightings, text

from .compare import duck, rows_of

WORDS = ["天地", "地天", "天地天", "山水", "水山"]


def cuts(run, words):
    if not run:
        yield []
    for size in range(1, len(run) + 1):
        if size == 1 or run[:size] in words:
            yield from ([run[:size], *rest] for rest in cuts(run[size:], words))


def expected_terms(rows, words):
    """Terms of every text, by trying every cut of every Han run with exact fractions."""
    parts = [[p.lower() for p in regex.findall(r"[\p{Han}&&[\p{L}\p{N}]]+|[[\p{L}\p{N}]--\p{Han}]+", t, flags=regex.V1)] for t in rows]
    runs = [p for found in parts for p in found if regex.match(r"\p{Han}", p)]
    sizes = {1, *map(len, words)}
    places = Counter(r[i : i + n] for r in runs for n in sizes for i in range(len(r) - n + 1))
    total = sum(map(len, runs))

    def best(run):
        return max(cuts(run, words), key=lambda c: (prod(Fraction(places[w], total) for w in c), [len(w) for w in c]))

    chosen = {run: best(run) for run in set(runs)}
    return [[word for p in found for word in chosen.get(p, [p])] for found in parts]


@pytest.mark.parametrize("seed", range(3))
def test_every_run_is_cut_in_the_likeliest_way(spark, seed):
    rng = random.Random(seed)
    rows = ["".join(rng.choices("天地山水a ,", [6, 6, 3, 3, 1, 1, 1], k=rng.randrange(1, 14))) for _ in range(80)] + ["Ω no Han 12"]
    docs = spark.createDataFrame(enumerate(rows), "id int, text string")
    got = segmentation.segment_by_likelihood(docs, WORDS).orderBy("id").collect()
    assert [r.terms for r in got] == expected_terms(rows, set(WORDS))


def test_equal_cuts_prefer_the_longer_word_first():
    places = {"a": 2, "b": 2, "c": 2, "ab": 1, "bc": 1}
    assert segmentation.likeliest_cut("abc", places, 4, 2) == ["ab", "c"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_posts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    posts = text.accepted_posts(spark, path).collect()
    expected = expected_terms([p.text for p in posts], set(text.USER_DICTIONARY))
    got = text.segment_by_likelihood(spark, path)
    assert rows_of(got) == sorted(((p.file_name, p.line_no, p.doc_id, tuple(t)) for p, t in zip(posts, expected)), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cell_visitors_are_close_to_exact_counts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = duck(path).sql(f"""
        SELECT DATE '2016-01-01' + first, location, count(DISTINCT imsi)
        FROM ({sightings.INGEST_SIGHTINGS_SQL}), (VALUES (3, 9), (0, 30)) days(first, last)
        WHERE CAST(ts AS DATE) BETWEEN DATE '2016-01-01' + first AND DATE '2016-01-01' + last GROUP BY ALL""").fetchall()
    got = {(r.first_day, r.location): r.visitors for r in sightings.cell_visitors(spark, path).collect()}
    assert len(got) == len(exact) > 0
    assert all(abs(got[day, location] - n) <= 0.05 * n for day, location, n in exact)
