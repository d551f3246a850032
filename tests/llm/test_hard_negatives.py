"""Hard negatives against scores worked out in plain Python."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import hard_negatives as hn
from millrace.llm import queries

from ..compare import rows_of


def plain(rows, is_anchor, positives=5, negatives=5):
    """Every pair scored one by one, as the definition says."""

    def usable(vector):
        return vector is not None and all(x is not None and math.isfinite(x) for x in vector)

    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and usable(v)]
    width = max((len(v) for _, _, v in rows), default=0)
    values = np.array([v + [0] * (width - len(v)) for _, _, v in rows], object).reshape(len(rows), width)
    out = []
    for at, (anchor, label, _) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scores = values @ values[at]
        ranked = sorted((-s, i, kind) for s, (i, kind, _) in zip(scores, rows) if i != anchor)
        for high, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [r for r in ranked if r[2] != label and 80 * -high <= 100 * -r[0] <= 100 * -high][:negatives]
            out += [(anchor, positive, rank, i, -high, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(hn, "CANDIDATES", 40)
    monkeypatch.setattr(hn, "ANCHORS", 3)


def test_against_plain_scores(spark, small_blocks):
    rng = random.Random(1)
    shapes = [[rng.gauss(0, 1) for _ in range(11)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [x + rng.choice([0, 0, 0.1]) for x in rng.choice(shapes)]) for i in range(300)]
    rows += [(300, None, [1.0]), (301, 1, None), (302, 1, [1.0, None]), (303, 1, [float("nan")]), (304, 1, [float("inf")])]
    rows += [(305, 2, []), (310, 2, [9.0]), (320, 0, [-1.0] * 20), (330, 1, [0.0] * 11), (-10, 1, [3e4] * 11)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    table = table.withColumns({"id": F.lit("x"), "slot": F.lit(1), "bounds": F.lit(None), "vector": F.lit(0)})
    expected = plain(rows, lambda i: i % 10 == 0)
    assert rows_of(hn.mine(table, F.col("vec_id") % 10 == 0)) == sorted(expected, key=repr)
    assert len(expected) > 200


def test_empty_and_single(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert hn.mine(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    assert hn.mine(spark.createDataFrame([(1, 1, [1.0])], schema), F.lit(True)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    moved = [(i, label if i % 7 or label is None else (label + 1) % 10, v) for i, label, v in rows]
    assert rows_of(queries.hard_negatives(spark, path)) == sorted(plain(moved, lambda i: i % 100 == 0), key=repr)
