"""The corpus pipeline's stages on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

# The last columns are named like those that stages add for their own use.
SCHEMA = "doc_id long, text string, source string, _toxicity string, _repeat string, size long, component_id long"
ODD = {0: None, 1: "", 2: " \t", 3: "word " * 30_000}
TOXIC = range(10, 130, 4)


def a_text(draw):
    return ["w%d" % draw.randrange(2_000) for _ in range(60)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    texts = dict(ODD)
    for i in range(10, 130):
        words = a_text(draw)
        if i in TOXIC:
            words[5] = words[40] = "nasty"
        texts[i] = " ".join(words)
    texts[200], texts[201] = texts[11], texts[11].upper()
    texts[202] = texts[12] + " more"
    return [(i, t, None if i % 7 == 0 else "s%d" % (i % 3), "a", "b", 1, i) for i, t in texts.items()]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in range(10, 130)] + [(0, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


@pytest.mark.parametrize(
    "name, gone",
    [("toxicity", set(TOXIC)), ("exact_dedup", {0, 11, 200}), ("ngram_jaccard_join", {200, 201, 202})],
)
def test_filters_drop_only_what_they_should(spark, rows, folder, name, gone):
    """Null and empty texts are equal; of equal texts the largest id stays, of similar ones the smallest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(name)(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in rows if r[0] not in gone)


def test_mix_repeats_whole_documents(spark, rows, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = stage("source_mixing")(spark, docs, folder)
    assert mixed.columns == docs.columns
    times = Counter(map(tuple, mixed.collect()))
    assert set(times) <= set(rows) and max(times.values()) == 2


def test_whole_run_packs_clean_documents_once_filtered(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and not {r.doc_id for r in packed} & (set(TOXIC) | {11, 200, 202})
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_accept_no_documents(spark, folder, name):
    none = spark.createDataFrame([], SCHEMA)
    assert stage(name)(spark, none, folder).isEmpty()
