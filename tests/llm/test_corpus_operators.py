"""Corpus operators against plain Python on small rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import embedding_dedup, exact_dedup, jaccard_join, lm_scoring, mixing, packing, quality, queries, sharding, toxicity, url_filter

SCHEMA = "doc_id long, text string, source string, hash string, n long, score string"


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty, blank, very long and repeated texts, with copies changed in a few words."""
    draw = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    out = [None, "", " \t", "one", "One", "a b c d", "A B c d", "x " * 30_000]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.randrange(20, 120))]
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "s%d" % (i % 3), "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("hashed", [exact_dedup.content_hash, lambda body: F.length(body) % 3])
def test_exact_groups_even_when_hashes_collide(docs, texts, hashed):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[fold(text)].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    rows = exact_dedup.duplicate_groups(docs, hashed=hashed).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == want


@pytest.mark.parametrize("group", [512, 4])
def test_jaccard_components(docs, texts, monkeypatch, group):
    monkeypatch.setattr(jaccard_join, "GROUP", group)
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    low = list(range(len(sets)))
    for _ in low:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    low[i] = min(low[i], low[j])
    rows = jaccard_join.similar_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_jaccard_gathers_tokens_only_of_texts_that_can_have_a_link(spark, monkeypatch):
    """Neither copies stored apart nor a longer text that quotes a whole one make a text a candidate."""
    held, stored = [], jaccard_join.stored

    def watched(frame, label):
        out = stored(frame, label)
        if label == "token-candidates":
            held.extend(r.id for r in out.collect())
        return out

    monkeypatch.setattr(jaccard_join, "stored", watched)
    bodies = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(20)]
    bodies += [bodies[0] + " end", " ".join(bodies[1].split()[:20])]
    rows = [(100 * copy + i, body) for copy in range(3) for i, body in enumerate(bodies)]
    apart = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(3, "doc_id")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(apart).collect()}
    assert got == {i: 0 if i % 100 == 20 else i % 100 for i, _ in rows}
    assert sorted(held) == [0, 20]


def test_packing_round_trip(docs, texts):
    whole, fill = defaultdict(bytes), defaultdict(int)
    for r in packing.pack(docs, tokens=256, documents=3).orderBy("sequence_id", "offset").collect():
        assert fill[r.sequence_id] == r.offset
        fill[r.sequence_id] += r.length
        whole[r.doc_id, r.start] = bytes(r.tokens)
    assert max(fill.values()) <= 256
    encode = packing.encoder(packing.default_ranks())
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(whole[k] for k in sorted(whole) if k[0] == i), "<u4")
        assert ids[-1] == 0 and encode.decode(ids[:-1].tolist()) == (text or "")


def test_packed_ids_are_those_of_the_tokenizers_library(spark):
    """Made-up texts with the special token, mixed scripts, and white space of 1.1 million characters."""
    blank = " " * 1_100_000
    odd = ["a <|endoftext|> b<|endoftext|>", "naïve 日本語 العربية 👩‍👩‍👧 x\x1cy\u0085z", blank, f"a{blank}b<|endoftext|>{blank}", "\n" * 70_000 + "."]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(spark.createDataFrame(enumerate(odd), "doc_id long, text string")).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(odd):
        ids = np.frombuffer(b"".join(r.tokens for r in rows if r.doc_id == i), "<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_packing_joins_long_and_short_documents_of_different_files(spark):
    """Documents of 14 and 6 tokens, stored apart, fill sequences of 20 together."""
    parts = [[(n * 1000 + i, "x" + " x" * (n - 2)) for i in range(200)] for n in (14, 6)]
    long, short = (spark.createDataFrame(rows, "doc_id long, text string").coalesce(1) for rows in parts)
    rows = packing.pack(long.union(short), tokens=20).collect()
    assert {r.length for r in rows} == {14, 6}
    assert len({r.sequence_id for r in rows}) <= 210


def test_shards_are_even_and_rebalancing_moves_little(docs):
    sized = docs.select("doc_id", F.lit(10).alias("size"))
    loads = sharding.slot_loads(sized)
    old = sharding.balanced_map(loads, 4)
    new = sharding.rebalanced_map(old, loads, 5)
    used = [sum(loads[s] for s in loads if new[s] == shard) for shard in range(5)]
    assert max(used) - min(used) <= max(loads.values())
    assert sum(old[s] != new[s] for s in loads) <= len(loads) // 4 + 1


def test_one_shard_more_moves_few_documents(spark, tmp_path):
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.shards(spark, str(tmp_path)).collect()
    counts = Counter(r.next_shard for r in rows)
    assert all(r.grown_shard is None for r in rows)
    assert set(counts) == set(range(queries.SHARDS + 1)) and max(counts.values()) - min(counts.values()) <= 10
    assert 0 < sum(r.shard != r.next_shard for r in rows) <= 2 * len(rows) / queries.SHARDS


def test_an_older_map_places_new_records(spark, tmp_path):
    old = spark.range(20).select(F.col("id").alias("doc_id"), F.lit(5).alias("size"))
    sharding.write_map(spark, sharding.balanced_map(sharding.slot_loads(old), 6), f"{tmp_path}/maps", version=1)
    new = spark.range(1_000, 3_000).selectExpr("id AS doc_id", "7 AS size", "'a' AS start", "1 AS place", "2 AS Shard", "3 AS n")
    rows = sharding.place(new, sharding.read_map(spark, f"{tmp_path}/maps", version=1)).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.position)
    assert len(rows) == 2_000 and set(places) == set(range(6))
    assert all(sorted(found) == list(range(len(found))) for found in places.values())
    assert rows[0].start == "a" and rows[0].place == 1


def test_mix_comes_near_its_targets(docs):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.mix(sized, (5.0, 2.0, 1.0)).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in target)


def test_quotas_go_to_the_highest_quotients(spark):
    """A seat at a time to the highest target / (2 * held + 1) gives the same numbers of blocks."""
    targets = {f"s{i}": 100.0 * (i + 1) ** 2 + i for i in range(30)} | {None: 6_400.0}
    rows = spark.createDataFrame([(s, 10**9, t) for s, t in targets.items()], "source string, size long, target double")
    quotas = {r.source: r.quota for r in mixing.with_quotas(rows, 1, 2).collect()}
    held = dict.fromkeys(targets, 0)
    for _ in range(sum(quotas.values())):
        held[max(held, key=lambda s: targets[s] / (2 * held[s] + 1))] += 1
    assert quotas == held


@pytest.mark.parametrize("shards", [1, 7, 16])
def test_no_document_above_twice_its_size(spark, shards):
    """Fifty sources, one of them huge and most of them capped."""
    draw = random.Random(4)
    rows = [(i, "big" if i % 2 else f"s{i % 98:02d}", draw.choice([0, 1, 5, 63, 64, 65, 700])) for i in range(3_000)]
    rows += [(9_000 + i, f"tiny{i}", i) for i in range(5)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("block", F.lit("x"))
    mixed = mixing.mix(frame, (1.0, 9.0, 300.0), shards=shards).collect()
    assert len(mixed) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    open_sources = {s for s in sizes if target[s] < 2 * sizes[s]}
    assert "big" in open_sources and abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-3
    for s in sizes:
        assert abs(taken[s] - target[s]) <= max(2 * min(64, sizes[s] / 16), 1), s
        assert s in open_sources or taken[s] == 2 * sizes[s]


def test_embedding_links(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(20, 16))
    rows = [(i, [float(x) for x in base[i % 20] + draw.normal(0, 0.1, 16)]) for i in range(100)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0]), (104, [None] * 16), (105, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(frame).collect()}
    unit = np.array([v for _, v in [*rows, odd[-1]]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    count = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [got[i].n_links for i in [*range(100), 105]] == count.tolist()
    assert all(got[i].kept and got[i].n_links == 0 for i in range(100, 105))


def test_embedding_links_across_cells(spark):
    """Vectors spread evenly, so that many linked ones lie in different cells."""
    unit = np.random.default_rng(5).normal(size=(600, 4)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(frame).collect()}
    unit = unit.astype(float) / np.linalg.norm(unit.astype(float), axis=1, keepdims=True)
    assert [got[i] for i in range(600)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()


def test_classifiers_on_held_out_rows(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        w = ["word%d" % draw.randrange(300) for _ in range(40)]
        if i % 4 == 0:
            w[draw.randrange(40)] = "nasty"
        rows.append((i, " ".join(w).upper() + "!!" if i % 3 == 0 else " ".join(w), int(i % 4 == 0), int(i % 3 != 0)))
    frame = spark.createDataFrame([*rows, (400, None, None, None), (401, "", 0, 1)], "doc_id long, text string, toxic int, quality int")
    seen = frame.filter("doc_id < 300")
    scored = toxicity.score(frame, toxicity.train(frame, seen)).filter("doc_id between 300 and 399")
    assert scored.filter((F.col("score") >= 0.3) == (F.col("toxic") == 1)).count() >= 95
    stats = quality.document_statistics(frame)
    scored = quality.score(stats, quality.fit(stats, seen)).join(frame, "doc_id").filter("doc_id between 300 and 399")
    assert scored.filter((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 95


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    """Made-up texts; the only toxic ones are longer than 200,000 bytes, and copies of the network are averaged."""
    monkeypatch.setattr(toxicity, "PART_ROWS", 50)
    rows = [(i, "word%d " % (i % 30) * (30_000 if i % 4 == 0 else 5) + "nasty" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    short = spark.createDataFrame([(0, "a nasty word1"), (1, "a word1")], "doc_id long, text string")
    scores = [r.score for r in toxicity.score(short, toxicity.train(frame, frame)).orderBy("doc_id").collect()]
    assert scores[0] >= 0.3 > scores[1]


def test_toxicity_deals_texts_out_once(spark, monkeypatch):
    """Made-up texts; an epoch reads its parts where they lie and learns from each of them."""
    plans, changes = [], toxicity._changes

    def noted(shuffled, *rest):
        plans.append((shuffled._jdf.queryExecution().executedPlan().toString(), shuffled.rdd.getNumPartitions()))
        return changes(shuffled, *rest)

    monkeypatch.setattr(toxicity, "_changes", noted)
    monkeypatch.setattr(toxicity, "PART_ROWS", 50)
    rows = [(i, "a nasty word" if i % 4 == 0 else "a word", int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    toxicity.train(frame, frame)
    assert len(plans) == 3 and all("Exchange" not in plan and parts > 1 for plan, parts in plans)


def test_texts_without_a_label_stay_where_they_are(spark):
    docs = spark.range(10_000).withColumnRenamed("id", "doc_id")
    known = docs.filter("doc_id % 10 = 3")
    left = toxicity.possibly_labelled(docs, known, "doc_id")
    assert left.join(known, "doc_id").count() == 1_000
    assert left.count() < 1_100
    assert toxicity.possibly_labelled(docs, known.selectExpr("cast(doc_id as int) as doc_id"), "doc_id").count() == 10_000


def test_language_model_prefers_the_target(spark):
    target = spark.createDataFrame([("the cat sat on the mat " * 20,)], "text string")
    docs = spark.createDataFrame([(0, "the cat sat"), (1, "zyx qwv jkp"), (2, None)], "doc_id long, text string")
    score = {r.doc_id: r.loss_difference for r in lm_scoring.score(docs, target).collect()}
    assert score[0] < score[1] and score[2] == 0


def test_language_model_sees_word_order(spark):
    """The last two texts have the same words, and the same runs of three characters."""
    target = spark.createDataFrame([("xsx xaax xbbx xccx xex",)], "text string")
    docs = spark.createDataFrame([(0, "xsx xaax xbbx xccx xex"), (1, "xsx xccx xbbx xaax xex")], "doc_id long, text string")
    score = {r.doc_id: r.loss_difference for r in lm_scoring.score(docs, target).collect()}
    assert score[0] < score[1] - 0.1


@pytest.mark.parametrize("size", [1 << 23, 2_000])
def test_language_model_losses(spark, docs, texts, monkeypatch, size):
    """Small parts make many runs common, so that their places stay with their chunk."""
    monkeypatch.setattr(lm_scoring, "PART_BYTES", size)
    own = [texts[10], texts[20] + " w1 w2", None]
    target = spark.createDataFrame([(t,) for t in own], "text string")

    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", fold(text))

    def grams(text):
        w = words(text)
        return [tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    counts = [Counter(g for t in side for g in grams(t)) for side in (own, texts)]
    for count in counts:
        count[()] = sum(n for g, n in count.items() if len(g) == 1)
    sizes = [1 + sum(len((t or "").encode()) for t in side) for side in (own, texts)]
    known = lm_scoring.vocabulary_size(docs.select("text").union(target))
    assert known == pytest.approx(len({g for g in counts[0] | counts[1] if len(g) == 1}), rel=0.1)

    def loss(side, gram):
        """Of the last word, predicted from those before it."""
        flat = sizes[side] / sum(sizes)
        return -math.log((counts[side][gram] + flat) / (counts[side][gram[:-1]] + flat * known))

    rows = lm_scoring.score(docs, target).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.tokens == len(words(texts[r.doc_id]))
        want = sum(loss(0, g) - loss(1, g) for g in grams(texts[r.doc_id])) / 3 / max(1, r.tokens)
        assert r.loss_difference == pytest.approx(want, abs=1e-4)


def test_url_rules_and_parts(spark):
    urls = [(0, "http://WWW.A.org/x?q"), (1, "no scheme"), (2, None), (3, "https://b.com#t"), (4, "http://a.org/x/y")]
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("a.org", "/x/", "block")]
    weights = url_filter.train(spark.createDataFrame([], "url string, blocked int"))
    got = url_filter.judge(spark.createDataFrame(urls, "id int, url string"), weights, rules).orderBy("id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("www.a.org", "/x", "org/"), ("", "", None), ("", "", None), ("b.com", "", None), ("a.org", "/x/y", "a.org/x/"),
    ]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(none).isEmpty()
    assert jaccard_join.similar_groups(none).isEmpty()
    assert packing.pack(none).isEmpty()
    assert lm_scoring.score(none, none).isEmpty()
    assert mixing.mix(none.select("doc_id", "source", F.col("n").alias("size")), (1.0,)).isEmpty()
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score(none, toxicity.train(none, labels)).isEmpty()
    stats = quality.document_statistics(none)
    assert quality.score(stats, quality.fit(stats, labels)).isEmpty()
