"""Phrases, their counts and scores against plain counting."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from millrace.llm import collocations as module
from millrace.llm.collocations import collocations

from ..compare import rows_of


def plain(rows, least, top=2000):
    """Counts every phrase of every text, then follows the definition phrase by phrase."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if 100 * a >= 80 * candidates[q := p[i : i + size]]}
        scored = []
        for p in candidates.keys() - covered:
            a = f[p]
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -s))
    return sorted(out, key=repr)


def made_up(count):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "É", "Straße", "a b", "x,y", "z.\n", "tab\tbed", "\x0bv", "北京", "don't", "q r"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(40)))) for _ in range(count)]
    return rows + [("en", None), ("en", ""), ("fr", "  \t . "), ("en", "new york city hall " * 500), ("en", "one")]


@pytest.mark.parametrize("budget,counters,fan", [(1_000_000, 1 << 14, 256), (2_000, 64, 3), (80, 16, 256), (8, 1, 30)])
def test_against_plain_counts(spark, monkeypatch, budget, counters, fan):
    monkeypatch.setattr(module, "FAN", fan)
    monkeypatch.setattr(module, "CHUNK", 1000)
    rows = made_up(400)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'x' AS n", "1 AS phrase", "2 AS words")
    got = rows_of(collocations(docs.repartition(5), least=5, budget=budget, counters=counters))
    assert got == plain(rows, 5)
    assert len(got) > 100


def test_only_the_first_ranks(spark):
    rows = made_up(200)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert rows_of(collocations(docs, least=5, top=3)) == plain(rows, 5, top=3)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    assert rows_of(collocations(docs)) == plain([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 30)
