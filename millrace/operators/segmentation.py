"""Cutting runs of Han characters into their most likely words.

A word's likelihood is its share of the corpus: the number of places where it stands
in the runs, over all characters. Counts come from the texts themselves, so only a
list of words is needed. They are few enough to send to every task: one per
dictionary word and per different character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of Han letters and numbers, and runs of other letters and numbers.
PARTS = r"([\p{IsHan}&&[\p{L}\p{N}]]+|[[\p{L}\p{N}]&&[^\p{IsHan}]]+)"
HAN = r"^\p{IsHan}"


def parts(text: Column) -> Column:
    """Lower-case terms of ``text`` in order, runs of Han characters standing alone and uncut."""
    return F.transform(F.regexp_extract_all(text, F.lit(PARTS), 1), F.lower)


def word_places(docs: DataFrame, dictionary: Iterable[str], text: str = "text") -> DataFrame:
    """``[word, n]``: places of every dictionary word and every single character in the Han runs, overlaps included."""
    words = sorted({word for word in dictionary if word})
    runs = docs.select(F.explode(parts(F.col(text))).alias("run")).where(F.col("run").rlike(HAN))
    counted = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    sizes = F.array(*[F.lit(size) for size in sorted({1, *map(len, words)})])
    sized = counted.select("run", "n", F.explode(sizes).alias("size")).where(F.length("run") >= F.col("size"))
    starts = F.explode(F.expr("sequence(1, length(run) - size + 1)")).alias("start")
    places = sized.select("run", "n", "size", starts).select(F.expr("substring(run, start, size)").alias("word"), "n", "size")
    listed = docs.sparkSession.createDataFrame([(word,) for word in words], "word string")
    longer = places.where("size > 1").join(listed, "word", "left_semi")
    return places.where("size = 1").unionByName(longer).groupBy("word").agg(F.sum("n").alias("n"))


def likeliest_cut(run: str, places: Mapping[str, int], total: int, longest: int) -> list[str]:
    """The words of ``run`` with the greatest product of ``places[word] / total``.

    Exact: products are kept as whole numbers over a power of ``total``. Among equal
    cuts the one with the longer word at the first difference wins.
    """
    best: list[tuple[int, int, int]] = [(1, 0, 0)]  # of each ending: product, words, size of the first word
    for start in reversed(range(len(run))):
        chosen = None
        for size in range(min(longest, len(run) - start), 0, -1):
            count = places.get(run[start : start + size])
            if count is None:
                continue
            product, words, _ = best[-size]
            product, words = product * count, words + 1
            if chosen is None or product * total ** max(0, chosen[1] - words) > chosen[0] * total ** max(0, words - chosen[1]):
                chosen = (product, words, size)
        best.append(chosen)
    out, start = [], 0
    while start < len(run):
        size = best[len(run) - start][2]
        out.append(run[start : start + size])
        start += size
    return out


def segment_by_likelihood(docs: DataFrame, dictionary: Iterable[str], text: str = "text") -> DataFrame:
    """Adds ``terms``: as in :func:`millrace.operators.text.segment`, but Han runs are cut in the most likely way."""
    places = {row.word: row.n for row in word_places(docs, dictionary, text).toLocalIterator()}
    total = sum(n for word, n in places.items() if len(word) == 1)
    longest = max(map(len, places), default=1)

    @F.pandas_udf("array<string>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        remembered = lru_cache(100_000)(lambda run: likeliest_cut(run, places, total, longest))
        for column in batches:
            yield column.map(lambda found: [word for part in found for word in (remembered(part) if part[0] in places else [part])])

    return docs.withColumn("terms", cut(parts(F.col(text))))
