"""Finding strings of Han characters that behave like words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.segmentation import HAN, parts
from millrace.session import stored


def string_counts(docs: DataFrame, longest: int, text: str = "text") -> DataFrame:
    """``[string, n]``: places of every string of up to ``longest`` characters in the Han runs, overlaps included."""
    runs = docs.select(F.explode(parts(F.col(text))).alias("run")).where(F.col("run").rlike(HAN))
    counted = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    started = counted.select("run", "n", F.explode(F.expr("sequence(1, length(run))")).alias("start"))
    sizes = F.explode(F.expr(f"sequence(1, least({longest}, length(run) - start + 1))")).alias("size")
    placed = started.select("run", "n", "start", sizes)
    return placed.groupBy(F.expr("substring(run, start, size)").alias("string")).agg(F.sum("n").alias("n"))


def _entropy(side: str) -> Column:
    """Entropy of the neighbours on one side; places at a run's edge share one further neighbour."""
    n, edge = F.col("n"), F.col("n") - F.coalesce(f"{side}_n", F.lit(0))
    spread = F.coalesce(f"{side}_log", F.lit(0.0)) + F.when(edge > 0, edge * F.ln(edge)).otherwise(0.0)
    single = (edge == n) | (F.col(f"{side}_most") == n)
    return F.when(single, 0.0).otherwise(F.ln(n) - spread / n)


def new_words(docs: DataFrame, text: str = "text", longest: int = 4, least: int = 5) -> DataFrame:
    """``[word, n, cohesion, freedom]``: strings of 2 to ``longest`` Han characters found ``least`` times or more.

    ``cohesion`` is how much more often the word occurs than its two parts would meet by
    chance, as a logarithm, at the cut where that is least. ``freedom`` is the smaller entropy
    of the characters before and after it. Both are high for words and low for
    pieces of words or chance neighbours.

    A word's neighbours are the strings one character longer, so a single table of
    counts answers everything.
    """
    counts = stored(string_counts(docs, longest + 1, text), "string-counts")
    total = counts.where("length(string) = 1").agg(F.sum("n")).scalar()
    own = F.struct(F.col("string").alias("word"), F.lit("own").alias("side"))
    after = F.struct(F.expr("left(string, length(string) - 1)").alias("word"), F.lit("after").alias("side"))
    before = F.struct(F.expr("right(string, length(string) - 1)").alias("word"), F.lit("before").alias("side"))
    seen = counts.where("length(string) > 1").select("n", F.inline(F.array(own, after, before)))
    seen = seen.where(F.length("word").between(2, longest))
    sides = [
        aggregate
        for side in ("before", "after")
        for n in [F.when(F.col("side") == side, F.col("n"))]
        for aggregate in (F.sum(n).alias(f"{side}_n"), F.max(n).alias(f"{side}_most"), F.sum(n * F.ln(n)).alias(f"{side}_log"))
    ]
    words = seen.groupBy("word").agg(F.sum(F.when(F.col("side") == "own", F.col("n"))).alias("n"), *sides)
    words = words.where(F.col("n") >= least).select("word", "n", F.least(_entropy("before"), _entropy("after")).alias("freedom"))

    frequent = counts.where((F.col("n") >= least) & (F.length("string") < longest))  # a part is at least as frequent
    cut = words.select("*", F.explode(F.expr("sequence(1, length(word) - 1)")).alias("cut")).select(
        "word", "n", "freedom", F.expr("left(word, cut)").alias("first"), F.expr("right(word, length(word) - cut)").alias("rest")
    )
    cut = cut.join(frequent.select(F.col("string").alias("first"), F.col("n").alias("first_n")), "first")
    cut = cut.join(frequent.select(F.col("string").alias("rest"), F.col("n").alias("rest_n")), "rest")
    cohesion = F.ln(F.col("n").cast("double") * total / (F.col("first_n").cast("double") * F.col("rest_n")))
    return cut.groupBy("word", "n", "freedom").agg(F.min(cohesion).alias("cohesion")).select("word", "n", "cohesion", "freedom")
