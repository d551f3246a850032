"""Phrase search over a positional index.

The index has a row per place of a term, stored in order of terms. A phrase's terms
read only their own part of the files; shifted back by their place in the phrase,
the positions of a whole phrase meet at its first term.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import text as tx


def positional_index(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", dictionary: Iterable[str] | None = None
) -> DataFrame:
    """``[term, row, position, doc_id]``: every place of every term.

    ``row`` tells rows of ``docs`` apart, so that no phrase runs from one into another.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    places = F.posexplode(tx.terms(F.col("_text"), dictionary)).alias("position", "term")
    return numbered.select("row", "doc_id", places).select("term", "row", "position", "doc_id")


def write_index(index: DataFrame, path: str) -> None:
    """Stores a positional index in order of terms; a frequent term spreads over several files."""
    index.repartitionByRange("term", "row").sortWithinPartitions("term", "row", "position").write.parquet(path)


def find_phrases(index: DataFrame, phrases: Iterable[str], dictionary: Iterable[str] | None = None) -> DataFrame:
    """``[phrase, doc_id, n]``: how often each phrase's terms stand directly one after another.

    Phrases are cut into terms like the indexed texts; case and separators don't
    matter. One without terms is found nowhere.
    """
    asked = index.sparkSession.createDataFrame([(phrase,) for phrase in sorted(set(phrases))], "phrase string")
    cut = asked.select("phrase", tx.terms(F.col("phrase"), dictionary).alias("terms"))
    wanted = sorted({term for row in cut.collect() for term in row.terms})
    parts = cut.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "term"))
    start = (F.col("position") - F.col("place")).alias("start")
    met = (
        index.where(F.col("term").isin(wanted))
        .join(parts, "term")
        .groupBy("phrase", "length", "doc_id", "row", start)
        .agg(F.count(F.lit(1)).alias("terms"))
        .where(F.col("terms") == F.col("length"))
    )
    return met.groupBy("phrase", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
