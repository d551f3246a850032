"""Readers that an ad would reach through its keywords."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.text import corpus_size, document_frequency, segment
from millrace.session import stored

POST = ["author_id", "post_id"]


def keyword_posts(posts: DataFrame, ads: Mapping[str, Sequence[str]], dictionary: Iterable[str]) -> DataFrame:
    """``[ad, author_id, post_id, weight]``: posts with keywords of an ad, and these keywords' summed TF-IDF weights.

    Only keywords are counted and weighted; posts without text count in the number of posts.
    """
    term = F.col("term")
    keywords = sorted({word for words in ads.values() for word in words})
    found = segment(posts, dictionary=dictionary).select(*POST, F.explode("terms").alias("term")).where(term.isin(keywords))
    tf = stored(found.groupBy(*POST, "term").agg(F.count(F.lit(1)).alias("tf")), "keyword-counts")
    weight = F.col("tf") * F.ln(corpus_size(posts).scalar() / F.col("df"))
    weights = tf.join(F.broadcast(document_frequency(tf)), "term").withColumn("weight", weight)  # a row per keyword
    served = F.filter(F.array(*[F.when(term.isin(list(words)), F.lit(ad)) for ad, words in ads.items()]), F.isnotnull)
    return weights.select(F.explode(served).alias("ad"), *POST, "weight").groupBy("ad", *POST).agg(F.sum("weight").alias("weight"))


def ad_audience(matches: DataFrame, timelines: DataFrame) -> DataFrame:
    """``[ad, user_id, posts, score]``: readers whose timelines hold posts of :func:`keyword_posts`, with their summed weights."""
    read = timelines.select("user_id", *POST).join(matches, POST)
    return read.groupBy("ad", "user_id").agg(F.count(F.lit(1)).alias("posts"), F.sum("weight").alias("score"))
