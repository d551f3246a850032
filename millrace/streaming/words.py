"""Sentence streams: words split at single spaces, and running word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.text import space_words
from millrace.sources.counters import changes_writer


def split_words(messages: DataFrame, text: str = "value") -> DataFrame:
    """``[partition, offset, word]``: one row per word occurrence, lowercased.

    Punctuation and tabs stay inside words; blank and null messages give none.
    """
    return messages.select("partition", "offset", F.explode(space_words(F.col(text))).alias("word"))


def running_word_count(messages: DataFrame, text: str = "value") -> DataFrame:
    """``[word, n]``: occurrences of every word since the start; counts never expire."""
    return split_words(messages, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def run_running_word_count(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the running count in update mode.

    After every batch the words whose count changed are written under the
    batch id (a replayed batch overwrites its own folder); the state lives in
    the checkpoint. :func:`millrace.sources.counters.read_latest_rows` on
    ``output`` gives the current counts.
    """
    writer = (
        running_word_count(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changes_writer(output))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_hourly_word_count(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts counts per word and hour of arrival, written like :func:`run_running_word_count`'s.

    No watermark: a message counts in its hour however late it is read.
    """
    words = messages.select(F.date_trunc("hour", "ingest_ts").alias("hour"), F.explode(space_words(F.col("value"))).alias("word"))
    writer = (
        words.groupBy("hour", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changes_writer(output))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
