"""Visits of subscribers to cells, kept live from a stream of sightings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators import ingest
from millrace.sources.counters import changes_writer

GAP_SECONDS = 3600
KEY = ["imsi", "location"]


def visits_of(found: pa.ListArray, gap: int) -> list[pa.ListArray]:
    """First second, last second and number of seconds of each visit, from lists of different seconds."""
    owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    seconds = found.flatten().to_numpy()
    seconds = seconds[np.lexsort((seconds, owner))]
    first = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool) | (np.diff(seconds, prepend=0) > gap))
    sizes = np.diff(np.append(first, len(seconds)))
    offsets = pa.array(np.searchsorted(owner[first], np.arange(len(found) + 1)), pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(part)) for part in (seconds[first], seconds[first + sizes - 1], sizes)]


def visits(lines: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """``[imsi, location, first, last, seconds]``: all visits of every subscriber and cell touched by a batch.

    A visit goes on while no more than ``gap`` seconds pass without a sighting. The
    state holds each pair's different seconds: a late sighting may join two visits, so
    none can be forgotten. The number of rejected lines is observed as ``sightings``.
    """
    checked = ingest.ingest_sightings(lines).observe("sightings", F.count("reject_reason").alias("rejected"))
    seen = ingest.accepted(checked).select(*KEY, F.unix_seconds("ts").alias("second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:2], *visits_of(batch.column(2), gap)]
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "first", "last", "seconds"])

    schema = "imsi string, location string, first array<long>, last array<long>, seconds array<long>"
    return seen.groupBy(*KEY).agg(F.collect_set("second").alias("found")).mapInArrow(run, schema)


def run_visits(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts :func:`visits`; every batch's changes are written under its id. See :func:`read_visits`."""
    writer = visits(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(changes_writer(output)).trigger(**(trigger or {"availableNow": True})).start()


def rejected_lines(query: StreamingQuery) -> int:
    """Rejected lines in the batches that the query still reports on."""
    return sum(p.observedMetrics["sightings"].rejected for p in query.recentProgress if "sightings" in p.observedMetrics)


def read_visits(changes: DataFrame) -> DataFrame:
    """``[imsi, location, first_seen, last_seen, seconds_seen]`` from the newest row of every pair."""
    zipped = changes.select(*KEY, F.inline(F.arrays_zip("first", "last", "seconds")))
    return zipped.select(
        *KEY,
        F.timestamp_seconds("first").alias("first_seen"),
        F.timestamp_seconds("last").alias("last_seen"),
        F.col("seconds").alias("seconds_seen"),
    )
