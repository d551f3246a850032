"""Named running counters written as one snapshot per micro-batch.

Each batch writes its absolute totals under ``batch_id=<id>``, overwriting
that folder only, so a batch replayed after a failure rewrites the same
snapshot instead of adding to it. Readers take the newest snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_writer(path: str, names: Sequence[str]):
    """A ``foreachBatch`` function writing the one-row totals' ``names`` columns as ``[name, value]`` rows."""
    names = list(names)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*names).unpivot([], names, "name", "value")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """``[name, value]`` of the newest snapshot under ``path``."""
    snapshots = spark.read.parquet(path)
    newest = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == newest).select("name", "value")


def changes_writer(path: str):
    """A ``foreachBatch`` function storing each batch's updated rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def _latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*key, "batch_id")]
    newest = F.max_by(F.struct(*values, F.col("batch_id")), F.col("batch_id"))
    return rows.groupBy(*key).agg(newest.alias("_v")).select(
        *key, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.batch_id").alias("batch_id")
    )


def read_latest_rows(spark: SparkSession, path: str, key: Sequence[str], compacted: str | None = None) -> DataFrame:
    """Per ``key``, the row from the newest batch that updated it (see :func:`changes_writer`).

    With ``compacted`` (a folder written by :func:`compact_latest_rows`), only
    change batches newer than the compaction are read from ``path``, with
    the batch filter pruning older ``batch_id`` folders.
    """
    changes = spark.read.parquet(path)
    if compacted is not None:
        base = spark.read.parquet(compacted)
        since = base.agg(F.max("batch_id")).first()[0]
        if since is not None:
            changes = changes.where(F.col("batch_id") > F.lit(since))
        changes = base.unionByName(changes.select(*base.columns))
    return _latest(changes, key).drop("batch_id")


def compact_latest_rows(spark: SparkSession, path: str, key: Sequence[str], output: str) -> None:
    """Writes the current row per ``key`` of the change log at ``path`` to the new folder ``output``.

    Later reads pass ``output`` as ``compacted`` and skip the batches it
    covers, so reading current counts stops growing with the stream's age.
    """
    _latest(spark.read.parquet(path), key).write.mode("errorifexists").parquet(output)


def write_counters(totals: DataFrame, path: str, checkpoint: str, names: Sequence[str] | None = None):
    """A streaming writer keeping the one-row running ``totals`` as named counters.

    Complete mode; after every batch all counters are written as a
    ``[name, value]`` snapshot under ``path`` (see :func:`read_counters`).
    Give it a trigger and start it.
    """
    names = list(names or totals.columns)
    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_writer(path, names))
    )
