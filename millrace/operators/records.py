"""A keyed, versioned cell table stored as Parquet.

Each cell is ``[row_key, family, qualifier, version, value]``. The table is
append-only: loading writes cells sorted by row key, so Parquet's row-group
statistics let a key-range scan skip the rest; newer versions are appended
as new files and readers pick the newest version per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.time import unpadded_timestamp
from millrace.sources.sinks import check_mode

CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]
CALL_FAMILY = "cf1"
CALL_QUALIFIERS = ["dest", "type", "time"]


def call_cells(calls: DataFrame) -> DataFrame:
    """Cells of call records: row key ``number_epochmillis``, family ``cf1``.

    ``call_time`` must read ``yyyy-M-d H:mm:ss`` as a real time; other rows
    write nothing. The version is ``logged_at`` in epoch milliseconds. The
    cells are ``dest``, ``type`` (the call type) and ``time`` (the call date
    as ``yyyy-M-d``); a null value writes no cell, and when several records
    give the same cell and version the greatest value wins.
    """
    call_time = unpadded_timestamp(F.col("call_time"))
    rows = calls.where(call_time.isNotNull()).select(
        F.concat_ws("_", F.col("number"), F.unix_millis(call_time).cast("string")).alias("row_key"),
        F.unix_millis(F.col("logged_at")).alias("version"),
        F.col("dest"),
        F.col("call_type").alias("type"),
        F.date_format(call_time, "yyyy-M-d").alias("time"),
    )
    cells = rows.unpivot(["row_key", "version"], CALL_QUALIFIERS, "qualifier", "value").where(
        F.col("value").isNotNull()
    )
    return resolve_cells(cells.withColumn("family", F.lit(CALL_FAMILY)))


def call_time_rejects(calls: DataFrame) -> DataFrame:
    """``[rejected]``: number of call records whose ``call_time`` does not parse."""
    return calls.agg(F.count(F.when(unpadded_timestamp(F.col("call_time")).isNull(), 1)).alias("rejected"))


def resolve_cells(cells: DataFrame) -> DataFrame:
    """One row per (row_key, family, qualifier, version), the greatest value winning."""
    return cells.groupBy("row_key", "family", "qualifier", "version").agg(F.max("value").alias("value")).select(
        *CELL_COLUMNS
    )


def put_cells(cells: DataFrame, path: str, mode: str = "append") -> None:
    """Writes cells to the table at ``path``, sorted by row key.

    ``mode`` is 'errorifexists' to create the table or 'append' to add cells
    next to the stored ones; no older version is removed by an append. To
    drop and recreate a table, load it into a new path: existing files are
    never deleted here.
    """
    (
        cells.select(*CELL_COLUMNS)
        .repartitionByRange("row_key")
        .sortWithinPartitions("row_key", "family", "qualifier", "version")
        .write.mode(check_mode(mode))
        .parquet(path)
    )


def append_cells(spark: SparkSession, cells: DataFrame, path: str) -> None:
    """Appends only the cells the table does not hold yet, so a repeated batch adds nothing.

    Versions are log times, so a batch covers a narrow version range. The
    stored table is compared only within that range, given as literal bounds
    that Parquet row-group statistics use to skip older files; an append does
    not rescan the whole store.
    """
    bounds = cells.agg(F.min("version").alias("low"), F.max("version").alias("high")).first()
    if bounds is None or bounds.low is None:
        return
    stored = spark.read.parquet(path).where(F.col("version").between(bounds.low, bounds.high))
    fresh = cells.join(stored, CELL_COLUMNS, "left_anti")
    put_cells(fresh, path, "append")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cell table at ``path``, duplicates across appends resolved."""
    return resolve_cells(spark.read.parquet(path))


def latest_values(
    cells: DataFrame, qualifiers: Sequence[str] = CALL_QUALIFIERS, keys: DataFrame | None = None
) -> DataFrame:
    """``[row_key, *qualifiers]``: each column's value at its own highest version.

    One aggregation per row key: for each listed qualifier the value with the
    greatest (version, value) among that qualifier's cells, or null. With
    ``keys`` (a frame with a ``row_key`` column) only those rows are fetched,
    through a left-semi join before the aggregation.
    """
    if keys is not None:
        cells = cells.join(keys.select("row_key"), "row_key", "left_semi")
    picks = []
    for q in qualifiers:
        mine = F.col("qualifier") == F.lit(q)
        picks.append(F.max_by(F.when(mine, F.col("value")), F.when(mine, F.struct("version", "value"))).alias(q))
    return cells.groupBy("row_key").agg(*picks)


def key_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in byte order; a missing bound is open.

    A plain comparison on a stored column, so Parquet pushes it down.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def retain_versions(cells: DataFrame, n: int = 1) -> DataFrame:
    """Keeps the ``n`` highest versions of every (row_key, family, qualifier)."""
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.col("version").desc())
    return cells.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
