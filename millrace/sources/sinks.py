"""Text outputs that later jobs or people read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Save modes that never remove existing files: fail if the target exists, or add to it.
SAFE_MODES = ("errorifexists", "error", "append", "ignore")


def check_mode(mode: str) -> str:
    """``mode`` if it never deletes existing output; replacing a table means writing a new path."""
    if mode not in SAFE_MODES:
        raise ValueError(f"save mode {mode!r} would remove existing files; use one of {SAFE_MODES}")
    return mode


def delimited_line(columns: Sequence[str | Column], sep: str) -> Column:
    """One text line of ``columns`` joined by ``sep``; nulls become empty fields."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Writes every row as one ``sep``-separated text line, fields unquoted.

    Fails if ``path`` exists; ``mode`` 'append' adds files instead.
    """
    df.select(delimited_line(df.columns, sep).alias("value")).write.mode(check_mode(mode)).text(path)


def write_grouped(
    df: DataFrame,
    path: str,
    group: str,
    order: Sequence[str | Column],
    line: Column,
    mode: str = "errorifexists",
) -> None:
    """Writes each ``group`` value's rows to its own folder, in ``order``.

    Rows are range-partitioned on (group, order) and sorted inside each task,
    so a large group is spread over several files whose name order is the
    row order; no group has to fit in one task.
    """
    keys = [F.col(group), *[F.col(o) if isinstance(o, str) else o for o in order]]
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(F.col(group), line.alias("value"))
        .write.mode(check_mode(mode))
        .partitionBy(group)
        .text(path)
    )
