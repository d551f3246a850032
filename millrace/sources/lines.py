"""Line-oriented inputs: folders of text files and tables of raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of every file under ``paths`` as ``[file_name, value]``.

    Several paths form one bag of lines. Lines end at LF only, so a CR inside
    a line is kept as data, and text is decoded as exact UTF-8. ``file_name``
    is the base name of the file the line came from.
    """
    if isinstance(paths, str):
        paths = [paths]
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(list(paths))
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))
    )


def write_text_folders(lines: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Writes ``[file_name, value]`` lines as text below ``path``, one folder ``file_name=<name>`` each.

    Lines are dealt by (file_name, order), so a large file becomes several
    part files, whose name order is the line order.
    """
    keys = ["file_name", *order]
    (
        lines.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("file_name", "value")
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .text(path)
    )


def read_text_folders(spark: SparkSession, path: str) -> DataFrame:
    """Every line written by :func:`write_text_folders`, as ``[file_name, value]``."""
    lines = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(path)
    return lines.select("file_name", "value")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` as ``name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder``, one file or a folder of files, as a stream that reads each file once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file source takes a folder or a pattern, so the name is given as a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
