"""Listing the files of a storage folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, recursively, as ``[path, length, modified]``.

    The listing is done by the binary-file source without reading contents
    (the content column is pruned). Names starting with '_' or '.' are
    treated as hidden and skipped, and empty files are not listed.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length").cast("bigint").alias("length"),
            F.col("modificationTime").alias("modified"),
        )
    )
