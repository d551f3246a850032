"""Storage jobs: what files a folder holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import use_utc
from millrace.sources.inventory import file_inventory as list_files


def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every file under the table folder ``base`` with its size and modification time."""
    use_utc(spark)
    return list_files(spark, base)
