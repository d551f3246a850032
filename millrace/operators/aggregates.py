"""Grouped totals, table counts and reject accounting.

All totals are 64-bit sums computed by Spark's partial-then-final hash
aggregation, so a hot key (one phone, one shop) is combined inside every
task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def grouped_sums(df: DataFrame, key: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``[*key, *measures]``: 64-bit sums of ``measures`` per key."""
    return df.groupBy(*key).agg(*[F.sum(F.col(m).cast("bigint")).alias(m) for m in measures])


TRAFFIC_MEASURES = ["up_packets", "down_packets", "up_bytes", "down_bytes"]


def traffic_totals(traffic: DataFrame) -> DataFrame:
    """``[phone, up_packets, down_packets, up_bytes, down_bytes]`` per phone."""
    return grouped_sums(traffic, ["phone"], TRAFFIC_MEASURES)


def table_count(spark: SparkSession, table: str) -> DataFrame:
    """``[n]``: number of rows of a catalog table or view."""
    return spark.table(table).agg(F.count(F.lit(1)).alias("n"))


def tag_source(ingested: DataFrame, source: str, position: str) -> DataFrame:
    """Rejected rows of one ingest as ``[source_table, position, raw, reject_reason]``.

    ``position`` is a SQL expression locating the row in its input, and the
    ingest must still carry the input's ``value`` column as ``raw``.
    """
    return ingested.where(F.col("reject_reason").isNotNull()).select(
        F.lit(source).alias("source_table"),
        F.expr(position).cast("string").alias("position"),
        F.col("raw"),
        F.col("reject_reason"),
    )


def quarantine(rejects: Mapping[str, DataFrame]) -> DataFrame:
    """Union of tagged rejects from several ingests (see :func:`tag_source`)."""
    frames = list(rejects.values())
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def reject_counts(quarantined: DataFrame) -> DataFrame:
    """``[source_table, reject_reason, n]`` over quarantined rows."""
    return quarantined.groupBy("source_table", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
