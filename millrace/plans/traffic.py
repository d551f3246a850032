"""Mobile traffic jobs over ``traffic_lines``: per-phone packet and byte totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.operators import aggregates, ingest
from millrace.session import fresh_folder, use_utc
from millrace.sources.lines import read_table
from millrace.sources.sinks import write_delimited


def traffic_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "traffic_lines")


def ingest_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Every session line parsed into phone and four 64-bit counters, or tagged with its reject reason."""
    return ingest.ingest_traffic(traffic_lines(spark, base))


def traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-phone 64-bit totals of up and down packets and bytes."""
    return aggregates.traffic_totals(ingest.accepted(ingest.ingest_traffic(traffic_lines(spark, base))))


def run_traffic_totals_job(lines: DataFrame, output: str) -> dict[str, int]:
    """Whole traffic job: validate session lines, total four counters per phone, write TSV.

    Malformed lines are counted, not fatal. Returns counts per reject reason.
    """
    observation = Observation("traffic")
    checked = ingest.ingest_traffic(lines).observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("reject_reason") == r, 1)).alias(r) for r in ("missing_field", "bad_number")],
    )
    write_delimited(aggregates.traffic_totals(ingest.accepted(checked)), output)
    return dict(observation.get)


TRAFFIC_TOTALS_SCHEMA = "phone string, up_packets bigint, down_packets bigint, up_bytes bigint, down_bytes bigint"


def traffic_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the whole traffic job into a new folder and returns the written totals."""
    output = fresh_folder(spark, "traffic-totals")
    run_traffic_totals_job(traffic_lines(spark, base), output)
    return spark.read.schema(TRAFFIC_TOTALS_SCHEMA).option("sep", "\t").option("quote", "").option(
        "ignoreLeadingWhiteSpace", "false"
    ).option("ignoreTrailingWhiteSpace", "false").csv(output)


# Expected results as DuckDB SQL over views named like the input tables.

_DIGITS = "[+-]?[0-9]+"

INGEST_TRAFFIC_SQL = f"""
WITH s AS (SELECT file_name, line_no, string_split(value, chr(9)) AS f FROM traffic_lines),
p AS (
  SELECT file_name, line_no, f, f[2] AS phone,
         CASE WHEN regexp_full_match(f[7], '{_DIGITS}') THEN try_cast(f[7] AS BIGINT) END AS up_packets,
         CASE WHEN regexp_full_match(f[8], '{_DIGITS}') THEN try_cast(f[8] AS BIGINT) END AS down_packets,
         CASE WHEN regexp_full_match(f[9], '{_DIGITS}') THEN try_cast(f[9] AS BIGINT) END AS up_bytes,
         CASE WHEN regexp_full_match(f[10], '{_DIGITS}') THEN try_cast(f[10] AS BIGINT) END AS down_bytes
  FROM s
),
r AS (
  SELECT *, CASE WHEN len(f) < 10 OR coalesce(phone, '') = '' THEN 'missing_field'
                 WHEN up_packets IS NULL OR down_packets IS NULL OR up_bytes IS NULL OR down_bytes IS NULL
                 THEN 'bad_number' END AS reason
  FROM p
)
SELECT file_name, line_no,
       CASE WHEN reason IS NULL THEN phone END AS phone,
       CASE WHEN reason IS NULL THEN up_packets END AS up_packets,
       CASE WHEN reason IS NULL THEN down_packets END AS down_packets,
       CASE WHEN reason IS NULL THEN up_bytes END AS up_bytes,
       CASE WHEN reason IS NULL THEN down_bytes END AS down_bytes,
       reason AS reject_reason
FROM r
"""

TRAFFIC_TOTALS_SQL = f"""
SELECT phone, CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets,
       CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
FROM ({INGEST_TRAFFIC_SQL}) WHERE reject_reason IS NULL GROUP BY phone
"""

TRAFFIC_TOTALS_JOB_SQL = TRAFFIC_TOTALS_SQL
