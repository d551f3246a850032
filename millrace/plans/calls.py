"""Call-record jobs over ``call_log``: a keyed, versioned cell store and its reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import unpadded_timestamp
from millrace.operators import records
from millrace.session import fresh_folder, use_utc
from millrace.sources.lines import read_table

# Records logged from this time on form the later batch of an upsert.
APPEND_CUTOFF = "2017-02-15 00:00:00"
# Key range of the range scan: start <= row_key < stop.
SCAN_START, SCAN_STOP = "138", "139"
KEEP_VERSIONS = 1


def call_log(spark: SparkSession, base: str) -> DataFrame:
    """The stored call log table."""
    use_utc(spark)
    return read_table(spark, base, "call_log")


def load_calls(calls: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Writes the cells of ``calls`` to the store at ``path``; returns the number of rejected records.

    ``mode`` 'errorifexists' creates the table and 'append' adds cells; a
    table is recreated by loading into a new path. Rejects are counted while
    writing.
    """
    observation = Observation("calls")
    observed = calls.observe(
        observation, F.count(F.when(unpadded_timestamp(F.col("call_time")).isNull(), 1)).alias("rejected")
    )
    if mode == "append":
        records.append_cells(calls.sparkSession, records.call_cells(observed), path)
    else:
        records.put_cells(records.call_cells(observed), path, mode)
    return observation.get["rejected"]


def call_store_load(spark: SparkSession, base: str) -> DataFrame:
    """Loads all call records into a new cell store and returns its cells."""
    path = fresh_folder(spark, "call-store")
    load_calls(call_log(spark, base), path)
    return records.read_cells(spark, path)


def call_store_append(spark: SparkSession, base: str) -> DataFrame:
    """Loads records logged before the cutoff, then upserts the later ones into the same store."""
    calls = call_log(spark, base)
    cutoff = F.to_timestamp(F.lit(APPEND_CUTOFF))
    path = fresh_folder(spark, "call-store")
    load_calls(calls.where(F.col("logged_at") < cutoff), path, "errorifexists")
    load_calls(calls.where(F.col("logged_at") >= cutoff), path, "append")
    return records.read_cells(spark, path)


def latest_call_records(spark: SparkSession, base: str) -> DataFrame:
    """Each call record's newest value per column."""
    return records.latest_values(records.call_cells(call_log(spark, base)))


def scan_call_range(spark: SparkSession, base: str) -> DataFrame:
    """Loads the store, then reads one key range of it; the range filter reaches the Parquet scan."""
    path = fresh_folder(spark, "call-store")
    load_calls(call_log(spark, base), path)
    stored = spark.read.parquet(path)
    in_range = records.key_range(stored, SCAN_START, SCAN_STOP)
    return records.latest_values(records.resolve_cells(in_range)).orderBy("row_key")


def retain_versions(spark: SparkSession, base: str) -> DataFrame:
    """The cell table trimmed to the newest version of each cell."""
    return records.retain_versions(records.call_cells(call_log(spark, base)), KEEP_VERSIONS)


# Expected results as DuckDB SQL over views named like the input tables.

CALL_STORE_LOAD_SQL = """
WITH c AS (
  SELECT number, dest, call_type, logged_at, try_strptime(call_time, '%Y-%m-%d %H:%M:%S') AS ct
  FROM call_log
  WHERE regexp_full_match(call_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
), k AS (
  SELECT number || '_' || CAST(epoch_ms(ct) AS VARCHAR) AS row_key, epoch_us(logged_at) // 1000 AS version,
         dest, call_type, strftime(ct, '%Y-%-m-%-d') AS t
  FROM c WHERE ct IS NOT NULL
), cells AS (
  SELECT row_key, 'dest' AS qualifier, version, dest AS value FROM k
  UNION ALL SELECT row_key, 'type', version, call_type FROM k
  UNION ALL SELECT row_key, 'time', version, t FROM k
)
SELECT row_key, 'cf1' AS family, qualifier, version, max(value) AS value
FROM cells WHERE value IS NOT NULL GROUP BY row_key, qualifier, version
"""

CALL_STORE_APPEND_SQL = CALL_STORE_LOAD_SQL

LATEST_CALL_RECORDS_SQL = f"""
WITH l AS (
  SELECT row_key, qualifier, arg_max(value, (version, value)) AS value FROM ({CALL_STORE_LOAD_SQL})
  GROUP BY row_key, qualifier
)
SELECT row_key, max(CASE WHEN qualifier = 'dest' THEN value END) AS dest,
       max(CASE WHEN qualifier = 'type' THEN value END) AS type,
       max(CASE WHEN qualifier = 'time' THEN value END) AS time
FROM l GROUP BY row_key
"""

SCAN_CALL_RANGE_SQL = f"""
SELECT * FROM ({LATEST_CALL_RECORDS_SQL}) WHERE row_key >= '{SCAN_START}' AND row_key < '{SCAN_STOP}'
"""

RETAIN_VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
  FROM ({CALL_STORE_LOAD_SQL})
) WHERE r <= {KEEP_VERSIONS}
"""
