"""Temperature jobs over ``reading_lines``: yearly rankings, peaks and hottest days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import after_fields
from millrace.operators import ingest
from millrace.operators.ranking import peak_per_group, rank_within_groups, top_days as top_days_per_group
from millrace.operators.runs import hot_days, longest_runs
from millrace.session import fresh_folder, use_utc
from millrace.sources.lines import read_table
from millrace.sources.sinks import write_grouped

TOP_DAYS = 10


def hottest_first() -> list:
    """Hottest first; equal temperatures by earliest time, then by input position."""
    return [F.col("temperature").desc(), F.col("ts").asc(), F.col("file_name").asc(), F.col("line_no").asc()]


def reading_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "reading_lines")


def ingest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every reading line parsed into time, year and temperature, or tagged with its reject reason."""
    return ingest.ingest_readings(reading_lines(spark, base))


def readings(spark: SparkSession, base: str) -> DataFrame:
    return ingest.accepted(ingest.ingest_readings(reading_lines(spark, base)))


def rank_readings(accepted_readings: DataFrame) -> DataFrame:
    """Adds ``rank`` within each year, hottest first (see :func:`hottest_first`)."""
    return rank_within_groups(accepted_readings, ["year"], hottest_first())


def yearly_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All accepted readings ranked within their year, hottest first."""
    return rank_readings(readings(spark, base)).select("year", "rank", "ts", "temperature", "file_name", "line_no")


def yearly_peak(spark: SparkSession, base: str) -> DataFrame:
    """Each year's highest temperature; among equal ones the earliest time."""
    best = [-F.col("temperature").cast("bigint"), F.col("ts")]
    return peak_per_group(readings(spark, base), ["year"], best, ["ts", "temperature"])


def hottest_days(accepted_readings: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """``[year, rank, day, max_temperature]``: each year's k days with the highest daily maximum."""
    return top_days_per_group(accepted_readings, "ts", "temperature", k)


def top_days(spark: SparkSession, base: str) -> DataFrame:
    """Each year's ten hottest days by daily maximum."""
    return hottest_days(readings(spark, base))


def run_yearly_temperature_job(lines: DataFrame, output: str) -> dict[str, int]:
    """Whole temperature job: validate lines, rank each year's readings, write them grouped by year.

    Each year's readings go to the folder ``year=<year>`` as
    ``rank <TAB> temperature <TAB> original line``, in rank order across the
    folder's files taken in name order. Returns counts per reject reason.
    """
    observation = Observation("readings")
    checked = ingest.ingest_readings(lines, carry=["value"]).observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("reject_reason") == r, 1)).alias(r) for r in ("missing_field", "bad_time", "bad_number")],
    )
    ranked = rank_readings(ingest.accepted(checked))
    line = F.concat_ws("\t", F.col("rank").cast("string"), F.col("temperature").cast("string"), F.col("value"))
    write_grouped(ranked, output, "year", ["rank"], line)
    return dict(observation.get)


def read_yearly_output(spark: SparkSession, folder: str) -> DataFrame:
    """``[year, rank, temperature, line]`` read back from the grouped text output."""
    rows = spark.read.option("lineSep", "\n").text(folder)
    return rows.select(
        F.col("year").cast("int").alias("year"),
        F.split_part("value", F.lit("\t"), F.lit(1)).cast("int").alias("rank"),
        F.split_part("value", F.lit("\t"), F.lit(2)).cast("int").alias("temperature"),
        after_fields(F.col("value"), 2).alias("line"),
    )


def yearly_temperature_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the whole temperature job into a new folder and returns the written rows."""
    output = fresh_folder(spark, "yearly-temperature")
    run_yearly_temperature_job(reading_lines(spark, base), output)
    return read_yearly_output(spark, output)


def heat_waves(spark: SparkSession, base: str) -> DataFrame:
    """Each year's longest runs of days above that year's 90th percentile of daily maxima."""
    return longest_runs(hot_days(readings(spark, base), 90))


# Expected results as DuckDB SQL over views named like the input tables.

_INGEST_READINGS = """
WITH s AS (SELECT file_name, line_no, value, string_split(value, chr(9)) AS f FROM reading_lines),
p AS (
  SELECT file_name, line_no, value, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN strpos(f[2], '°C') > 0 AND regexp_full_match(split_part(f[2], '°C', 1), '[+-]?[0-9]+')
              THEN try_cast(split_part(f[2], '°C', 1) AS INTEGER) END AS temperature
  FROM s
),
r AS (
  SELECT *, CASE WHEN len(f) < 2 THEN 'missing_field' WHEN ts IS NULL THEN 'bad_time'
                 WHEN temperature IS NULL THEN 'bad_number' END AS reason
  FROM p
)
SELECT file_name, line_no,
       CASE WHEN reason IS NULL THEN ts END AS ts,
       CASE WHEN reason IS NULL THEN CAST(year(ts) AS INTEGER) END AS year,
       CASE WHEN reason IS NULL THEN temperature END AS temperature,
       reason AS reject_reason__CARRY__
FROM r
"""

INGEST_READINGS_SQL = _INGEST_READINGS.replace("__CARRY__", "")

_READINGS = f"(SELECT * FROM ({INGEST_READINGS_SQL}) WHERE reject_reason IS NULL)"

YEARLY_RANKING_SQL = f"""
SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY temperature DESC, ts, file_name, line_no) AS INTEGER) AS rank,
       ts, temperature, file_name, line_no
FROM {_READINGS}
"""

YEARLY_PEAK_SQL = f"""
SELECT year, arg_min(ts, (-temperature, ts)) AS ts, max(temperature) AS temperature
FROM {_READINGS} GROUP BY year
"""

TOP_DAYS_SQL = f"""
WITH d AS (SELECT year, CAST(ts AS DATE) AS day, max(temperature) AS max_temperature FROM {_READINGS} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY max_temperature DESC, day) AS INTEGER) AS rank FROM d)
SELECT year, rank, day, max_temperature FROM r WHERE rank <= {TOP_DAYS}
"""

YEARLY_TEMPERATURE_JOB_SQL = f"""
WITH r AS (SELECT * FROM ({_INGEST_READINGS.replace("__CARRY__", ", value")}) WHERE reject_reason IS NULL)
SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY temperature DESC, ts, file_name, line_no) AS INTEGER) AS rank,
       temperature, value AS line
FROM r
"""


HEAT_WAVES_SQL = f"""
WITH d AS (SELECT year, CAST(ts AS DATE) AS day, max(temperature) AS peak FROM {_READINGS} GROUP BY 1, 2),
c AS (SELECT year, peak, (SELECT count(*) FROM d e WHERE e.year = d.year AND e.peak <= d.peak) AS upto,
             (SELECT count(*) FROM d e WHERE e.year = d.year) AS days FROM d),
t AS (SELECT year, min(peak) AS threshold FROM c WHERE 10 * upto >= 9 * days GROUP BY year),
h AS (SELECT year, day, peak, threshold, day - CAST(row_number() OVER (PARTITION BY year ORDER BY day) AS INTEGER) AS run
      FROM d JOIN t USING (year) WHERE peak > threshold),
r AS (SELECT year, min(day) AS first_day, max(day) AS last_day, count(*) AS days, max(peak) AS peak, max(threshold) AS threshold
      FROM h GROUP BY year, run)
SELECT * FROM r QUALIFY days = max(days) OVER (PARTITION BY year)
"""
