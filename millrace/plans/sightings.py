"""Subscriber location jobs over ``sighting_lines``: day filters, slots, dwell time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import on_day
from millrace.operators import aggregates, ingest
from millrace.operators import mobility
from millrace.session import fresh_folder, stored, use_utc
from millrace.sources.counters import read_latest_rows
from millrace.sources.lines import read_table, stream_table
from millrace.sources.sinks import write_delimited
from millrace.streaming import visits as visit_stream

# The analysis day, the month of the monthly totals, and the slot bounds.
ANALYSIS_DAY = "2016-01-29"
MONTH_FIRST_DAY, MONTH_LAST_DAY = "2016-01-01", "2016-01-31"
BOUNDS = mobility.DEFAULT_BOUNDS
VISITOR_WEEK = ("2016-01-04", "2016-01-10")


def sighting_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sighting_lines")


def ingest_sightings(spark: SparkSession, base: str) -> DataFrame:
    """Both sighting feeds parsed into subscriber, cell and time, or tagged with their reject reason."""
    return ingest.ingest_sightings(sighting_lines(spark, base))


def sightings(spark: SparkSession, base: str) -> DataFrame:
    """Accepted sightings of both feeds."""
    return ingest.accepted(ingest.ingest_sightings(sighting_lines(spark, base)))


def sightings_on_day(spark: SparkSession, base: str) -> DataFrame:
    """Accepted sightings whose own time falls on the analysis day."""
    return mobility.keep_day(sightings(spark, base), ANALYSIS_DAY)


def time_slots(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted sighting with its day, time slot and slot end."""
    return mobility.time_slot(sightings(spark, base), BOUNDS)


def dedupe_sightings(spark: SparkSession, base: str) -> DataFrame:
    """One sighting per subscriber and second, the greatest cell winning."""
    return mobility.dedupe_sightings(sightings(spark, base))


def stay_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from each deduplicated sighting to the next in its (subscriber, day, slot)."""
    return mobility.stay_intervals(sightings(spark, base), BOUNDS)


def dwell_time(spark: SparkSession, base: str) -> DataFrame:
    """Minutes per subscriber, day, slot and cell, gaps over an hour dropped."""
    return mobility.dwell_time(mobility.stay_intervals(sightings(spark, base), BOUNDS))


def monthly_dwell_totals(spark: SparkSession, base: str) -> DataFrame:
    """Dwell minutes and days per subscriber, slot and cell over the month."""
    daily = mobility.dwell_time(mobility.stay_intervals(sightings(spark, base), BOUNDS))
    return mobility.period_totals(daily, MONTH_FIRST_DAY, MONTH_LAST_DAY)


def sighting_reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sightings skipped for the analysis day, by cause."""
    return mobility.day_rejects(ingest.ingest_sightings(sighting_lines(spark, base)), ANALYSIS_DAY)


def table_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the catalog view ``sighting_lines``, registered over the stored table."""
    sighting_lines(spark, base).createOrReplaceTempView("sighting_lines")
    return aggregates.table_count(spark, "sighting_lines")


def checked_sightings(lines: DataFrame, in_period: Column) -> tuple[DataFrame, Observation]:
    """Sightings accepted and ``in_period``, and the counts of lines and of each reason to leave one out."""
    observation = Observation("sightings")
    checked = ingest.ingest_sightings(lines)
    reason = F.coalesce(F.col("reject_reason"), F.when(~in_period, F.lit("out_of_period")))
    tagged = checked.withColumn("reject_reason", reason).observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("reject_reason") == r, 1)).alias(r) for r in ("missing_field", "bad_time", "out_of_period")],
    )
    return ingest.accepted(tagged), observation


def run_dwell_time_job(lines: DataFrame, output: str, day: str = ANALYSIS_DAY) -> dict[str, int]:
    """Whole dwell job for one day: both feeds in, ``imsi|location|slot|minutes`` lines out.

    Rows of other days and malformed rows are counted (as 'out_of_period',
    'bad_time' and 'missing_field'), not written. A file named neither
    ``pos*`` nor ``net*`` fails the job.
    """
    checked, observation = checked_sightings(lines, on_day(F.col("ts"), day))
    dwell = mobility.dwell_time(mobility.stay_intervals(checked, BOUNDS))
    write_delimited(dwell.select("imsi", "location", "slot", "minutes"), output, sep="|")
    return dict(observation.get)


def dwell_time_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the one-day dwell job into a new folder and returns the written rows."""
    output = fresh_folder(spark, "dwell-time")
    run_dwell_time_job(sighting_lines(spark, base), output)
    lines = spark.read.option("lineSep", "\n").text(output)
    fields = F.split("value", "\\|", -1)
    return lines.select(
        F.get(fields, 0).alias("imsi"),
        F.get(fields, 2).alias("slot"),
        F.get(fields, 1).alias("location"),
        F.get(fields, 3).cast("double").alias("minutes"),
    )


def run_commuter_flows_job(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Subscribers per pair of main night and working-hours cell over the month, with the line counts.

    A file named neither ``pos*`` nor ``net*`` fails the job.
    """
    in_month = F.to_date("ts").between(MONTH_FIRST_DAY, MONTH_LAST_DAY)
    checked, observation = checked_sightings(lines, in_month)
    flows = stored(mobility.commuter_flows(mobility.stay_intervals(checked, BOUNDS), "00-09", "09-17"), "commuter-flows")
    return flows, dict(observation.get)


def commuter_flows_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the monthly movement job and returns its flows."""
    flows, _ = run_commuter_flows_job(sighting_lines(spark, base))
    return flows


def shared_stays(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of subscribers who were at the same cell at the same time, with the minutes they shared."""
    return mobility.shared_stays(stored(mobility.visits(stay_intervals(spark, base)), "visits"))


def cell_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Different subscribers per cell in a week and in its month, from stored daily sketches."""
    daily = stored(mobility.daily_visitors(sightings(spark, base)), "daily-visitors")
    week = mobility.visitors_between(daily, *VISITOR_WEEK)
    return week.unionByName(mobility.visitors_between(daily, MONTH_FIRST_DAY, MONTH_LAST_DAY))


def visit_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams the sightings and returns each subscriber's visits to each cell."""
    use_utc(spark)
    output, checkpoint = fresh_folder(spark, "visits"), fresh_folder(spark, "visits-checkpoint")
    lines = stream_table(spark, base, "sighting_lines", "file_name string, line_no bigint, value string")
    visit_stream.run_visits(lines, output, checkpoint).awaitTermination()
    return visit_stream.read_visits(read_latest_rows(spark, output, visit_stream.KEY))


# Expected results as DuckDB SQL over views named like the input tables.

_PADDED = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

INGEST_SIGHTINGS_SQL = f"""
WITH s AS (SELECT file_name, line_no, string_split(value, chr(9)) AS f FROM sighting_lines),
p AS (
  SELECT file_name, line_no, f[1] AS imsi,
         CASE WHEN starts_with(file_name, 'pos') THEN f[4] WHEN starts_with(file_name, 'net') THEN f[3] END AS location,
         CASE WHEN starts_with(file_name, 'pos') THEN f[5] WHEN starts_with(file_name, 'net') THEN f[4] END AS raw_ts
  FROM s
),
t AS (SELECT *, CASE WHEN regexp_full_match(raw_ts, '{_PADDED}') THEN try_strptime(raw_ts, '%Y-%m-%d %H:%M:%S') END AS ts FROM p),
r AS (
  SELECT *, CASE WHEN coalesce(imsi, '') = '' OR coalesce(location, '') = '' OR coalesce(raw_ts, '') = ''
                 THEN 'missing_field' WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM t
)
SELECT file_name, line_no,
       CASE WHEN reason IS NULL THEN imsi END AS imsi,
       CASE WHEN reason IS NULL THEN location END AS location,
       CASE WHEN reason IS NULL THEN ts END AS ts,
       reason AS reject_reason
FROM r
"""

_ACCEPTED = f"(SELECT file_name, line_no, imsi, location, ts FROM ({INGEST_SIGHTINGS_SQL}) WHERE reject_reason IS NULL)"

_ON_DAY = f"(ts >= TIMESTAMP '{ANALYSIS_DAY} 00:00:00' AND ts < TIMESTAMP '{ANALYSIS_DAY} 00:00:00' + INTERVAL 1 DAY)"

SIGHTINGS_ON_DAY_SQL = f"SELECT file_name, line_no, imsi, location, ts FROM {_ACCEPTED} WHERE {_ON_DAY}"


def _slot_sql(ts: str) -> tuple[str, str]:
    """DuckDB expressions for the slot label and the slot's upper bound in hours."""
    label, upper = "CASE", "CASE"
    for lo, hi, name in mobility.slot_labels(BOUNDS):
        label += f" WHEN hour({ts}) >= {lo} AND hour({ts}) < {hi} THEN '{name}'"
        upper += f" WHEN hour({ts}) >= {lo} AND hour({ts}) < {hi} THEN {hi}"
    return label + " END", upper + " END"


_SLOT, _UPPER = _slot_sql("ts")

TIME_SLOTS_SQL = f"""
SELECT file_name, line_no, imsi, location, ts, CAST(ts AS DATE) AS day, {_SLOT} AS slot,
       CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_hours({_UPPER}) AS slot_end
FROM {_ACCEPTED}
"""

DEDUPE_SIGHTINGS_SQL = f"""
SELECT imsi, date_trunc('second', ts) AS ts, max(location) AS location FROM {_ACCEPTED} GROUP BY 1, 2
"""

STAY_INTERVALS_SQL = f"""
WITH d AS ({DEDUPE_SIGHTINGS_SQL}),
s AS (SELECT *, CAST(ts AS DATE) AS day, {_SLOT} AS slot,
             CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_hours({_UPPER}) AS slot_end FROM d)
SELECT imsi, ts, location, day, slot,
       CAST(epoch(coalesce(lead(ts) OVER (PARTITION BY imsi, day, slot ORDER BY ts), slot_end)) - epoch(ts) AS BIGINT)
         AS gap_seconds
FROM s
"""

DWELL_TIME_SQL = f"""
SELECT imsi, day, slot, location, sum(gap_seconds) / 60.0 AS minutes
FROM ({STAY_INTERVALS_SQL}) WHERE gap_seconds <= {mobility.MAX_GAP_SECONDS}
GROUP BY 1, 2, 3, 4
"""

MONTHLY_DWELL_TOTALS_SQL = f"""
SELECT imsi, slot, location, sum(minutes) AS minutes, count(*) AS days
FROM ({DWELL_TIME_SQL}) WHERE day BETWEEN DATE '{MONTH_FIRST_DAY}' AND DATE '{MONTH_LAST_DAY}'
GROUP BY 1, 2, 3
"""

SIGHTING_REJECT_COUNTS_SQL = f"""
SELECT reason AS reject_reason, count(*) AS n FROM (
  SELECT coalesce(reject_reason, CASE WHEN NOT {_ON_DAY} THEN 'out_of_period' END) AS reason
  FROM ({INGEST_SIGHTINGS_SQL})
) WHERE reason IS NOT NULL GROUP BY 1
"""

DWELL_TIME_JOB_SQL = f"""
SELECT imsi, slot, location, minutes FROM ({DWELL_TIME_SQL}) WHERE day = DATE '{ANALYSIS_DAY}'
"""

TABLE_COUNT_SQL = "SELECT count(*) AS n FROM sighting_lines"

COMMUTER_FLOWS_JOB_SQL = f"""
WITH totals AS (
  SELECT imsi, slot, location, sum(gap_seconds) AS seconds
  FROM ({STAY_INTERVALS_SQL})
  WHERE gap_seconds <= {mobility.MAX_GAP_SECONDS} AND day BETWEEN DATE '{MONTH_FIRST_DAY}' AND DATE '{MONTH_LAST_DAY}'
  GROUP BY 1, 2, 3
), main AS (
  SELECT imsi, slot, location FROM totals
  QUALIFY row_number() OVER (PARTITION BY imsi, slot ORDER BY seconds DESC, location) = 1
), cells AS (
  SELECT imsi, max(location) FILTER (slot = '00-09') AS home, max(location) FILTER (slot = '09-17') AS work
  FROM main WHERE slot IN ('00-09', '09-17') GROUP BY imsi
)
SELECT home, work, count(*) AS subscribers FROM cells GROUP BY 1, 2
"""


SHARED_STAYS_SQL = f"""
WITH s AS (SELECT imsi, location, epoch(ts) AS a, epoch(ts) + gap_seconds AS b
           FROM ({STAY_INTERVALS_SQL}) WHERE gap_seconds <= {mobility.MAX_GAP_SECONDS})
SELECT x.imsi AS imsi_a, y.imsi AS imsi_b, location, sum(least(x.b, y.b) - greatest(x.a, y.a)) / 60.0 AS minutes
FROM s x JOIN s y USING (location)
WHERE x.imsi < y.imsi AND least(x.b, y.b) > greatest(x.a, y.a) GROUP BY 1, 2, 3
"""


VISIT_SESSIONS_STREAM_SQL = f"""
WITH s AS (SELECT DISTINCT imsi, location, ts FROM ({INGEST_SIGHTINGS_SQL}) WHERE reject_reason IS NULL),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY imsi, location ORDER BY ts) <= INTERVAL 60 MINUTE AS goes_on FROM s),
v AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY imsi, location ORDER BY ts) AS visit FROM g)
SELECT imsi, location, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS seconds_seen
FROM v GROUP BY imsi, location, visit
"""
