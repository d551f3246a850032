"""Data-quality jobs across every ingest: rejected rows set aside and counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import aggregates, ingest
from millrace.session import fresh_folder, use_utc
from millrace.sources.lines import read_table

# Input table, its ingest, and the SQL expression locating a row in it.
LINE_INGESTS = {
    "post_lines": ingest.ingest_posts,
    "reading_lines": ingest.ingest_readings,
    "traffic_lines": ingest.ingest_traffic,
    "sighting_lines": ingest.ingest_sightings,
    "edge_lines": ingest.ingest_edges,
}
LINE_POSITION = "concat(file_name, ':', CAST(line_no AS STRING))"
MESSAGE_POSITION = "concat(CAST(`partition` AS STRING), ':', CAST(`offset` AS STRING))"


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """``[source_table, position, raw, reject_reason]`` for every rejected input row."""
    use_utc(spark)
    tagged = {}
    for name, parse in LINE_INGESTS.items():
        lines = read_table(spark, base, name).withColumn("raw", F.col("value"))
        tagged[name] = aggregates.tag_source(parse(lines, carry=["raw"]), name, LINE_POSITION)
    payments = read_table(spark, base, "payment_messages").withColumn("raw", F.col("value"))
    tagged["payment_messages"] = aggregates.tag_source(
        ingest.ingest_payments(payments, carry=["raw"]), "payment_messages", MESSAGE_POSITION
    )
    return aggregates.quarantine(tagged)


def quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """Writes every rejected row to a quarantine table and returns that table."""
    path = fresh_folder(spark, "quarantine")
    rejected_rows(spark, base).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected input rows counted by source table and reason."""
    return aggregates.reject_counts(rejected_rows(spark, base))


# Expected results as DuckDB SQL, built from each ingest's own SQL.


def _sources_sql() -> str:
    from millrace.plans import graph, payments, sightings, temperature, text, traffic

    parts = []
    for name, sql in [
        ("post_lines", text.INGEST_POSTS_SQL),
        ("reading_lines", temperature.INGEST_READINGS_SQL),
        ("traffic_lines", traffic.INGEST_TRAFFIC_SQL),
        ("sighting_lines", sightings.INGEST_SIGHTINGS_SQL),
        ("edge_lines", graph.INGEST_EDGES_SQL),
    ]:
        parts.append(
            f"SELECT '{name}' AS source_table, i.file_name || ':' || CAST(i.line_no AS VARCHAR) AS position, "
            f"r.value AS raw, i.reject_reason FROM ({sql}) i "
            f"JOIN (SELECT DISTINCT file_name, line_no, value FROM {name}) r USING (file_name, line_no) "
            f"WHERE i.reject_reason IS NOT NULL"
        )
    parts.append(
        "SELECT 'payment_messages' AS source_table, CAST(i.partition AS VARCHAR) || ':' || CAST(i.\"offset\" AS VARCHAR), "
        f"r.value, i.reject_reason FROM ({payments.INGEST_PAYMENTS_SQL}) i "
        "JOIN payment_messages r USING (partition, \"offset\") WHERE i.reject_reason IS NOT NULL"
    )
    return "\nUNION ALL\n".join(parts)


QUARANTINE_ROWS_SQL = _sources_sql()

REJECT_COUNTS_SQL = f"SELECT source_table, reject_reason, count(*) AS n FROM ({QUARANTINE_ROWS_SQL}) GROUP BY 1, 2"
