"""Friendship-graph jobs over ``edge_lines``: neighbour lists, degrees, second-degree pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import after_fields
from millrace.operators import graph as graphops
from millrace.operators import ingest
from millrace.session import fresh_folder, stored, use_utc
from millrace.sources.lines import read_table
from millrace.sources.sinks import write_delimited

# Well-known accounts that separation is measured from.
LANDMARKS = ["hub_alpha", "hub_beta", "hub_gamma"]


def edge_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "edge_lines")


def ingest_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every friendship line parsed into source and destination names, or tagged as rejected."""
    return ingest.ingest_edges(edge_lines(spark, base))


def neighbour_pairs(spark: SparkSession, base: str) -> DataFrame:
    return graphops.neighbours(ingest.accepted(ingest.ingest_edges(edge_lines(spark, base))))


def neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Undirected friend lists: each accepted edge in both directions, duplicates removed."""
    return neighbour_pairs(spark, base)


def node_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct friends of every node."""
    return graphops.node_degrees(neighbour_pairs(spark, base))


def second_degree(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of different friends of each node, with the node linking them."""
    return graphops.second_degree(neighbour_pairs(spark, base))


def mutual_friend_counts(spark: SparkSession, base: str) -> DataFrame:
    """Non-adjacent pairs (a < b) with the number of friends they share."""
    return graphops.mutual_friend_counts(neighbour_pairs(spark, base))


def checked_neighbours(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The stored neighbour pairs of raw friendship lines, with accepted and rejected line counts."""
    observation = Observation("edges")
    checked = ingest.ingest_edges(lines).observe(
        observation, F.count(F.lit(1)).alias("lines"), F.count("reject_reason").alias("rejected")
    )
    nbrs = stored(graphops.neighbours(ingest.accepted(checked)), "neighbours")
    seen = observation.get
    return nbrs, {"accepted": seen["lines"] - seen["rejected"], "rejected": seen["rejected"]}


def run_second_degree_job(lines: DataFrame, output: str) -> dict[str, int]:
    """Whole second-degree job: parse friendship lines, write every pair of each node's friends.

    Writes ``a <TAB> b`` lines, one per (node, pair), so pairs linked through
    several nodes repeat. Returns accepted and rejected line counts.
    """
    nbrs, counts = checked_neighbours(lines)
    write_delimited(graphops.second_degree(nbrs).select("a", "b"), output)
    return counts


def second_degree_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the whole second-degree job into a new folder and returns the written (a, b) pairs."""
    output = fresh_folder(spark, "second-degree")
    run_second_degree_job(edge_lines(spark, base), output)
    lines = spark.read.option("lineSep", "\n").text(output)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("a"), after_fields(F.col("value"), 1).alias("b")
    )


def separation_degrees_job(spark: SparkSession, base: str) -> DataFrame:
    """Friendships between every person and each of the well-known accounts, over the shortest chain."""
    nbrs, _ = checked_neighbours(edge_lines(spark, base))
    return graphops.separation_degrees(nbrs, LANDMARKS)


def friend_triangles(spark: SparkSession, base: str) -> DataFrame:
    """How many of each person's friends are friends with each other."""
    return graphops.triangles(stored(neighbour_pairs(spark, base), "neighbours"))


# Expected results as DuckDB SQL over views named like the input tables.

INGEST_EDGES_SQL = """
WITH s AS (SELECT file_name, line_no, string_split(value, ' ') AS f FROM edge_lines),
c AS (SELECT file_name, line_no, f[1] AS src, f[2] AS dst,
             coalesce(f[1] <> '' AND f[2] <> '', false) AS ok FROM s)
SELECT file_name, line_no, CASE WHEN ok THEN src END AS src, CASE WHEN ok THEN dst END AS dst,
       CASE WHEN ok THEN NULL ELSE 'missing_field' END AS reject_reason
FROM c
"""

_EDGES = f"(SELECT src, dst FROM ({INGEST_EDGES_SQL}) WHERE reject_reason IS NULL)"

NEIGHBOURS_SQL = f"""
SELECT DISTINCT node, neighbour FROM (
  SELECT src AS node, dst AS neighbour FROM {_EDGES}
  UNION ALL
  SELECT dst AS node, src AS neighbour FROM {_EDGES}
)
"""

NODE_DEGREES_SQL = f"SELECT node, count(*) AS degree FROM ({NEIGHBOURS_SQL}) GROUP BY node"

SECOND_DEGREE_SQL = f"""
WITH n AS ({NEIGHBOURS_SQL})
SELECT x.neighbour AS a, y.neighbour AS b, x.node AS via
FROM n x JOIN n y ON x.node = y.node AND x.neighbour <> y.neighbour
"""

SECOND_DEGREE_JOB_SQL = f"SELECT a, b FROM ({SECOND_DEGREE_SQL})"

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH n AS ({NEIGHBOURS_SQL}),
p AS (SELECT x.neighbour AS a, y.neighbour AS b, count(*) AS mutual
      FROM n x JOIN n y ON x.node = y.node AND x.neighbour < y.neighbour
      GROUP BY 1, 2)
SELECT a, b, mutual FROM p
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.node = p.a AND n.neighbour = p.b)
"""

SEPARATION_DEGREES_JOB_SQL = f"""
WITH RECURSIVE n AS MATERIALIZED ({NEIGHBOURS_SQL}),
walk(node, landmark, degree) USING KEY (node, landmark) AS (
  SELECT DISTINCT node, node, 0 FROM n WHERE node IN ({", ".join(f"'{name}'" for name in LANDMARKS)})
  UNION
  SELECT n.neighbour, w.landmark, min(w.degree) + 1
  FROM walk w JOIN n ON n.node = w.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.node = n.neighbour AND r.landmark = w.landmark)
  GROUP BY 1, 2
)
SELECT node, landmark, degree FROM walk
"""


FRIEND_TRIANGLES_SQL = f"""
WITH n AS (SELECT * FROM ({NEIGHBOURS_SQL})), f AS (SELECT * FROM n WHERE node <> neighbour),
t AS (
  SELECT x.node, count(*) AS triangles
  FROM f x JOIN f y ON x.node = y.node AND x.neighbour < y.neighbour
  JOIN f z ON z.node = x.neighbour AND z.neighbour = y.neighbour GROUP BY x.node
), c AS (SELECT node, count(*) FILTER (node <> neighbour) AS friends FROM n GROUP BY node)
SELECT node, friends, coalesce(triangles, 0) AS triangles,
       CASE WHEN friends > 1 THEN coalesce(triangles, 0) / (friends * (friends - 1) / 2) END AS clustering
FROM c LEFT JOIN t USING (node)
"""
