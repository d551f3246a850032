"""millrace: text, log and event-stream analytics as Spark DataFrame jobs.

Sub-packages:

- ``functions``: column expressions (term splitting, strict parsing, JSON).
- ``sources``: reading raw lines, topics and folders; writing text, grouped
  files and counter snapshots.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (ingest, text
  statistics, graph, ranking, mobility, keyed records, social feed).
- ``streaming``: the same logic as checkpointed Structured Streaming queries.
- ``plans``: complete jobs bound to a folder of input tables.
"""

__version__ = "0.1.0"
