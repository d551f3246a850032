"""Message topics as streams: reading from a broker or a folder, publishing back.

A topic row is ``[partition, offset, ingest_ts, value]``. From Kafka these come
from the source's own columns; from a folder of Parquet files they are
stored columns. Offsets consumed are tracked in the query's checkpoint, so a
restarted query continues after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.sources.sinks import check_mode

MESSAGE_SCHEMA = "partition int, offset bigint, ingest_ts timestamp, value string"


def topic_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming topic from Parquet files in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.format("parquet").schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A streaming topic from Kafka, from the earliest offset, values decoded as UTF-8.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return raw.select(
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("value"),
    )


def to_folder(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Appends a stream to Parquet files at ``path``; the file sink commits each batch exactly once."""
    return stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode(
        "append"
    )


def to_kafka(stream: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Publishes a stream's ``value`` column (and ``key`` if present) to a Kafka topic."""
    return (
        stream.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )


def publish_to_folder(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Publishes a batch of ``[partition, offset, value]`` messages as Parquet files at ``path``."""
    messages.select("partition", "offset", "value").write.mode(check_mode(mode)).parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publishes a batch's ``value`` column to a Kafka topic."""
    messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def read_messages(spark: SparkSession, format: str, options: dict[str, str]) -> DataFrame:
    """A topic as a stream of ``[partition, offset, ingest_ts, value]`` strings.

    ``format`` 'kafka' needs ``servers`` and ``topic`` options (other options
    pass through to the Kafka source); 'parquet' needs ``path`` and accepts
    ``glob`` and ``max_files_per_trigger``.
    """
    opts = dict(options)
    if format == "kafka":
        return kafka_stream(spark, opts.pop("servers"), opts.pop("topic"), **opts)
    if format == "parquet":
        files = opts.get("max_files_per_trigger")
        return topic_stream(
            spark, opts["path"], opts.get("glob"), int(files) if files else None
        )
    raise ValueError(f"unsupported topic format: {format}")


def write_messages(stream: DataFrame, format: str, options: dict[str, str]) -> DataStreamWriter:
    """A writer publishing a stream's messages: 'kafka' (``servers``, ``topic``, ``checkpoint``)
    or 'parquet' (``path``, ``checkpoint``)."""
    if format == "kafka":
        return to_kafka(stream, options["servers"], options["topic"], options["checkpoint"])
    if format == "parquet":
        return to_folder(stream, options["path"], options["checkpoint"])
    raise ValueError(f"unsupported topic format: {format}")
