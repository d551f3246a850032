"""Session settings and shared folders the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Reads and prints wall-clock times as UTC, as every job here expects."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the SparkContext, else from the ``spark.checkpoint.dir``
    setting. A local session without either gets a fresh local folder; on a
    cluster that would scatter files over machines, so it is an error there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="millrace-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root for one run's output."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes a frame to a new shared folder and reads it back.

    Cuts the lineage: later jobs read finished files, which survive the loss
    of executors, instead of computing the frame again.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# State store that keeps streaming state in RocksDB on local disk instead of
# executor memory; suited to state that grows with a vocabulary.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Makes streaming queries started from now on keep their state in RocksDB.

    The provider is recorded in each query's checkpoint when it first
    starts, so set this before the first run of a query.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
