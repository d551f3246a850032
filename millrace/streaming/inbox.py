"""Inboxes kept live from a stream of posts and a stream of follow actions.

A user gets the posts that appear while following their author, and loses them on
unfollowing. Posts and actions may arrive in any order, so both are kept: an action
that arrives late can call for posts that came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators import feed
from millrace.operators.ranking import top_k

POSTS = "author_id bigint, post_id bigint, ts timestamp"
ACTIONS = "user_id bigint, followee_id bigint, ts timestamp, seq bigint, action string"
INBOX = "user_id bigint, rank int, author_id bigint, post_id bigint, ts timestamp"


def events(posts: DataFrame, actions: DataFrame) -> DataFrame:
    """Posts without their text, and actions, as one stream."""
    published = posts.select(F.lit("posts").alias("kind"), "author_id", "post_id", "ts")
    followed = actions.select(F.lit("actions").alias("kind"), "user_id", "followee_id", "ts", "seq", "action")
    return published.unionByName(followed, allowMissingColumns=True)


def _versions(posts: DataFrame) -> DataFrame:
    """The newest time of every post."""
    return posts.groupBy("author_id", "post_id").agg(F.max("ts").alias("ts"))


def _log(spark: SparkSession, path: str, schema: str, upto: int) -> DataFrame:
    """Rows stored by all batches up to one; a batch that a crash left half written is not among them."""
    return spark.read.schema(f"{schema}, batch_id int").parquet(path).where(F.col("batch_id") <= upto)


def _newest(inboxes: DataFrame) -> DataFrame:
    """Each user's inbox as the last batch that touched it left it."""
    last = inboxes.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return inboxes.join(last, ["user_id", "batch_id"]).where("rank IS NOT NULL").select(*feed.TIMELINE_COLUMNS)


def inbox_writer(path: str, k: int = feed.DEFAULT_K):
    """A ``foreachBatch`` function that stores a batch's events and the inboxes they change, under its id.

    Users who followed or unfollowed get a new inbox from all stored posts. Others only
    have the batch's posts added. A repeated batch starts from the same earlier ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        for kind, columns in (("posts", ["author_id", "post_id", "ts"]), ("actions", ["user_id", "followee_id", "ts", "seq", "action"])):
            batch.where(F.col("kind") == kind).select(*columns).write.mode("overwrite").parquet(f"{path}/{kind}/batch_id={batch_id}")
        batch.unpersist()
        posts = _log(spark, f"{path}/posts", POSTS, batch_id)
        actions = _log(spark, f"{path}/actions", ACTIONS, batch_id)
        latest = F.col("batch_id") == batch_id
        changed = actions.where(latest & F.col("action").isin("follow", "unfollow")).select("user_id").distinct()
        follows = feed.follow_starts(actions)

        rebuilt = feed.home_timeline(_versions(posts), follows.join(changed, "user_id", "left_semi"), k)
        arrived = feed.newest_of_followees(
            _versions(posts.where(latest)), follows.join(changed, "user_id", "left_anti"), k
        ).select("user_id", "author_id", "post_id", "ts")
        if batch_id:
            old = _newest(_log(spark, f"{path}/inboxes", INBOX, batch_id - 1))
            held = old.join(arrived.select("user_id").distinct(), "user_id", "left_semi").drop("rank")
            arrived = arrived.unionByName(held).groupBy("user_id", "author_id", "post_id").agg(F.max("ts").alias("ts"))
        added = top_k(arrived, ["user_id"], feed.newest_first(), k).select(*feed.TIMELINE_COLUMNS)
        # A row without a rank marks an inbox as replaced even if nothing is left in it.
        out = rebuilt.unionByName(added).unionByName(changed, allowMissingColumns=True)
        out.write.mode("overwrite").parquet(f"{path}/inboxes/batch_id={batch_id}")

    return write


def run_inboxes(
    posts: DataFrame, actions: DataFrame, output: str, checkpoint: str, k: int = feed.DEFAULT_K, trigger: dict | None = None
) -> StreamingQuery:
    """Starts keeping inboxes under ``output``; :func:`read_inboxes` gives them after any batch."""
    writer = events(posts, actions).writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(inbox_writer(output, k)).trigger(**(trigger or {"availableNow": True})).start()


def read_inboxes(spark: SparkSession, path: str) -> DataFrame:
    """``[user_id, rank, author_id, post_id, ts]``: the newest k posts of every inbox."""
    return _newest(spark.read.schema(f"{INBOX}, batch_id int").parquet(f"{path}/inboxes"))
