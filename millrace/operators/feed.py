"""Social feed: stored posts, follow state, own posts, timelines and inboxes.

Timelines are built fan-out-on-read. Each author's newest k posts form
levels of 1, 1, 2, 4, 8 ... posts, newest first. Counts per level tell which levels can
reach a reader's newest k posts, and only those are joined: a follow costs a
few level rows, not k posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.ranking import rank_within_groups, top_k
from millrace.session import stored

POST_COLUMNS = ["post_id", "author_id", "ts", "text"]
TIMELINE_COLUMNS = ["user_id", "rank", "author_id", "post_id", "ts"]
DEFAULT_K = 1000
# Readers that an author's posts are handed to at once, and rows that a task hands out, on average.
READERS = 2000
TASK_ROWS = 2_000_000


def newest_first() -> list:
    """Timeline order: time, then post id, then author id, all descending."""
    return [F.col("ts").desc(), F.col("post_id").desc(), F.col("author_id").desc()]


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per (author_id, post_id): the latest ``ts``, then the greatest text (null lowest)."""
    newest = F.max(F.struct(F.col("ts"), F.col("text")))
    return posts.groupBy("author_id", "post_id").agg(newest.alias("_v")).select(
        "post_id", "author_id", F.col("_v.ts").alias("ts"), F.col("_v.text").alias("text")
    )


def publish_posts(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merges ``new`` posts into the ``stored`` post table, newer versions replacing older ones."""
    merged = new.select(*POST_COLUMNS)
    if stored is not None:
        merged = stored.select(*POST_COLUMNS).unionByName(merged)
    return latest_posts(merged)


def following(actions: DataFrame) -> DataFrame:
    """``[user_id, followee_id]``: pairs whose latest follow or unfollow (by ts, then seq) is a follow."""
    valid = actions.where(F.col("action").isin("follow", "unfollow"))
    last = valid.groupBy("user_id", "followee_id").agg(
        F.max_by("action", F.struct("ts", "seq")).alias("action")
    )
    return last.where(F.col("action") == "follow").select("user_id", "followee_id")


def followers(follows: DataFrame) -> DataFrame:
    """``[user_id, follower_id]``: the follow pairs seen from the followed side."""
    return follows.select(F.col("followee_id").alias("user_id"), F.col("user_id").alias("follower_id"))


def follower_counts(follows: DataFrame) -> DataFrame:
    """``[user_id, followers]``: current followers of every followed user."""
    return follows.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))


def influence(follows: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``[account_id, score]``: how much attention reaches each account; scores average 1.

    An account passes its score on in equal shares to those it follows, or to
    everyone if it follows nobody. Each step applies this once to stored
    scores, until no score changes by more than ``tolerance`` of itself. Changes
    shrink by at least ``damping`` a step overall, so the sum of all later ones
    is below about six times ``tolerance``.
    """
    shares = follows.groupBy("user_id").agg((1 / F.count(F.lit(1))).alias("share"))
    links = stored(follows.join(shares, "user_id"), "follow-links")
    sides = F.array(
        F.struct(F.col("user_id").alias("account_id"), F.lit(True).alias("follows")),
        F.struct(F.col("followee_id").alias("account_id"), F.lit(False).alias("follows")),
    )
    accounts = follows.select(F.inline(sides)).groupBy("account_id").agg(F.max("follows").alias("follows"))
    scores = stored(accounts.select("*", F.lit(0.0).alias("previous"), F.lit(1.0).alias("score")), "influence")
    while True:
        state = scores.agg(
            F.max(F.abs(F.col("score") - F.col("previous")) / F.col("score")).alias("change"),
            F.avg(F.when(F.col("follows"), 0.0).otherwise(F.col("score"))).alias("idle"),
        ).first()
        if state.change is None or state.change <= tolerance:
            return scores.select("account_id", "score")
        passed = links.join(scores.select(F.col("account_id").alias("user_id"), "score"), "user_id")
        received = passed.groupBy(F.col("followee_id").alias("account_id")).agg(
            F.sum(F.col("score") * F.col("share")).alias("received")
        )
        score = 1 - damping + damping * (F.coalesce("received", F.lit(0.0)) + state.idle)
        scores = stored(
            scores.join(received, "account_id", "left").select(
                "account_id", "follows", F.col("score").alias("previous"), score.alias("score")
            ),
            "influence",
        )


def own_posts(posts: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``[author_id, rank, post_id, ts]``: authors' posts, newest first.

    All authors, or only those listed in ``users`` (an ``author_id`` column).
    A full ranking per author, computed without sending a prolific author's
    posts to a single task.
    """
    if users is not None:
        posts = posts.join(users.select("author_id"), "author_id", "left_semi")
    ranked = rank_within_groups(posts, ["author_id"], [F.col("ts").desc(), F.col("post_id").desc()])
    return ranked.select("author_id", "rank", "post_id", "ts")


def follow_starts(actions: DataFrame) -> DataFrame:
    """``[user_id, followee_id, since]``: current follows with the first follow after the last unfollow."""
    at = F.struct("ts", "seq")
    valid = actions.where(F.col("action").isin("follow", "unfollow") & F.col("ts").isNotNull())
    left = F.max(F.when(F.col("action") == "unfollow", at)).over(Window.partitionBy("user_id", "followee_id"))
    follows = valid.withColumn("_left", left).where((F.col("action") == "follow") & (F.col("_left").isNull() | (at > F.col("_left"))))
    return follows.groupBy("user_id", "followee_id").agg(F.min("ts").alias("since"))


def newest_of_followees(posts: DataFrame, follows: DataFrame, k: int) -> DataFrame:
    """``[user_id, author_id, post_id, ts]``: at least each user's k newest posts of their followees.

    Levels are taken in order of their oldest post until they hold k posts;
    a level that is wholly older than these cannot reach the newest k. If ``follows``
    has a column ``since``, older posts of that followee don't count.

    The readers of a level are dealt into parts of about ``READERS``, and the number of
    tasks follows from the number of posts they receive: neither a popular author nor
    a larger network makes a task longer.
    """
    dated = ["since"] if "since" in follows.columns else []
    newest = top_k(posts.select("author_id", "post_id", "ts"), ["author_id"], newest_first(), k, "_place")
    levelled = newest.withColumn("_level", F.ceil(F.log2("_place")).cast("int")).drop("_place")
    levels = levelled.groupBy("author_id", "_level").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_oldest"), F.max("ts").alias("_newest")
    )
    offered = follows.select("user_id", F.col("followee_id").alias("author_id"), *dated).join(levels, "author_id")
    if dated:  # a level that only partly counts holds no sure number of posts
        whole = F.when(F.col("_oldest") >= F.col("since"), F.col("_n")).otherwise(0)
        offered = offered.where("_newest >= since").withColumn("_n", whole)
    reader = Window.partitionBy("user_id")
    held = offered.withColumn("_held", F.sum("_n").over(reader.orderBy(F.col("_oldest").desc())))
    since = F.max(F.when(F.col("_held") >= k, F.col("_oldest"))).over(reader)
    needed = held.withColumn("_since", since).where("_since IS NULL OR _newest >= _since")
    size = F.greatest(F.lit(1), F.pow(2, F.col("_level") - 1)).cast("long")
    needed = stored(needed.select("user_id", "author_id", "_level", *dated), "needed-levels")
    handed = needed.agg(F.sum(size)).first()[0] or 0
    tasks = max(int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")), handed // TASK_ROWS + 1)
    readers = needed.groupBy("author_id", "_level").agg(F.ceil(F.count(F.lit(1)) / READERS).cast("int").alias("_parts"))
    readers = stored(readers, "level-readers")
    key = ["author_id", "_level", "_part"]
    dealt = needed.join(readers, key[:2]).withColumn("_part", F.pmod(F.xxhash64("user_id"), "_parts").cast("int")).drop("_parts")
    copied = levelled.join(readers, key[:2]).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    found = dealt.repartition(tasks, *key).join(copied.repartition(tasks, *key).hint("merge"), key).drop("_level", "_part")
    return found.where("ts >= since").drop("since") if dated else found


def home_timeline(posts: DataFrame, follows: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``[user_id, rank, author_id, post_id, ts]``: the newest k posts of each user's followees."""
    return top_k(newest_of_followees(posts, follows, k), ["user_id"], newest_first(), k).select(*TIMELINE_COLUMNS)


def post_reach(posts: DataFrame, timelines: DataFrame) -> DataFrame:
    """``posts`` with ``reach``, the number of timelines that hold each post."""
    held = timelines.groupBy("author_id", "post_id").agg(F.count(F.lit(1)).alias("reach"))
    return posts.join(held, ["author_id", "post_id"], "left").select(
        "author_id", "post_id", "ts", "text", F.coalesce("reach", F.lit(0)).alias("reach")
    )


def update_inbox(inbox: DataFrame, new_posts: DataFrame, follows: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Adds ``new_posts`` of followed authors to stored inboxes and trims them.

    Entries of authors the user no longer follows are dropped, duplicates
    collapse, and the newest k per user are re-ranked. Old posts of newly
    followed authors are not back-filled. Applying the same update twice
    changes nothing.
    """
    current = follows.select("user_id", F.col("followee_id").alias("author_id"))
    arrived = newest_of_followees(new_posts, follows, k).select("user_id", "author_id", "post_id", "ts")
    kept = inbox.select("user_id", "author_id", "post_id", "ts").join(current, ["user_id", "author_id"], "left_semi")
    merged = kept.unionByName(arrived).groupBy("user_id", "author_id", "post_id").agg(F.max("ts").alias("ts"))
    return top_k(merged, ["user_id"], newest_first(), k).select(*TIMELINE_COLUMNS)


def follower_changes(actions: DataFrame) -> DataFrame:
    """``[author_id, ts, change]``: by how many followers each author gained or lost in each second.

    A user counts from a follow until the next unfollow. Repeated follows and
    actions overruled in the same second (by ``seq``) change nothing.
    """
    valid = actions.where(F.col("action").isin("follow", "unfollow"))
    state = valid.groupBy("user_id", "followee_id", "ts").agg((F.max_by("action", "seq") == "follow").cast("int").alias("_follows"))
    before = F.lag("_follows", 1, 0).over(Window.partitionBy("user_id", "followee_id").orderBy("ts"))
    changes = state.withColumn("change", F.col("_follows") - before).where("change <> 0")
    return changes.groupBy(F.col("followee_id").alias("author_id"), "ts").agg(F.sum("change").alias("change"))


def reach_at_publication(posts: DataFrame, actions: DataFrame) -> DataFrame:
    """``[author_id, post_id, published_at, followers]``: followers at the moment each post first appeared.

    Posts and changes lie on one line of time per author. Changes are summed per day
    first, so an author's whole history is never sorted in one task.
    """
    published = posts.groupBy("author_id", "post_id").agg(F.min("ts").alias("ts"))
    changes = stored(follower_changes(actions), "follower-changes")
    line = published.withColumn("change", F.lit(0).cast("bigint")).unionByName(
        changes.withColumn("post_id", F.lit(None).cast(published.schema["post_id"].dataType))
    )
    days = changes.groupBy("author_id", F.to_date("ts").alias("_day")).agg(F.sum("change").alias("_change"))
    posted = published.select("author_id", F.to_date("ts").alias("_day"), F.lit(0).cast("bigint").alias("_change")).distinct()
    earlier = Window.partitionBy("author_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.unionByName(posted).groupBy("author_id", "_day").agg(F.sum("_change").alias("_change"))
    totals = totals.withColumn("_before", F.sum("_change").over(earlier) - F.col("_change")).drop("_change")
    today = Window.partitionBy("author_id", "_day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = line.withColumn("_day", F.to_date("ts")).withColumn("_today", F.sum("change").over(today)).where("post_id IS NOT NULL")
    return known.join(totals, ["author_id", "_day"]).select(
        "author_id", "post_id", F.col("ts").alias("published_at"), (F.col("_before") + F.col("_today")).alias("followers")
    )
