"""Social feed jobs over ``feed_posts`` and ``follow_actions``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import ads, feed
from millrace.plans.text import ADS, USER_DICTIONARY, dictionary_terms_sql
from millrace.session import fresh_folder, stored, use_utc
from millrace.sources.lines import read_table, stream_table
from millrace.sources.sinks import delimited_line, write_grouped
from millrace.streaming import inbox

# Posts and follow actions from this time on are the update applied to stored posts and inboxes.
INBOX_CUTOFF = "2017-03-01 00:00:00"
K = feed.DEFAULT_K


def feed_posts(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "feed_posts")


def follow_actions(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "follow_actions")


def latest_posts(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of each (author, post) over the whole feed."""
    return feed.latest_posts(feed_posts(spark, base))


def publish_posts(spark: SparkSession, base: str) -> DataFrame:
    """Stores the posts before the cutoff, then merges the later ones into that table."""
    rows, cutoff = feed_posts(spark, base), F.to_timestamp(F.lit(INBOX_CUTOFF))
    table = stored(feed.publish_posts(None, rows.where(F.col("ts") < cutoff)), "posts")
    return stored(feed.publish_posts(table, rows.where(F.col("ts") >= cutoff)), "posts")


def post_reach_job(spark: SparkSession, base: str) -> DataFrame:
    """The merged post table with the number of home timelines that hold each post."""
    posts = publish_posts(spark, base)
    return feed.post_reach(posts, feed.home_timeline(posts, following(spark, base), K))


def following(spark: SparkSession, base: str) -> DataFrame:
    """Current follows after all follow and unfollow actions."""
    return feed.following(follow_actions(spark, base))


def followers(spark: SparkSession, base: str) -> DataFrame:
    """Each user's current followers."""
    return feed.followers(feed.following(follow_actions(spark, base)))


def follower_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of current followers of every followed user."""
    return feed.follower_counts(feed.following(follow_actions(spark, base)))


def account_influence(spark: SparkSession, base: str) -> DataFrame:
    """Influence of every account in the current follow network."""
    return feed.influence(following(spark, base))


def reach_at_publication(spark: SparkSession, base: str) -> DataFrame:
    """How many followers each author had when each of their posts appeared."""
    return feed.reach_at_publication(feed_posts(spark, base), follow_actions(spark, base))


def own_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every author's posts ranked newest first."""
    return feed.own_posts(latest_posts(spark, base))


def home_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each user's 1,000 newest posts of the accounts they follow."""
    return feed.home_timeline(latest_posts(spark, base), following(spark, base), K)


def update_inbox(spark: SparkSession, base: str) -> DataFrame:
    """Builds inboxes as of the cutoff, stores them, then applies the later posts and follows.

    The update reads the stored inboxes and the rows from the cutoff on only. The
    updated inboxes are a new version beside the old one, complete before anyone
    reads it; a crash leaves the old version as it was.
    """
    cutoff = F.to_timestamp(F.lit(INBOX_CUTOFF))
    posts = latest_posts(spark, base)
    arrived = feed.latest_posts(feed_posts(spark, base).where(F.col("ts") >= cutoff))
    actions = follow_actions(spark, base)
    old = feed.home_timeline(posts.where(F.col("ts") < cutoff), feed.following(actions.where(F.col("ts") < cutoff)), K)
    path = fresh_folder(spark, "inbox")
    old.write.parquet(f"{path}/version=1")
    updated = feed.update_inbox(spark.read.parquet(f"{path}/version=1"), arrived, feed.following(actions), K)
    updated.write.parquet(f"{path}/version=2")
    return spark.read.parquet(f"{path}/version=2")


def run_audience_job(
    posts: DataFrame, follows: DataFrame, keywords: Mapping[str, Sequence[str]], dictionary: Iterable[str], output: str
) -> None:
    """Writes each ad's readers, highest score first, as ``user_id <TAB> posts <TAB> score`` lines in a folder per ad.

    An ad reaches a reader through posts on the reader's home timeline that hold its
    keywords; the score sums these keywords' TF-IDF weights among all posts.
    """
    matches = ads.keyword_posts(posts, keywords, dictionary)
    audience = stored(ads.ad_audience(matches, feed.home_timeline(posts, follows, K)), "ad-audience")
    order = [F.col("score").desc(), F.col("user_id").asc()]
    write_grouped(audience, output, "ad", order, delimited_line(["user_id", "posts", "score"], "\t"))


def ad_audience_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs the audience job into a new folder and returns the written readers and scores."""
    output = fresh_folder(spark, "audiences")
    run_audience_job(publish_posts(spark, base), following(spark, base), ADS, USER_DICTIONARY, output)
    fields = F.split("value", "\t")
    return spark.read.schema("value string, ad string").option("lineSep", "\n").text(output).select(
        "ad",
        F.get(fields, 0).cast("bigint").alias("user_id"),
        F.get(fields, 1).cast("bigint").alias("posts"),
        F.get(fields, 2).cast("double").alias("score"),
    )


def live_inbox_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streams posts and follow actions, and returns the inboxes they leave."""
    use_utc(spark)
    output, checkpoint = fresh_folder(spark, "inboxes"), fresh_folder(spark, "inboxes-checkpoint")
    posts = stream_table(spark, base, "feed_posts", inbox.POSTS)
    actions = stream_table(spark, base, "follow_actions", inbox.ACTIONS)
    inbox.run_inboxes(posts, actions, output, checkpoint, K).awaitTermination()
    return inbox.read_inboxes(spark, output)


# Expected results as DuckDB SQL over views named like the input tables.

PUBLISH_POSTS_SQL = """
SELECT post_id, author_id, ts, text FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id, post_id ORDER BY ts DESC, text DESC NULLS LAST) AS r
  FROM feed_posts
) WHERE r = 1
"""

FOLLOWING_SQL = """
SELECT user_id, followee_id FROM (
  SELECT user_id, followee_id, arg_max(action, (ts, seq)) AS action
  FROM follow_actions WHERE action IN ('follow', 'unfollow') GROUP BY 1, 2
) WHERE action = 'follow'
"""

FOLLOWERS_SQL = f"SELECT followee_id AS user_id, user_id AS follower_id FROM ({FOLLOWING_SQL})"

FOLLOWER_COUNTS_SQL = f"SELECT followee_id AS user_id, count(*) AS followers FROM ({FOLLOWING_SQL}) GROUP BY 1"

OWN_POSTS_SQL = f"""
SELECT author_id, CAST(row_number() OVER (PARTITION BY author_id ORDER BY ts DESC, post_id DESC) AS INTEGER) AS rank,
       post_id, ts
FROM ({PUBLISH_POSTS_SQL})
"""


def _timeline_sql(posts: str, follows: str) -> str:
    return f"""
SELECT user_id, rank, author_id, post_id, ts FROM (
  SELECT f.user_id, p.author_id, p.post_id, p.ts,
         CAST(row_number() OVER (PARTITION BY f.user_id ORDER BY p.ts DESC, p.post_id DESC, p.author_id DESC)
              AS INTEGER) AS rank
  FROM ({follows}) f JOIN ({posts}) p ON p.author_id = f.followee_id
) WHERE rank <= {K}
"""


HOME_TIMELINE_SQL = _timeline_sql(PUBLISH_POSTS_SQL, FOLLOWING_SQL)

_CUT = f"TIMESTAMPTZ '{INBOX_CUTOFF}+00'"

UPDATE_INBOX_SQL = f"""
WITH old AS ({_timeline_sql(f"SELECT * FROM ({PUBLISH_POSTS_SQL}) WHERE ts < {_CUT}",
                            FOLLOWING_SQL.replace("FROM follow_actions WHERE", f"FROM follow_actions WHERE ts < {_CUT} AND"))}),
cur AS ({FOLLOWING_SQL}),
fresh AS (SELECT * FROM ({PUBLISH_POSTS_SQL}) WHERE ts >= {_CUT}),
merged AS (
  SELECT user_id, author_id, post_id, ts FROM old
  WHERE EXISTS (SELECT 1 FROM cur WHERE cur.user_id = old.user_id AND cur.followee_id = old.author_id)
  UNION
  SELECT cur.user_id, fresh.author_id, fresh.post_id, fresh.ts FROM cur JOIN fresh ON fresh.author_id = cur.followee_id
)
SELECT user_id, rank, author_id, post_id, ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, post_id DESC, author_id DESC) AS INTEGER)
         AS rank
  FROM merged
) WHERE rank <= {K}
"""

POST_REACH_JOB_SQL = f"""
SELECT p.author_id, p.post_id, p.ts, p.text, count(t.user_id) AS reach
FROM ({PUBLISH_POSTS_SQL}) p LEFT JOIN ({HOME_TIMELINE_SQL}) t USING (author_id, post_id)
GROUP BY ALL
"""


REACH_AT_PUBLICATION_SQL = """
WITH p AS (SELECT author_id, post_id, min(ts) AS published_at FROM feed_posts GROUP BY 1, 2),
s AS (
  SELECT author_id, post_id, user_id, arg_max(action, (a.ts, seq)) AS action
  FROM p JOIN follow_actions a ON followee_id = author_id AND a.ts <= published_at
  WHERE action IN ('follow', 'unfollow') GROUP BY 1, 2, 3
)
SELECT author_id, post_id, published_at, count(*) FILTER (action = 'follow') AS followers
FROM p LEFT JOIN s USING (author_id, post_id) GROUP BY 1, 2, 3
"""

AD_AUDIENCE_JOB_SQL = f"""
WITH ads(ad, term) AS (
  VALUES {", ".join(f"('{ad}', '{word}')" for ad, words in ADS.items() for word in words)}
), posts AS MATERIALIZED ({PUBLISH_POSTS_SQL}),
tf AS (
  SELECT author_id, post_id, term, count(*) AS tf
  FROM (SELECT author_id, post_id, unnest({dictionary_terms_sql('text')}) AS term FROM posts) GROUP BY ALL
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
matches AS (
  SELECT ad, author_id, post_id, sum(tf * ln((SELECT count(*) FROM posts) / df)) AS weight
  FROM tf JOIN df USING (term) JOIN ads USING (term) GROUP BY ALL
)
SELECT ad, user_id, count(*) AS posts, sum(weight) AS score
FROM matches JOIN ({HOME_TIMELINE_SQL}) USING (author_id, post_id) GROUP BY ALL
"""

LIVE_INBOX_STREAM_SQL = f"""
WITH received AS (
  SELECT a.user_id, p.author_id, p.post_id, p.ts
  FROM ({PUBLISH_POSTS_SQL}) p JOIN follow_actions a ON a.followee_id = p.author_id
  WHERE a.action IN ('follow', 'unfollow') GROUP BY ALL
  HAVING arg_max(a.action, (a.ts, a.seq)) FILTER (a.ts <= p.ts) = 'follow'
     AND NOT bool_or(a.action = 'unfollow' AND a.ts > p.ts)
)
SELECT user_id, rank, author_id, post_id, ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, post_id DESC, author_id DESC) AS INTEGER) AS rank
  FROM received
) WHERE rank <= {K}
"""
