"""Merging feed posts into the post archive.

For each post id the candidate with the latest arrival wins; on equal
arrival a feed row beats an archive row, and among feed rows the larger
offset wins. Merging the merged table with the same feed gives the same
table, which makes reruns idempotent.

The archive is far larger than a feed increment, so only the ids present
in the increment are contested: archive rows with other ids pass through an
anti join against the increment's ids (broadcast when small) without any
shuffle, and the aggregation by post id runs over the contested rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.lookup import broadcast_if_small

POST_COLUMNS = ("post_id", "ts", "user_id", "text", "lang", "lon", "lat", "ingested_at")


def complete_posts(feed_posts: DataFrame) -> DataFrame:
    """Feed posts that can enter the archive: those with an id, a time and an author."""
    return feed_posts.where(F.col("post_id").isNotNull() & F.col("ts").isNotNull() & F.col("user_id").isNotNull())


def upsert_posts(archive: DataFrame, feed_posts: DataFrame) -> DataFrame:
    """The archive with new posts inserted and newer versions replacing old."""
    complete = complete_posts(feed_posts)
    from_feed = complete.select("post_id", "ts", "user_id", "text", "lang", "lon", "lat",
                                F.col("received_at").alias("ingested_at"), F.lit(1).alias("_src"),
                                F.col("msg_offset").alias("_offset"))
    ids = broadcast_if_small(complete.select("post_id").distinct())
    untouched = archive.join(ids, "post_id", "left_anti").select(*POST_COLUMNS)
    contested = archive.join(ids, "post_id", "left_semi").select(
        *POST_COLUMNS, F.lit(0).alias("_src"), F.lit(-1).cast("bigint").alias("_offset"))
    order = F.struct("ingested_at", "_src", "_offset")
    best = contested.unionByName(from_feed).groupBy("post_id").agg(
        F.max_by(F.struct(*POST_COLUMNS[1:]), order).alias("p"))
    winners = best.select("post_id", *[F.col(f"p.{c}").alias(c) for c in POST_COLUMNS[1:]])
    return untouched.unionByName(winners)


def purge_report(notices: DataFrame, archive: DataFrame, feed_posts: DataFrame) -> DataFrame:
    """``post_id, noticed_at, archived, feed_versions`` of every post with a deletion notice.

    ``notices`` holds ``post_id, received_at``. The report tells what of a post was stored:
    its archived row and the versions that the feed would have merged.
    """
    first = notices.groupBy("post_id").agg(F.min("received_at").alias("noticed_at"))
    ids = broadcast_if_small(first.select("post_id"))
    kept = archive.select("post_id").join(ids, "post_id", "left_semi").distinct().withColumn("_kept", F.lit(True))
    versions = complete_posts(feed_posts).join(ids, "post_id", "left_semi").groupBy("post_id").agg(F.count(F.lit(1)).alias("_versions"))
    return first.join(kept, "post_id", "left").join(versions, "post_id", "left").select(
        "post_id", "noticed_at", F.col("_kept").isNotNull().alias("archived"), F.coalesce("_versions", F.lit(0)).cast("bigint").alias("feed_versions"))
