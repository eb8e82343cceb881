"""Ingest jobs over raw feed messages: parsing, quarantine, relays, archive.

Jobs with outputs write them as tables under the shared folder and return
the written table read back, so the result is computed once and its
lineage is cut.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.messages import author_handle, deleted_post, post_fields
from postflow.operators import feed as FD
from postflow.operators.archive import purge_report, upsert_posts
from postflow.operators.filters import flag_terms, in_box, in_languages
from postflow.operators.hashtags import count_tags, rank_top, watched_occurrences
from postflow.operators.lines import frame_lines, tokenize
from postflow.operators.origins import influence, repost_links
from postflow.operators.sentiment import classify_lines
from postflow.operators.sentiment import topic_sentiment_counts as count_classified
from postflow.params import DEFAULT_BOX, DEFAULT_LANGUAGES
from postflow.session import new_work_dir
from postflow.sources.relay import write_lines
from postflow.sources.tables import read_table, tag_list

LINE_COLUMNS = ("msg_offset", "line_no", "line")


def _classified(spark, tables_dir) -> DataFrame:
    return FD.classify_messages(FD.one_per_offset(read_table(spark, tables_dir, "feed_messages")))


def parse_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed messages as typed post rows."""
    posts = FD.parse_posts(_classified(spark, tables_dir))
    return posts.select("msg_offset", "post_id", "ts", "user_id", "lang", "lon", "lat", "text")


def write_quarantine(rejected: DataFrame, path: str) -> None:
    rejected.write.mode("overwrite").parquet(path)


def quarantine_feed_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every invalid message with its reason, written to a quarantine table."""
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    write_quarantine(FD.rejects(_classified(spark, tables_dir)), out_dir)
    return spark.read.parquet(out_dir)


def rejected_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily message counts by rejection reason ('ok' for valid ones)."""
    return FD.reject_summary(_classified(spark, tables_dir))


def relay_feed(classified: DataFrame, keep_post, out_dir: str) -> DataFrame:
    """Run one ingest relay: quarantine rejects, frame kept posts into lines.

    Writes ``quarantine/`` (rejects), ``lines_table/`` (msg_offset, line_no,
    line) and ``lines/`` (newline-terminated text a line stream can read)
    under ``out_dir`` and returns the lines table.
    """
    spark = classified.sparkSession
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(FD.rejects(classified), f"{out_dir}/quarantine")
        posts = keep_post(FD.parse_posts(classified))
        lines = frame_lines(posts, keep=("msg_offset",)).select(*LINE_COLUMNS)
        lines.write.mode("overwrite").parquet(f"{out_dir}/lines_table")
    finally:
        classified.unpersist()
    table = spark.read.parquet(f"{out_dir}/lines_table")
    write_lines(table.sortWithinPartitions("msg_offset", "line_no"), f"{out_dir}/lines")
    return table


def trending_subscription(terms: DataFrame, languages=DEFAULT_LANGUAGES, box=DEFAULT_BOX):
    """Keep posts in a listed language that hold a tracked term or lie in the box."""
    def keep(posts: DataFrame) -> DataFrame:
        flagged = flag_terms(posts.where(in_languages(F.col("lang"), languages)), terms,
                             key="msg_offset", out="_matched")
        located = F.coalesce(in_box(F.col("lon"), F.col("lat"), box), F.lit(False))
        return flagged.where(F.col("_matched") | located).drop("_matched")
    return keep


def hashtag_subscription(languages=DEFAULT_LANGUAGES, box=DEFAULT_BOX):
    """Keep posts in a listed language whose text holds '#' or that lie in the box."""
    def keep(posts: DataFrame) -> DataFrame:
        located = F.coalesce(in_box(F.col("lon"), F.col("lat"), box), F.lit(False))
        return posts.where(in_languages(F.col("lang"), languages)
                           & (F.col("text").contains("#") | located))
    return keep


def trending_feed_relay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest for the trending stream: validate, subscribe to 20 terms, emit lines."""
    out_dir = out_dir or new_work_dir(spark, "trending_relay")
    keep = trending_subscription(tag_list(spark, tables_dir, "track"))
    return relay_feed(_classified(spark, tables_dir), keep, out_dir)


def hashtag_feed_relay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest for the topic-sentiment stream: English posts with '#' or in the box."""
    out_dir = out_dir or new_work_dir(spark, "hashtag_relay")
    return relay_feed(_classified(spark, tables_dir), hashtag_subscription(), out_dir)


def feed_trending_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole trending flow in batch: feed to watched-hashtag totals, ranked."""
    lines = trending_feed_relay(spark, tables_dir)
    tokens = tokenize(lines, keep=("msg_offset", "line_no"))
    occ = watched_occurrences(tokens, tag_list(spark, tables_dir, "watch"), tag_list(spark, tables_dir, "stop"))
    return rank_top(count_tags(occ), None).select("rank", "tag", "n")


def feed_topic_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole topic-sentiment flow in batch: feed to counts per topic and label."""
    lines = hashtag_feed_relay(spark, tables_dir)
    classified = classify_lines(lines, "line", read_table(spark, tables_dir, "topic_keywords"),
                                read_table(spark, tables_dir, "lexicon"),
                                read_table(spark, tables_dir, "modifier_words"), carry=("topic",))
    return count_classified(classified)


def post_archive_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge valid feed posts into the archive and write the merged table."""
    out_dir = out_dir or new_work_dir(spark, "archive")
    merged = upsert_posts(read_table(spark, tables_dir, "social_posts"),
                          FD.parse_posts(_classified(spark, tables_dir)))
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def deleted_post_purge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each deletion notice removed; writes the merged archive without those posts.

    Messages are parsed once into ``messages/``. ``archive/`` holds no deleted post,
    whether its versions came before or after the notice.
    """
    out_dir = out_dir or new_work_dir(spark, "purge")
    document = F.col("_doc")
    parsed = _classified(spark, tables_dir).select("msg_offset", "received_at", "reason", *post_fields(document), deleted_post(document).alias("deleted"))
    parsed.write.mode("overwrite").parquet(f"{out_dir}/messages")
    messages, archive = spark.read.parquet(f"{out_dir}/messages"), read_table(spark, tables_dir, "social_posts")
    posts = messages.where("reason IS NULL")
    notices = messages.where("deleted IS NOT NULL").select(F.col("deleted").alias("post_id"), "received_at")
    upsert_posts(archive, posts).join(notices, "post_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/archive")
    purge_report(notices, archive, posts).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def repost_influence(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts by how much, and by how influential accounts, they are reposted."""
    out_dir = out_dir or new_work_dir(spark, "influence")
    posts = _classified(spark, tables_dir).where("reason IS NULL").select("msg_offset", *post_fields(F.col("_doc")), author_handle(F.col("_doc")).alias("handle"))
    first = posts.where("post_id IS NOT NULL").groupBy("post_id").agg(F.min_by(F.struct("handle", "text"), "msg_offset").alias("post"))
    names = (f"{out_dir}/{k}" for k in count())

    def store(rows: DataFrame) -> DataFrame:
        path = next(names)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return influence(store(repost_links(first.select("post.*"))), store)
