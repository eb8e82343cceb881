"""Jobs over the post archive: lines, tokens, hashtag counts and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import format_count
from postflow.operators import hashtags as H
from postflow.operators import origins as O
from postflow.operators import timeline as T
from postflow.operators.filters import flag_terms, in_box, in_languages, subscription
from postflow.operators.lines import frame_lines, post_tokens
from postflow.sources.tables import read_table, tag_list


def _posts(spark, tables_dir):
    return read_table(spark, tables_dir, "social_posts")


def _watched(spark: SparkSession, tables_dir: str, keep=("post_id",)) -> DataFrame:
    tokens = post_tokens(_posts(spark, tables_dir), keep=keep)
    return H.watched_occurrences(tokens, tag_list(spark, tables_dir, "watch"),
                                 tag_list(spark, tables_dir, "stop"))


def frame_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived post as one row per embedded line."""
    return frame_lines(_posts(spark, tables_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of each archived post as positioned single-space tokens."""
    return post_tokens(_posts(spark, tables_dir))


def watchlist_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens exactly equal to a watched hashtag, before normalising."""
    tokens = post_tokens(_posts(spark, tables_dir))
    return H.keep_watchlist(tokens, tag_list(spark, tables_dir, "watch"))


def normalize_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every '#' token with its normalised tag (possibly empty)."""
    return H.normalize_hashtags(post_tokens(_posts(spark, tables_dir)))


def stoplist_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched tokens, normalised, without stop-listed tags."""
    return _watched(spark, tables_dir).select("post_id", "line_no", "pos", "tag")


def watched_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each watched hashtag over all archived posts."""
    return H.count_tags(_watched(spark, tables_dir))


def top_watched_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent watched hashtags: rank, tag, n."""
    return H.top_k(watched_hashtag_counts(spark, tables_dir), k)


def all_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag by normalised tag: occurrences and distinct posts."""
    return H.all_hashtag_counts(post_tokens(_posts(spark, tables_dir)))


def hashtag_counts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched-hashtag occurrences per post language and tag."""
    occ = _watched(spark, tables_dir, keep=("post_id", "lang"))
    return H.count_tags(occ, by=("lang",))


def hashtag_pair_counts(spark: SparkSession, tables_dir: str, min_lines: int = 5) -> DataFrame:
    """Lines holding both tags of each pair of distinct hashtags."""
    return H.hashtag_pairs(frame_lines(_posts(spark, tables_dir)), min_lines)


def user_watched_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched-hashtag occurrences per author, with the author's share of the tag."""
    occ = _watched(spark, tables_dir, keep=("post_id", "user_id"))
    return H.tag_shares(H.count_tags(occ, by=("user_id",))).select("user_id", "tag", "n", "share")


def fixed_width_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched-hashtag counts formatted as snapshot text lines."""
    counts = watched_hashtag_counts(spark, tables_dir)
    return counts.select("tag", "n", format_count(F.col("tag"), F.col("n")).alias("text"))


def language_filter(spark: SparkSession, tables_dir: str, languages=("en",)) -> DataFrame:
    """Posts in the listed languages."""
    posts = _posts(spark, tables_dir)
    return posts.where(in_languages(F.col("lang"), languages)).select("post_id", "lang")


def bbox_filter(spark: SparkSession, tables_dir: str, box=(-130.0, -20.0, 100.0, 50.0)) -> DataFrame:
    """Posts located inside the bounding box."""
    posts = _posts(spark, tables_dir)
    return posts.where(in_box(F.col("lon"), F.col("lat"), box)).select("post_id", "lon", "lat")


def subscription_term_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each post holds a tracked term."""
    posts = _posts(spark, tables_dir).select("post_id", "text")
    return flag_terms(posts, tag_list(spark, tables_dir, "track")).select("post_id", "matched")


def subscription_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts passing the whole subscription."""
    posts = _posts(spark, tables_dir)
    return subscription(posts, tag_list(spark, tables_dir, "track")).select("post_id", "ts", "text")


def approx_distinct_users_per_tag(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per watched hashtag (HyperLogLog++)."""
    occ = _watched(spark, tables_dir, keep=("post_id", "user_id"))
    return occ.groupBy("tag").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def approx_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent normalised hashtags.

    Counts come from a map-side combined aggregation and the top k from a
    bounded TakeOrderedAndProject, so the estimate is the exact count.
    """
    tags = H.hashtag_tokens(post_tokens(_posts(spark, tables_dir)))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("tag")).limit(k).select(
        "tag", F.col("n").cast("double").alias("n_est"))


def _watched_with_time(spark, tables_dir):
    return _watched(spark, tables_dir, keep=("post_id", "ts"))


def hourly_hashtag_counts(spark: SparkSession, tables_dir: str, interval: str = "1 hour") -> DataFrame:
    """Watched-hashtag occurrences per tumbling hour of creation time."""
    return T.windowed_counts(_watched_with_time(spark, tables_dir), "ts", ("tag",), interval)


def running_tag_history(spark: SparkSession, tables_dir: str, interval: str = "1 hour") -> DataFrame:
    """Every watched tag's running total at the end of every interval."""
    return T.running_totals(_watched_with_time(spark, tables_dir), "ts", ("tag",), interval)


def top_tags_per_interval(spark: SparkSession, tables_dir: str, k: int = 10,
                          interval: str = "1 hour") -> DataFrame:
    """The trending history rebuilt in batch: top k running totals per interval end."""
    return T.top_per_interval(running_tag_history(spark, tables_dir, interval), k)


def hashtag_spike_hours(spark: SparkSession, tables_dir: str, min_count: int = 20,
                        factor: float = 3.0) -> DataFrame:
    """Hours in which a watched tag reaches 3 times its trailing 24-hour mean."""
    hourly = hourly_hashtag_counts(spark, tables_dir)
    return T.spike_hours(hourly, "tag", 24, min_count, factor)


def late_post_report(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Per hour of creation: posts, posts ingested later than the delay, largest lag."""
    return T.late_posts(_posts(spark, tables_dir), delay_seconds)


def spike_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether many people caused a hashtag spike, or a few accounts and copied texts."""
    posts = _posts(spark, tables_dir).withColumns({
        "copy_key": F.sha2("text", 256), "repost": F.col("text").startswith(O.REPOST_START)})
    tokens = post_tokens(posts, keep=("post_id", "ts", "user_id", "copy_key", "repost"))
    tagged = O.tag_posts(H.watched_occurrences(tokens, tag_list(spark, tables_dir, "watch"), tag_list(spark, tables_dir, "stop")))
    hourly = tagged.groupBy("window_start", "tag").agg(F.sum("n").alias("n"))
    return O.spike_origins(tagged, T.spike_hours(hourly).select("window_start", "tag", "n"))
