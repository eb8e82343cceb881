"""Jobs that follow a feed live and keep their results readable while they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import make_key, space_tokens
from postflow.operators.hashtags import count_tags, watched_occurrences
from postflow.operators.lines import tokenize
from postflow.operators.sentiment import LineClassifier, topic_sentiment_counts
from postflow.params import TOP_K
from postflow.plans.feed import hashtag_subscription, trending_subscription
from postflow.session import new_work_dir
from postflow.sources.tables import read_table, stream_table, tag_list
from postflow.streaming.bursts import ALERTS, start_bursts
from postflow.streaming.corrections import CorrectedTotals
from postflow.streaming.interval_charts import IntervalChart, IntervalCharts
from postflow.streaming.live_charts import Chart, LiveCharts
from postflow.streaming.running import run_until_read
from postflow.streaming.sliding import TrendingNow
from postflow.streaming.trending import LanguageCharts


def feed_charts(spark: SparkSession, tables_dir: str) -> list[Chart]:
    """The trending chart (top 10 watched hashtags) and the sentiment chart (all topics and labels)."""
    watch, stop, terms = (tag_list(spark, tables_dir, name) for name in ("watch", "stop", "track"))
    classifier = LineClassifier(*(read_table(spark, tables_dir, t) for t in ("topic_keywords", "lexicon", "modifier_words")))

    def count_watched(lines: DataFrame) -> DataFrame:
        tokens = tokenize(lines, keep=("msg_offset", "line_no"))
        return count_tags(watched_occurrences(tokens, watch, stop)).select(F.col("tag").alias("key"), "n")

    def count_moods(lines: DataFrame) -> DataFrame:
        counts = topic_sentiment_counts(classifier.classify(lines, "line", carry=("topic",)))
        return counts.select(make_key(F.col("topic"), F.col("sentiment")).alias("key"), "n")

    return [Chart("trending", trending_subscription(terms), count_watched, top=TOP_K),
            Chart("sentiment", hashtag_subscription(), count_moods, keep_history=False)]


def live_feed_charts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both charts as a reader finds them once the whole feed has been read: ``chart, key, n``."""
    out_dir = out_dir or new_work_dir(spark, "live_charts")
    charts = LiveCharts(spark, out_dir, feed_charts(spark, tables_dir), f"{out_dir}/checkpoint")
    run_until_read(charts.start(stream_table(spark, tables_dir, "feed_messages")))
    trending, sentiment = (charts.snapshot(c.name).select(F.lit(c.name).alias("chart"), "key", "n") for c in charts.charts)
    return trending.unionByName(sentiment)


def corrected_tag_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched-tag totals of the archive and the feed, each post by its newest version: ``tag, n, posts``."""
    totals = CorrectedTotals(tag_list(spark, tables_dir, "watch"), tag_list(spark, tables_dir, "stop"), new_work_dir(spark, "corrected_totals"))
    run_until_read(totals.start(stream_table(spark, tables_dir, "social_posts"), stream_table(spark, tables_dir, "feed_messages")))
    return totals.totals()


def hashtag_burst_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert that the relay lines set off: ``window_start, tag, alerted_at, n, baseline``."""
    out_dir = new_work_dir(spark, "bursts")
    run_until_read(start_bursts(stream_table(spark, tables_dir, "relay_lines"), tag_list(spark, tables_dir, "watch"),
                                tag_list(spark, tables_dir, "stop"), out_dir))
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts")


def top_tags_by_language_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most used watched hashtags of every post language: ``lang, rank, tag, n``."""
    charts = LanguageCharts(tag_list(spark, tables_dir, "watch"), tag_list(spark, tables_dir, "stop"), new_work_dir(spark, "language_charts"))
    run_until_read(charts.start(stream_table(spark, tables_dir, "social_posts")))
    return charts.snapshot()


def trending_now_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most used hashtags of every hour, one starting every 10 minutes, with their lines' moods."""
    now = TrendingNow(read_table(spark, tables_dir, "lexicon"), read_table(spark, tables_dir, "modifier_words"), new_work_dir(spark, "trending_now"))
    run_until_read(now.start(stream_table(spark, tables_dir, "relay_lines")))
    return now.top()


def line_charts(spark: SparkSession, tables_dir: str) -> list[IntervalChart]:
    """The trending chart and the sentiment chart of relay lines, by interval."""
    watch, stop = tag_list(spark, tables_dir, "watch"), tag_list(spark, tables_dir, "stop")
    classifier = LineClassifier(*(read_table(spark, tables_dir, t) for t in ("topic_keywords", "lexicon", "modifier_words")))

    def count_watched(lines: DataFrame) -> DataFrame:
        tokens = lines.select("start", F.explode(space_tokens(F.col("line"))).alias("token"))
        return count_tags(watched_occurrences(tokens, watch, stop), by=("start",)).withColumnRenamed("tag", "key")

    def count_moods(lines: DataFrame) -> DataFrame:
        counts = topic_sentiment_counts(classifier.classify(lines, "line", carry=("topic", "start")), by=("start",))
        return counts.select("start", make_key(F.col("topic"), F.col("sentiment")).alias("key"), "n")

    return [IntervalChart("trending", count_watched, top=TOP_K), IntervalChart("sentiment", count_moods, keep_history=False)]


def stream_output_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What readers find after two runs over the relay lines, the second a fresh start.

    Snapshots show the second run only, and so does the sentiment history; the trending
    history keeps both runs: ``output, app, run, batch_id, key, n``.
    """
    out_dir = new_work_dir(spark, "interval_charts")
    for run in ("first", "second"):
        charts = IntervalCharts(spark, out_dir, line_charts(spark, tables_dir), f"{out_dir}/checkpoints/{run}")
        run_until_read(charts.start(stream_table(spark, tables_dir, "relay_lines")))
    return charts.shown()
