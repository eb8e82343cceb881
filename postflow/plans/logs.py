"""Report jobs over snapshot and history text left by the counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import sentiment_name, sentiment_slot
from postflow.operators import logs as L
from postflow.operators.reports import chart_counts, split_keys
from postflow.sources.tables import read_table


def _snapshots(spark, tables_dir, app=None):
    df = read_table(spark, tables_dir, "snapshot_lines")
    return df if app is None else df.where(F.col("app") == app)


def parse_snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and count of every well-formed snapshot line, both apps."""
    return L.parse_count_lines(_snapshots(spark, tables_dir))


def hashtag_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (tag, count) rows behind each trending run's bar chart."""
    parsed = L.parse_count_lines(_snapshots(spark, tables_dir, "trending"))
    return parsed.select("run_id", "line_no", F.col("key").alias("tag"), "n")


def split_sentiment_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic and sentiment of each sentiment snapshot key."""
    parsed = L.parse_count_lines(_snapshots(spark, tables_dir, "sentiment"))
    return split_keys(parsed).select("run_id", "line_no", "key", "topic", "sentiment")


def sentiment_slot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart slot and name of each sentiment snapshot line's label."""
    split = split_sentiment_key(spark, tables_dir)
    return split.select("run_id", "line_no", "sentiment", sentiment_slot(F.col("sentiment")).alias("slot"),
                        sentiment_name(F.col("sentiment")).alias("name"))


def sentiment_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and topic: counts, total and shares from the last sentiment snapshot."""
    parsed = L.parse_count_lines(_snapshots(spark, tables_dir, "sentiment"))
    return chart_counts(parsed).select("run_id", "topic", "pos", "neg", "neu", "total",
                                       "pos_share", "neg_share", "neu_share")


def parse_history_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-stamped key counts of every history log."""
    return L.parse_history(read_table(spark, tables_dir, "history_lines"))


def latest_history_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last reported value of every key in every run."""
    return L.latest_counts(parse_history_log(spark, tables_dir))


def history_reset_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where a running total fell, a restart without its checkpoint."""
    return L.falling_totals(parse_history_log(spark, tables_dir))
