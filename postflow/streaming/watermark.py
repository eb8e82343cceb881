"""Hourly watched-hashtag counts by event time over a post stream.

Posts arrive in ingest order; a watermark on the creation time bounds how
late a post may be. Counts per (hour, tag) are kept in the state store and
each micro-batch's updated rows are written, with the batch id, to an
update log partitioned by batch (a replayed batch overwrites its own
partition). The current counts are the latest row per (hour, tag) in the
log. Posts older than the watermark are dropped by the engine, and a
window's state is released once the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.hashtags import watched_occurrences
from postflow.operators.lines import post_tokens
from postflow.streaming.running import start_counting


def hourly_watched_stream(posts: DataFrame, watch: DataFrame, stop: DataFrame,
                          delay: str = "1 hour", interval: str = "1 hour") -> DataFrame:
    tokens = post_tokens(posts.withWatermark("ts", delay), keep=("post_id", "ts"))
    occ = watched_occurrences(tokens, watch, stop)
    counts = occ.groupBy(F.window("ts", interval).alias("w"), "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "tag", "n")


def update_log_writer(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return handle


def start_hourly(posts: DataFrame, watch: DataFrame, stop: DataFrame, out_dir: str,
                 delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    counts = hourly_watched_stream(posts, watch, stop, delay)
    writer = (counts.writeStream.outputMode("update").foreachBatch(update_log_writer(f"{out_dir}/updates"))
              .option("checkpointLocation", f"{out_dir}/checkpoint")
              .trigger(**(trigger or {"processingTime": "2 seconds"})))
    return start_counting(posts.sparkSession, writer)


def current_counts(updates: DataFrame) -> DataFrame:
    """Latest count per (hour, tag) from the update log."""
    latest = updates.groupBy("window_start", "window_end", "tag").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("window_start", "window_end", "tag", "n")
