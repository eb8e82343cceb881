"""First delivery of each post from an at-least-once feed stream.

Messages are validated and parsed per row; a streaming aggregation keeps, for
each post id, the delivery with the smallest offset and the time of the batch
that brought the id first. A batch passes on only the posts that are new in it.
Later deliveries, redelivered records and newer versions add nothing. The posts
of a batch form a partition of a Parquet table, which a replay of the batch
writes again, so every post is there once, also after a restart.

The state holds one delivery per post id seen; use the RocksDB state store for
large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.feed import classify_messages, parse_posts
from postflow.params import BATCH_INTERVAL
from postflow.streaming.watermark import update_log_writer

FIRST_SCHEMA = "post_id BIGINT, msg_offset BIGINT, received_at TIMESTAMP, text STRING"


def first_delivery_stream(messages: DataFrame) -> DataFrame:
    """Streaming first deliveries: ``post_id, msg_offset, received_at, text``.

    Run it in update mode. In a stream the current time is the same for all rows
    of a batch, and a replayed batch keeps it.
    """
    posts = parse_posts(classify_messages(messages)).where("post_id IS NOT NULL")
    seen = posts.withColumn("batch_time", F.current_timestamp()).groupBy("post_id").agg(
        F.min_by(F.struct("msg_offset", "received_at", "text"), "msg_offset").alias("first"),
        F.min("batch_time").alias("first_seen"))
    return (seen.where(F.col("first_seen") == F.current_timestamp())
            .select("post_id", "first.msg_offset", "first.received_at", "first.text"))


def start_dedup(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append first deliveries to ``out_dir/first_deliveries``, partitioned by ``batch_id``."""
    return (first_delivery_stream(messages).writeStream.outputMode("update")
            .foreachBatch(update_log_writer(f"{out_dir}/first_deliveries"))
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start())
