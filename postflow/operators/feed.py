"""Feed messages: one message per offset, validation, typed posts, rejects.

A feed delivers at least once, so rows sharing ``msg_offset`` are copies of
one message and are reduced to one before anything is counted. Each message
is parsed once; valid ones become typed posts and the rest are reported
with a reason, so the ingest carries on past bad input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.messages import parse_wrapped, post_fields, reject_reason, single_value
from postflow.functions.text import utc_date

OK = "ok"


def one_per_offset(messages: DataFrame) -> DataFrame:
    """One row per ``msg_offset``.

    Redelivered records are identical copies, so de-duplicating whole rows
    keeps one per offset; it is a hash aggregation on the row that
    combines copies map-side before its shuffle.
    """
    return messages.select("msg_offset", "received_at", "value").dropDuplicates()


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with their parsed document and rejection ``reason`` (null if valid).

    The text is parsed once, as the output of a one-row generator: a later
    filter on the reason cannot be pushed below a generator, so it never
    copies the parse into the filter, and every other expression only
    navigates the parsed value.
    """
    parsed = messages.select("*", F.inline(F.array(F.struct(parse_wrapped(F.col("value")).alias("_wrapped")))))
    parsed = parsed.withColumn("_doc", single_value(F.col("_wrapped"))).drop("_wrapped")
    return parsed.withColumn("reason", reject_reason(F.col("_doc")))


def parse_posts(classified: DataFrame) -> DataFrame:
    """Typed posts of the valid messages: ``msg_offset, received_at, post…``."""
    valid = classified.where(F.col("reason").isNull())
    return valid.select("msg_offset", "received_at", *post_fields(F.col("_doc")))


def rejects(classified: DataFrame) -> DataFrame:
    """Every invalid message: ``msg_offset, raw, reason``."""
    return classified.where(F.col("reason").isNotNull()).select(
        "msg_offset", F.col("value").alias("raw"), "reason")


def reject_summary(classified: DataFrame) -> DataFrame:
    """Messages per (UTC day of arrival, reason), valid ones as 'ok', with daily shares.

    The share divides by the day's total inside a window over the daily
    aggregate, which holds one row per reason.
    """
    reason = F.coalesce(F.col("reason"), F.lit(OK))
    daily = classified.groupBy(utc_date(F.col("received_at")).alias("day"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("messages"))
    day_total = F.sum("messages").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("messages") / day_total)


def first_deliveries(posts: DataFrame) -> DataFrame:
    """For each post id, the delivery with the smallest offset."""
    first = posts.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.min_by(F.struct("msg_offset", "received_at", "text"), "msg_offset").alias("f"))
    return first.select("post_id", "f.msg_offset", "f.received_at", "f.text")
