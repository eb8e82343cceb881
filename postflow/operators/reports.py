"""Topic-sentiment reports: pivot, totals, shares and the ordered report.

Inputs are counts per (topic, sentiment), already aggregated, so every step
here works on a table bounded by the size of the topic dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import key_sentiment, key_topic, make_key, sentiment_slot


def sentiment_pivot(counts: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per (by…, topic): ``pos, neg, neu`` counts, 0 when absent.

    'neu' fills neu, 'neg' fills neg and any other label fills pos.
    """
    slot = sentiment_slot(F.col("sentiment"))

    def total(i):
        return F.coalesce(F.sum(F.when(slot == i, F.col("n"))), F.lit(0)).cast("bigint")

    return counts.groupBy(*by, "topic").agg(total(0).alias("pos"), total(1).alias("neg"),
                                            total(2).alias("neu"))


def topic_totals(pivot: DataFrame) -> DataFrame:
    return pivot.withColumn("total", F.col("pos") + F.col("neg") + F.col("neu"))


def sentiment_shares(totals: DataFrame) -> DataFrame:
    """Each label's share of its topic's lines; null when the total is 0."""
    def share(c):
        return F.try_divide(F.col(c).cast("double"), F.col("total").cast("double"))
    return totals.select("*", share("pos").alias("pos_share"), share("neg").alias("neg_share"),
                         share("neu").alias("neu_share"))


def ordered_report(shares: DataFrame) -> DataFrame:
    """The report in ascending binary order of topic, numbered from 1."""
    position = F.row_number().over(Window.orderBy("topic")).cast("int")
    return shares.select(position.alias("position"), "*").orderBy("position")


def key_counts(counts: DataFrame) -> DataFrame:
    """Counts with the 'topic:sentiment' text key of snapshot and history files."""
    return counts.withColumn("key", make_key(F.col("topic"), F.col("sentiment")))


def split_keys(df: DataFrame, key_col: str = "key") -> DataFrame:
    """``df`` with ``topic`` and ``sentiment`` split from a 'topic:sentiment' key."""
    return df.withColumn("topic", key_topic(F.col(key_col))).withColumn(
        "sentiment", key_sentiment(F.col(key_col)))


def chart_counts(parsed: DataFrame) -> DataFrame:
    """Per run and topic, the last count of each chart slot, then the shares.

    Within a run the count line with the highest ``line_no`` wins per
    (topic, slot), so a key repeated in a snapshot keeps its last value.
    """
    keyed = split_keys(parsed).withColumn("slot", sentiment_slot(F.col("sentiment")))
    last = keyed.groupBy("run_id", "topic", "slot").agg(F.max_by("n", "line_no").alias("n"))

    def slot_value(i):
        return F.coalesce(F.max(F.when(F.col("slot") == i, F.col("n"))), F.lit(0)).cast("bigint")

    pivot = last.groupBy("run_id", "topic").agg(slot_value(0).alias("pos"), slot_value(1).alias("neg"),
                                                slot_value(2).alias("neu"))
    return sentiment_shares(topic_totals(pivot)).orderBy("run_id", "topic")
