"""What is trending now: the tags of the last hour, with the mood of their lines.

Windows overlap, so lines are counted once per slot between two window starts, and a
window adds up its slots. Each batch commits its counts by slot and tag. They add up
whatever the batches are, and late lines simply add to their old slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.text import is_hashtag, norm_tag, space_tokens
from postflow.operators.hashtags import rank_top
from postflow.operators.sentiment import SentimentScorer
from postflow.params import BATCH_INTERVAL, TOP_K
from postflow.streaming.committed import CommittedTable, current_run, total_counts

VALUES = ("n", "pos", "neg", "neu")
SLOTS = "slot TIMESTAMP, tag STRING, n BIGINT, pos BIGINT, neg BIGINT, neu BIGINT"


def slot_counts(lines: DataFrame, scorer: SentimentScorer, slide: str) -> DataFrame:
    """``slot, tag``, occurrences, and lines by mood. Lines without a tag aren't scored."""
    line = F.regexp_replace("line", r"\r\z", "")
    tags = F.filter(F.transform(F.filter(space_tokens(line), is_hashtag), norm_tag), lambda t: t != "")
    tagged = lines.select(F.window("arrived_at", slide).start.alias("slot"), line.alias("line"), tags.alias("tags")).where(F.size("tags") > 0)
    moods = scorer.label(tagged, "line", carry=("slot", "tags"))
    each = moods.select("slot", "tags", "sentiment", F.explode(F.array_distinct("tags")).alias("tag"))
    repeats = F.size(F.filter("tags", lambda t: t == F.col("tag")))
    return each.groupBy("slot", "tag").agg(F.sum(repeats).alias("n"), *[F.count_if(F.col("sentiment") == m).alias(m) for m in VALUES[1:]])


def top_by_window(slots: DataFrame, length: str, slide: str, top: int) -> DataFrame:
    """``window_start, rank, tag, n, pos, neg, neu``: the ``top`` tags of every window that holds one."""
    windows = slots.groupBy(F.window("slot", length, slide).start.alias("window_start"), "tag").agg(*[F.sum(v).alias(v) for v in VALUES])
    return rank_top(windows, top, partition=("window_start",)).select("window_start", "rank", "tag", *VALUES)


class TrendingNow:
    """Counts under ``root`` for windows of ``length`` that start every ``slide``.

    ``length`` must be a multiple of ``slide``.
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame, root: str, length: str = "1 hour", slide: str = "10 minutes",
                 checkpoint: str | None = None):
        self.scorer, self.length, self.slide = SentimentScorer(lexicon, modifiers), length, slide
        self.checkpoint = checkpoint or f"{root}/checkpoint"
        self.run = current_run(lexicon.sparkSession, root, self.checkpoint)
        self.table = CommittedTable(lexicon.sparkSession, f"{root}/slots", SLOTS, total_counts("slot", "tag", values=VALUES))

    def top(self, k: int = TOP_K) -> DataFrame:
        """The ``k`` tags with most occurrences in each window so far."""
        return top_by_window(self.table.read(self.run), self.length, self.slide, k)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        self.table.commit(slot_counts(lines, self.scorer, self.slide), self.run, batch_id)
        self.table.merge(self.run)

    def start(self, lines: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (lines.writeStream.foreachBatch(self.add).option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start())
