"""Two live charts from one feed: trending hashtags, and topics with their moods.

One streaming query drops repeated messages by their offset and hands each batch to
both charts. A chart adds the batch's counts to its own, and commits the new totals
as a snapshot with the batch's time. The last snapshot is what the chart shows; all
of them are its history. Counts, snapshots and rejected messages are committed by
batch id, so a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.text import format_count, format_header
from postflow.operators.feed import classify_messages, parse_posts, rejects
from postflow.operators.lines import frame_lines
from postflow.params import BATCH_INTERVAL
from postflow.streaming.committed import CommittedTable, current_run, latest_run, total_counts
from postflow.streaming.sinks import utc_now

COUNTS = "key STRING, n BIGINT"
SNAPSHOTS = "key STRING, n BIGINT, batch_time TIMESTAMP"
REJECTS = "msg_offset BIGINT, raw STRING, reason STRING"


@dataclass
class Chart:
    """What a chart counts and shows.

    ``keep`` selects posts, ``count`` turns their lines into ``key, n``, ``top`` limits
    the snapshot and ``keep_history`` tells whether earlier runs stay in the history.
    """

    name: str
    keep: Callable[[DataFrame], DataFrame]
    count: Callable[[DataFrame], DataFrame]
    top: int | None = None
    keep_history: bool = True


class LiveCharts:
    """The outputs of a feed's charts under ``root``, for the query that writes them and for readers.

    A checkpoint that is new to ``root`` starts from zero: its snapshots replace the old ones.
    """

    def __init__(self, spark: SparkSession, root: str, charts: list[Chart], checkpoint: str, console: bool = True,
                 clock: Callable[[], dt.datetime] = utc_now, **table_args):
        self.spark, self.charts, self.checkpoint, self.console, self.clock = spark, charts, checkpoint, console, clock
        self.root, self.run = root, current_run(spark, root, checkpoint)
        self.counts = {c.name: CommittedTable(spark, f"{root}/{c.name}/counts", COUNTS, total_counts("key"), **table_args) for c in charts}
        self.shown = {c.name: CommittedTable(spark, f"{root}/{c.name}/history", SNAPSHOTS, **table_args) for c in charts}
        self.rejected = CommittedTable(spark, f"{root}/rejected", REJECTS, **table_args)
        for table in [*self.counts.values(), *(self.shown[c.name] for c in charts if not c.keep_history)]:
            table.drop_earlier_runs(self.run)

    def snapshot(self, chart: str) -> DataFrame:
        """``key, n, batch_time`` as the chart shows them now."""
        return read_chart(self.spark, self.root, chart)

    def history(self, chart: str) -> DataFrame:
        """Every refresh of the chart, those of earlier runs too where it keeps them."""
        kept = next(c.keep_history for c in self.charts if c.name == chart)
        return self.shown[chart].read(None if kept else self.run)

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        """Take a batch of messages into all charts."""
        now = self.clock()
        messages = classify_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.rejected.commit(rejects(messages), self.run, batch_id)
            for chart in self.charts:
                posts = chart.keep(parse_posts(messages))
                if self.console:
                    print_lines(posts.select("text"))
                counts = self.counts[chart.name]
                counts.commit(chart.count(frame_lines(posts, keep=("msg_offset",))), self.run, batch_id)
                totals = counts.read(self.run).orderBy(F.desc("n"), "key")
                totals = totals.limit(chart.top) if chart.top else totals
                self.shown[chart.name].commit(totals.withColumn("batch_time", F.lit(now)), self.run, batch_id)
                if self.console:
                    shown = self.snapshot(chart.name)
                    print_lines(self.spark.range(1).select(format_header(F.lit(now))))
                    print_lines(shown.select(format_count(F.col("key"), F.col("n"))))
        finally:
            messages.unpersist()
        for table in (self.rejected, *self.counts.values(), *self.shown.values()):
            table.merge(self.run)

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the query over a stream of feed messages; it refreshes every 2 seconds by default."""
        once = messages.select("msg_offset", "received_at", "value").dropDuplicates(["msg_offset"])
        return (once.writeStream.foreachBatch(self.refresh).option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start())


def read_chart(spark: SparkSession, root: str, chart: str) -> DataFrame:
    """``key, n, batch_time`` of a chart's last refresh, for readers that poll ``root``.

    It is always one whole refresh of the latest run, and empty until that has one.
    """
    return CommittedTable(spark, f"{root}/{chart}/history", SNAPSHOTS).latest(latest_run(spark, root))


def print_lines(rows: DataFrame) -> None:
    """Print a one-column table, one partition at a time."""
    for (line,) in rows.toLocalIterator():
        print(line)
