"""Charts of a line stream with a history by interval, kept small for as long as the stream runs.

A chart stores what each interval of arrival time has added to its keys, not the totals
after it. Counts of many batches can then be added up into few folders without losing a
total: readers get the total after any interval by summing up to it. Late lines and
batches that hold several intervals, as after a standstill, need no special care.

Each batch is committed whole together with a mark for every interval that had lines, so
readers never find half of one. Nothing else is stored between the lines and the counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.hashtags import rank_top
from postflow.operators.timeline import interval_seconds, interval_start, totals_by_slot
from postflow.params import BATCH_INTERVAL
from postflow.streaming.committed import CommittedTable, current_run, total_counts

ADDED = "run INT, start TIMESTAMP, key STRING, n BIGINT"


@dataclass
class IntervalChart:
    """``count`` turns lines with their ``start`` into ``start, key, n``.

    ``top`` limits what is shown after each interval. Without ``keep_history`` a fresh
    start clears what earlier runs have counted.
    """

    name: str
    count: Callable[[DataFrame], DataFrame]
    top: int | None = None
    keep_history: bool = True


class IntervalCharts:
    """Charts under ``root`` of one stream of ``arrived_at, line``.

    A checkpoint that is new to ``root`` is a fresh start: totals begin at zero.
    """

    def __init__(self, spark: SparkSession, root: str, charts: list[IntervalChart], checkpoint: str,
                 interval: str = "6 hours", **table_args):
        self.charts, self.checkpoint, self.seconds = {c.name: c for c in charts}, checkpoint, interval_seconds(interval)
        self.run = current_run(spark, root, checkpoint)
        self.added = {c.name: CommittedTable(spark, f"{root}/{c.name}", ADDED, total_counts("run", "start", "key"), **table_args) for c in charts}
        for chart in charts:
            if not chart.keep_history:
                self.added[chart.name].drop_earlier_runs(self.run)

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        """Take a batch of lines into all charts; one that was taken before changes nothing."""
        lines = batch.withColumn("start", interval_start(F.col("arrived_at"), self.seconds))
        marks = lines.groupBy("start").agg(F.count(F.lit(1)).alias("n")).select("start", F.lit(None).cast("string").alias("key"), "n")
        for name, chart in self.charts.items():
            rows = chart.count(lines).select("start", "key", "n").unionByName(marks)
            self.added[name].commit(rows.select(F.lit(self.run).alias("run"), "*").hint("rebalance"), self.run, batch_id)
            self.added[name].merge(self.run)

    def start(self, lines: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (lines.writeStream.foreachBatch(self.refresh).option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start())

    def history(self, name: str) -> DataFrame:
        """``run, batch_id, key, n``: totals after each interval that had lines, numbered from 0 in each run."""
        chart = self.charts[name]
        rows = self.added[name].read(None if chart.keep_history else self.run)
        run = Window.partitionBy("run")
        numbers = rows.where("key IS NULL").select("run", "start", (F.row_number().over(run.orderBy("start")) - 1).cast("bigint").alias("slot"),
                                                   (F.count(F.lit(1)).over(run) - 1).alias("last"))
        totals = totals_by_slot(rows.where("key IS NOT NULL").join(numbers, ["run", "start"]), ("run", "key"))
        shown = totals.withColumnRenamed("slot", "batch_id")
        return rank_top(shown, chart.top, order=("n", "key"), partition=("run", "batch_id")).select("run", "batch_id", "key", "n")

    def snapshot(self, name: str) -> DataFrame:
        """``run, batch_id, key, n``: the totals of the current run after its last interval."""
        rows = self.added[name].read(self.run)
        last = rows.where("key IS NULL").agg(F.count(F.lit(1)) - 1).scalar()
        totals = rows.where("key IS NOT NULL").groupBy("run", "key").agg(F.sum("n").alias("n")).withColumn("batch_id", last)
        top = self.charts[name].top
        return (totals.orderBy(F.desc("n"), "key").limit(top) if top else totals).select("run", "batch_id", "key", "n")

    def shown(self) -> DataFrame:
        """``output, app, run, batch_id, key, n``: the snapshot and the history of every chart."""
        parts = [read(name).select(F.lit(output).alias("output"), F.lit(name).alias("app"), "*")
                 for name in self.charts for output, read in (("snapshot", self.snapshot), ("history", self.history))]
        return reduce(DataFrame.unionByName, parts)
