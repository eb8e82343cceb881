"""Outputs of a streaming job that readers always find whole, in few files.

Each batch's rows go to a folder of their own. An empty marker file then commits
them: its name says which run and batches the folder covers. Readers list the
markers, so they see a batch whole or not at all, at any moment. A batch that is
replayed after a crash finds its marker and adds nothing.

As batches add up, runs of ten neighbouring ones are merged into one folder, ten of
those into a larger one, and so on: a million batches leave some sixty folders. A
merged folder and the ones it replaces may both be listed; readers take the widest.
Replaced folders are removed after a while, when no reader can still be using them.
"""

from __future__ import annotations

import time
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.storage import create_marker, list_names, remove_made

# Folders that this process has made; nothing else is ever removed.
MADE: set[str] = set()

FAN_IN = 10        # neighbouring folders that are merged into one
GRACE_SECONDS = 60  # how long a replaced folder stays for readers that have just listed it


@dataclass(frozen=True)
class Segment:
    """The folder that holds the batches ``first`` to ``last`` of a run."""

    run: int
    first: int
    last: int
    name: str

    @classmethod
    def parse(cls, name: str) -> Segment:
        run, first, last, _ = name.split("-")
        return cls(int(run), int(first), int(last), name)


class CommittedTable:
    """Rows by run and batch under ``root``.

    ``combine`` merges the rows of several batches; without it they are kept side by
    side. Only folders that this process has made are ever removed. What an earlier
    one left stays hidden behind merged folders; :meth:`leftovers` lists it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame] | None = None,
                 grace: float = GRACE_SECONDS, fan_in: int = FAN_IN):
        self.spark, self.root, self.schema, self.combine = spark, root.rstrip("/"), schema, combine
        self.grace, self.fan_in = grace, fan_in
        self.replaced: list[tuple[float, str]] = []

    def listed(self) -> list[Segment]:
        """All committed folders, the widest of those that start with the same batch first."""
        found = [Segment.parse(n) for n in list_names(self.spark, f"{self.root}/commits") if n[0].isdigit()]
        return sorted(found, key=lambda s: (s.run, s.first, -s.last, s.name))

    def segments(self, run: int | None = None) -> list[Segment]:
        """Folders that together hold every batch once, of one run or of all."""
        chosen: list[Segment] = []
        for s in self.listed():
            if run in (None, s.run) and (not chosen or s.run != chosen[-1].run or s.first > chosen[-1].last):
                chosen.append(s)
        return chosen

    def load(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/{s.name}" for s in segments])

    def read(self, run: int | None = None) -> DataFrame:
        """Every committed row of one run or of all; combined where the table has a way to."""
        rows = self.load(self.segments(run))
        return self.combine(rows) if self.combine else rows

    def latest(self, run: int) -> DataFrame:
        """The rows of the run's last batch: a complete snapshot, or nothing before the first."""
        return self.load(self.segments(run)[-1:])

    def commit(self, rows: DataFrame, run: int, batch: int) -> None:
        """Add the rows of a batch, unless they are there already."""
        if not any(s.run == run and s.first <= batch <= s.last for s in self.listed()):
            self._add(rows, run, batch, batch)

    def _add(self, rows: DataFrame, run: int, first: int, last: int) -> None:
        name = f"{run:06d}-{first:012d}-{last:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.root}/data/{name}")
        MADE.add(f"{self.root}/{name}")
        create_marker(self.spark, f"{self.root}/commits/{name}")

    def merge(self, run: int) -> None:
        """Merge neighbouring folders of equal width, but never the last batch, and clear what is replaced.

        Safe to stop and repeat at any point: a merged folder counts only once its marker is there.
        """
        while group := self._full_group(self.segments(run)[:-1]):
            rows = self.load(group)
            rows = self.combine(rows) if self.combine else rows.hint("rebalance")
            self._add(rows, run, group[0].first, group[-1].last)
            self.retire(group)
        self.clear()

    def _full_group(self, segments: list[Segment]) -> list[Segment]:
        levels = [self._level(s) for s in segments]
        for k in range(len(segments) - self.fan_in + 1):
            if len(set(levels[k:k + self.fan_in])) == 1:
                return segments[k:k + self.fan_in]
        return []

    def _level(self, segment: Segment) -> int:
        """How often the folder's rows have been merged, by the number of its batches."""
        level, batches = 0, segment.last - segment.first + 1
        while batches >= self.fan_in:
            level, batches = level + 1, batches // self.fan_in
        return level

    def replace(self, rows: DataFrame, run: int, batch: int) -> None:
        """Commit a snapshot that takes the place of all earlier ones."""
        self.commit(rows, run, batch)
        waiting = {name for _, name in self.replaced}
        self.retire([s for s in self.listed() if (s.run, s.last) < (run, batch) and s.name not in waiting])
        self.clear()

    def retire(self, segments: list[Segment]) -> None:
        """Let go of replaced folders: they are removed once the grace period is over."""
        self.replaced += [(time.monotonic(), s.name) for s in segments if f"{self.root}/{s.name}" in MADE]

    def drop_earlier_runs(self, run: int) -> None:
        """On a fresh start: let go of what earlier runs have written."""
        self.retire([s for s in self.listed() if s.run < run])
        self.clear()

    def clear(self) -> None:
        """Remove folders that were replaced longer ago than the grace period."""
        now = time.monotonic()
        for since, name in [r for r in self.replaced if now - r[0] >= self.grace]:
            remove_made(self.spark, f"{self.root}/commits/{name}")
            remove_made(self.spark, f"{self.root}/data/{name}")
            MADE.discard(f"{self.root}/{name}")
            self.replaced.remove((since, name))

    def leftovers(self) -> list[str]:
        """Folders that merged ones have replaced but another process has made, for an operator to remove."""
        needed = {s.name for s in self.segments()}
        found = [n for n in list_names(self.spark, f"{self.root}/data") if n not in needed and f"{self.root}/{n}" not in MADE]
        return [f"{self.root}/data/{n}" for n in found]


def registered_runs(spark: SparkSession, root: str) -> list[str]:
    return [n for n in list_names(spark, f"{root}/runs") if n[0].isdigit()]


def latest_run(spark: SparkSession, root: str) -> int:
    """Number of the run that readers should look at; 0 before the first."""
    return max((int(n.split("-")[0]) for n in registered_runs(spark, root)), default=0)


def current_run(spark: SparkSession, root: str, checkpoint: str) -> int:
    """Number of the run that ``checkpoint`` belongs to, from a register under ``root``.

    A checkpoint that isn't the last registered one is a fresh start and gets the next number.
    """
    mark, latest = f"{zlib.crc32(checkpoint.encode()):08x}", latest_run(spark, root)
    if f"{latest:06d}-{mark}" not in registered_runs(spark, root):
        latest += 1
        create_marker(spark, f"{root}/runs/{latest:06d}-{mark}")
    return latest


def total_counts(*keys: str, values: tuple = ("n",)) -> Callable[[DataFrame], DataFrame]:
    """Combines counts of several batches by adding ``values`` per key."""
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    return combine
