"""Time-bucketed counts: tumbling windows, running totals, spikes, lateness.

Intervals are aligned to the epoch in UTC, start inclusive. Running totals
have a row for every interval, idle ones included. They are added up in blocks
of intervals, so a key's whole series is never in one task, however short the
interval and however long the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import format_header

SLOTS_PER_BLOCK = 4096  # intervals whose running totals are added up together


def interval_seconds(interval: str) -> int:
    """Length of an interval such as '1 hour' or '2 seconds', in seconds."""
    amount, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval holding ``ts``."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def windowed_counts(occurrences: DataFrame, ts_col: str, keys: tuple, interval: str = "1 hour") -> DataFrame:
    """Occurrences per (window, keys…): ``window_start, window_end, keys…, n``."""
    seconds = interval_seconds(interval)
    start = interval_start(F.col(ts_col), seconds)
    counts = occurrences.groupBy(start.alias("window_start"), *keys).agg(F.count(F.lit(1)).alias("n"))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds))
    return counts.select("window_start", end.alias("window_end"), *keys, "n")


def running_totals(occurrences: DataFrame, ts_col: str, keys: tuple, interval: str = "1 hour") -> DataFrame:
    """Every key's running total at the end of every interval.

    For each key, one row per interval end from the interval of its first
    occurrence to the interval of the last occurrence of any key:
    ``batch_time, keys…, n`` where n counts occurrences before batch_time.
    """
    seconds = interval_seconds(interval)
    counts = windowed_counts(occurrences, ts_col, keys, interval)
    last_end = counts.agg(F.max("window_end")).scalar()
    changes = counts.select(*keys, _slot(F.col("window_end"), seconds).alias("slot"), "n").withColumn("last", _slot(last_end, seconds))
    totals = totals_by_slot(changes, keys)
    return totals.select(F.timestamp_seconds(F.col("slot") * seconds).alias("batch_time"), *keys, "n")


def _slot(end: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(end) / seconds)


def totals_by_slot(changes: DataFrame, keys: tuple, block: int = SLOTS_PER_BLOCK) -> DataFrame:
    """Running totals ``keys…, slot, n`` for every slot from a key's first change to ``last``.

    ``changes`` holds ``keys…, slot, n, last``, one row for each key and slot in which
    something was added; slots are whole numbers. Sums run within blocks of slots, and
    only one row per block is summed over a key's whole series. A total then fills the
    slots up to the next change, again block by block.
    """
    placed = changes.withColumn("_block", F.floor(F.col("slot") / block))
    blocks = placed.groupBy(*keys, "_block").agg(F.sum("n").alias("_added"), F.min("slot").alias("_first"))
    series = Window.partitionBy(*keys).orderBy("_block")
    carried = blocks.select(*keys, "_block", (F.sum("_added").over(series) - F.col("_added")).alias("_before"),
                            F.lead("_first").over(series).alias("_next_block"))
    inside = Window.partitionBy(*keys, "_block").orderBy("slot")
    summed = placed.select(*keys, "_block", "slot", "last", F.sum("n").over(inside).alias("_sum"), F.lead("slot").over(inside).alias("_next"))
    until = F.coalesce("_next", F.col("_next_block"), F.col("last") + 1) - 1
    stretches = summed.join(carried, [*keys, "_block"]).select(
        *keys, (F.col("_before") + F.col("_sum")).cast("bigint").alias("n"), F.col("slot").alias("_from"), until.alias("_until"))
    cut = stretches.select("*", F.explode(F.sequence(F.floor(F.col("_from") / block), F.floor(F.col("_until") / block))).alias("_part"))
    slots = F.sequence(F.greatest("_from", F.col("_part") * block), F.least("_until", F.col("_part") * block + block - 1))
    return cut.select(*keys, F.explode(slots).alias("slot"), "n")


def top_per_interval(history: DataFrame, k: int = 10, key: str = "tag") -> DataFrame:
    """The k largest running totals at each interval end, ties by key."""
    spec = Window.partitionBy("batch_time").orderBy(F.desc("n"), F.asc(key))
    ranked = history.withColumn("rank", F.row_number().over(spec).cast("int"))
    return ranked.where(F.col("rank") <= k).select("batch_time", "rank", key, "n")


def spike_hours(hourly: DataFrame, key: str = "tag", hours: int = 24, min_count: int = 20,
                factor: float = 3.0) -> DataFrame:
    """Hours whose count reaches ``min_count`` and ``factor`` times the trailing mean.

    The baseline is the mean over the ``hours`` preceding hours, a missing
    hour counting 0, so it is the sum over that range divided by ``hours``.
    """
    t = F.unix_seconds("window_start")
    trailing = Window.partitionBy(key).orderBy(t).rangeBetween(-hours * 3600, -1)
    with_base = hourly.withColumn(
        "baseline", F.coalesce(F.sum("n").over(trailing), F.lit(0)).cast("double") / hours)
    return (with_base.where((F.col("n") >= min_count) & (F.col("n") >= F.col("baseline") * factor))
            .select("window_start", key, "n", "baseline"))


def late_posts(posts: DataFrame, delay_seconds: int = 600, interval: str = "1 hour") -> DataFrame:
    """Per hour of creation: posts, late posts, largest lag in whole seconds."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("ts")
    start = interval_start(F.col("ts"), interval_seconds(interval))
    return posts.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(lag_us > delay_seconds * 1_000_000, True)).alias("late"),
        F.floor(F.max(lag_us) / 1_000_000).cast("bigint").alias("max_lag_seconds"))


def batch_headers(times: DataFrame, ts_col: str, interval: str = "2 seconds") -> DataFrame:
    """History header lines for the ends of the intervals that hold a time."""
    seconds = interval_seconds(interval)
    end = interval_start(F.col(ts_col), seconds) + F.make_dt_interval(secs=F.lit(seconds))
    ends = times.select(end.alias("batch_time")).distinct()
    return ends.select("batch_time", format_header(F.col("batch_time")).alias("header"))
