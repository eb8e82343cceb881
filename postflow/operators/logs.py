"""Parsing snapshot and history text written by the counting jobs.

History logs are long: a job writes a header and a block of counts every
two seconds for as long as it runs, so one run can hold a large share of
all lines. "Nearest header above" and "previous value of this key" are
therefore computed by a two-level scan: lines are cut into fixed-size
blocks of ``line_no``, each block is scanned on its own, and a small
per-block summary carries the state in from earlier blocks. No window ever
spans a whole run or a whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import HEADER_PATTERN, count_rows, header_time

BLOCK_LINES = 1 << 16


def parse_count_lines(lines: DataFrame, keep: tuple = ("run_id", "app", "line_no")) -> DataFrame:
    """Well-formed count lines as ``keep…, key, n``; every other line dropped."""
    return lines.select(*keep, count_rows(F.col("line")))


def parse_history(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Count lines with the time and number of the batch block they belong to.

    ``batch_time`` is the time of the nearest header above the line in the
    same run (null when none) and ``block`` the number of headers above it.
    A block whose header is missing merges into the previous block.
    """
    marked = lines.select("run_id", "app", "line_no", "line",
                          header_time(F.col("line")).alias("_hdr"),
                          F.floor(F.col("line_no") / block_lines).alias("_blk"))
    is_header = F.col("line").rlike(HEADER_PATTERN)
    marked = marked.withColumn("_is_hdr", is_header)
    per_block = marked.groupBy("run_id", "_blk").agg(
        F.sum(F.col("_is_hdr").cast("int")).alias("_h"),
        F.max_by("_hdr", F.when(F.col("_is_hdr"), F.col("line_no"))).alias("_last"))
    run_order = Window.partitionBy("run_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        "run_id", "_blk",
        F.coalesce(F.sum("_h").over(run_order), F.lit(0)).alias("_h_before"),
        F.last("_last", ignorenulls=True).over(run_order).alias("_t_before"))
    in_block = Window.partitionBy("run_id", "_blk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0)
    scanned = marked.select(
        "*",
        F.sum(F.col("_is_hdr").cast("int")).over(in_block).alias("_h_in"),
        F.last("_hdr", ignorenulls=True).over(in_block).alias("_t_in"))
    counts = scanned.select("run_id", "app", "line_no", "_blk", "_h_in", "_t_in", count_rows(F.col("line")))
    joined = counts.join(carry, ["run_id", "_blk"], "left")
    return joined.select(
        "run_id", "app", "line_no",
        F.coalesce("_t_in", "_t_before").alias("batch_time"),
        (F.col("_h_in") + F.coalesce("_h_before", F.lit(0))).cast("int").alias("block"),
        "key", "n")


def latest_counts(parsed: DataFrame) -> DataFrame:
    """Per (run_id, key) the count of its last line: ``run_id, app, key, n, last_line``."""
    return parsed.groupBy("run_id", "key").agg(
        F.any_value("app").alias("app"), F.max_by("n", "line_no").alias("n"),
        F.max("line_no").alias("last_line")).select("run_id", "app", "key", "n", "last_line")


def falling_totals(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Count lines whose n is below the previous count of the same key in the run.

    The previous count comes from ``lag`` inside a block of lines and, for a
    block's first line of a key, from the last count of that key in earlier
    blocks, found through a small per-block summary.
    """
    keyed = parsed.select("run_id", "key", "line_no", "n",
                          F.floor(F.col("line_no") / block_lines).alias("_blk"))
    in_block = Window.partitionBy("run_id", "key", "_blk").orderBy("line_no")
    with_prev = keyed.withColumn("_prev", F.lag("n").over(in_block))
    last_of_block = keyed.groupBy("run_id", "key", "_blk").agg(F.max_by("n", "line_no").alias("_last"))
    earlier = Window.partitionBy("run_id", "key").orderBy("_blk")
    carry = last_of_block.select("run_id", "key", "_blk",
                                 F.lag("_last").over(earlier).alias("_carry"))
    joined = with_prev.join(carry, ["run_id", "key", "_blk"], "left")
    previous = F.coalesce("_prev", "_carry")
    return (joined.where(F.col("n") < previous)
            .select("run_id", "key", "line_no", previous.alias("previous_n"), "n"))
