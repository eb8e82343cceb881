"""Reading snapshot text back into (key, count) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import count_rows
from postflow.sources.relay import read_lines


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Well-formed count lines of a snapshot folder as ``key, n``."""
    return read_lines(spark, path).select(count_rows(F.col("line")))
