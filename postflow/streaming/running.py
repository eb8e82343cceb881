"""Running continuous queries on their own trigger to the end of their input."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"


def start_counting(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state is small, in one partition per core at most.

    Every batch opens and commits each partition of the state. With Spark's default of 200
    that takes far longer than counting does. A checkpoint keeps the number that it began with.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, before)


def run_until_read(*queries: StreamingQuery) -> None:
    """Let queries work on their triggers until they have read all input, then stop them.

    Where one query reads what another writes, name the writing one first.
    """
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
