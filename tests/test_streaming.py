"""Streaming jobs: batch-by-batch totals, restarts, replays, sinks, dedup."""

import collections
import datetime as dt
import glob
import os

import duckdb
import pytest
from postflow.streaming import dedup

WATCH = ["#COVID19", "#NoVaccinePassports", "#DeltaVariant", "#CovidVaccine", "#vaccines"]
ONCE = {"availableNow": True}


def put_file(folder, name, lines, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def printed_batches(capsys):
    """Console lines since the last call, one list per batch, without the headers."""
    batches = []
    for line in capsys.readouterr().out.splitlines():
        if line.startswith("-----------"):
            batches.append([])
        elif batches:
            batches[-1].append(line)
    return batches


def _dicts(spark, path):
    return [spark.read.parquet(f"{path}/{t}.parquet") for t in ("topic_keywords", "lexicon", "modifier_words")]


def test_dedup_keeps_smallest_offset_across_batches_and_restarts(spark, scratch):
    schema = "msg_offset BIGINT, received_at TIMESTAMP, value STRING"
    at = dt.datetime(2026, 6, 1)

    # Made-up feed messages: post 1 delivered twice in one batch and again later.
    def msg(offset, post, text):
        return (offset, at, f'{{"id": {post}, "text": "{text}"}}')

    first = [msg(5, 1, "later copy"), msg(3, 1, "first"), msg(3, 1, "first"), msg(4, 2, "two"), (6, at, "{bad")]
    spark.createDataFrame(first, schema).write.parquet(f"{scratch}/in/0")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    dedup.start_dedup(stream, f"{scratch}/out", ONCE).awaitTermination()
    spark.createDataFrame([msg(9, 1, "newer"), msg(10, 3, "three")], schema).write.parquet(f"{scratch}/in/1")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    dedup.start_dedup(stream, f"{scratch}/out", ONCE).awaitTermination()
    got = sorted((r.post_id, r.msg_offset, r.text) for r in spark.read.parquet(f"{scratch}/out/first_deliveries").collect())
    assert got == [(1, 3, "first"), (2, 4, "two"), (3, 10, "three")]


def test_dedup_calls_no_python_per_post(spark, sf001, capsys):
    messages = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    stream = spark.readStream.schema(messages.schema).option("pathGlobFilter", "feed_messages.parquet").parquet(sf001)
    dedup.first_delivery_stream(stream).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
