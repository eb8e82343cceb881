"""Live charts against the batch jobs, read while they run, restarted and started afresh."""

import threading
from collections import Counter

import pytest

from postflow.plans import feed, live
from postflow.sources.tables import SCHEMAS
from postflow.streaming.committed import CommittedTable, current_run, latest_run
from postflow.streaming.live_charts import LiveCharts, read_chart
from postflow.streaming.running import run_until_read


def batch_charts(spark, tables):
    trending = {("trending", r.tag, r.n) for r in feed.feed_trending_counts(spark, tables).where("rank <= 10").collect()}
    return trending | {("sentiment", f"{r.topic}:{r.sentiment}", r.n) for r in feed.feed_topic_sentiment_counts(spark, tables).collect()}


def test_charts_equal_the_batch_jobs(spark, tables):
    got = live.live_feed_charts(spark, tables).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == batch_charts(spark, tables)


def test_a_polling_reader_sees_whole_refreshes_through_restarts_and_fresh_starts(spark, sf001, scratch):
    messages = spark.read.schema(SCHEMAS["feed_messages"]).parquet(f"{sf001}/feed_messages.parquet")
    for k, part in enumerate(messages.randomSplit([1.0] * 4, seed=1)):  # copies of a message land in different files
        part.coalesce(1).write.parquet(f"{scratch}/in/{k}")
    stream = (spark.readStream.schema(SCHEMAS["feed_messages"]).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{scratch}/in"))
    out, seen, stop = f"{scratch}/out", [], threading.Event()

    def poll():
        while not stop.is_set():
            stop.wait(0.3)
            seen.append([(name, read_chart(spark, out, name).collect()) for name in ("trending", "sentiment")])

    def charts(checkpoint):
        return LiveCharts(spark, out, live.feed_charts(spark, sf001), f"{scratch}/{checkpoint}", console=False)

    reader = threading.Thread(target=poll)
    reader.start()
    try:
        query = charts("first").start(stream, {"processingTime": "0 seconds"})
        while not query.recentProgress:
            query.awaitTermination(1)
        query.stop()
        resumed = charts("first")
        run_until_read(resumed.start(stream, {"processingTime": "0 seconds"}))
        first = {(name, r.key, r.n) for name in ("trending", "sentiment") for r in resumed.snapshot(name).collect()}
        fresh = charts("second")
        assert fresh.snapshot("trending").count() == 0 and fresh.history("trending").count() > 0 == fresh.history("sentiment").count()
        run_until_read(fresh.start(stream, {"processingTime": "0 seconds"}))
    finally:
        stop.set()
        reader.join()
    assert first == batch_charts(spark, sf001)
    whole = {name: Counter((r.batch_time, r.key, r.n) for c in (resumed, fresh) for r in c.shown[name].read().collect()) for name in ("trending", "sentiment")}
    refreshes = {name: {t: sum(1 for k in whole[name] if k[0] == t) for t, _, _ in whole[name]} for name in whole}
    polled = [(name, rows) for both in seen for name, rows in both if rows]
    assert polled
    for name, rows in polled:
        assert len({r.batch_time for r in rows}) == 1
        assert refreshes[name].get(rows[0].batch_time, len(rows)) == len(rows)


def test_a_stopped_merge_doubles_nothing(spark, scratch):
    class Stopped(CommittedTable):
        def retire(self, segments):
            raise OSError("stopped before the old folders were let go")

    rows = spark.createDataFrame([("a", 1)], "key string, n long")
    table = Stopped(spark, f"{scratch}/t", "key STRING, n BIGINT")
    for batch in range(11):
        table.commit(rows, 1, batch)
    with pytest.raises(OSError):
        table.merge(1)
    again = CommittedTable(spark, f"{scratch}/t", "key STRING, n BIGINT", grace=0)
    assert again.read().count() == 11
    again.merge(1)
    assert again.read().count() == 11


def test_runs_are_numbered_by_checkpoint(spark, scratch):
    assert latest_run(spark, scratch) == 0
    assert [current_run(spark, scratch, c) for c in ("x", "x", "y", "y", "x")] == [1, 1, 2, 2, 3]
    assert latest_run(spark, scratch) == 3
