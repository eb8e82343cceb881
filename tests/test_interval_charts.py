"""Interval charts and block-wise running totals against plain recounts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.operators.timeline import totals_by_slot
from postflow.plans import live, relay
from postflow.sources.tables import read_table

SIX_HOURS = 6 * 3600


def recount(events: list, starts: list, top: int | None = None) -> set:
    """``batch_id, key, n`` from (interval, key) events, by counting anew after every interval."""
    found, totals = set(), Counter()
    for number, start in enumerate(starts):
        totals.update(key for at, key in events if at == start)
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        found |= {(number, key, n) for key, n in ranked[:top]}
    return found


@pytest.fixture(scope="module")
def expected(spark, tables):
    lines = read_table(spark, tables, "relay_lines").withColumn("at", F.floor(F.unix_seconds("arrived_at") / SIX_HOURS))
    starts = [r.at for r in lines.select("at").distinct().orderBy("at").collect()]
    watch, stop = ({r.tag for r in read_table(spark, tables, "tag_lists").where(F.col("list_name") == name).collect()} for name in ("watch", "stop"))
    tags = [(r.at, t.strip("#").lower()) for r in lines.collect() for t in (r.line or "").split(" ") if t in watch]
    moods = relay._classified(spark, tables, carry=("topic", "arrived_at")).select(
        F.floor(F.unix_seconds("arrived_at") / SIX_HOURS), F.concat_ws(":", "topic", "sentiment")).collect()
    return {"trending": recount([e for e in tags if e[1] not in stop], starts, 10), "sentiment": recount([tuple(m) for m in moods], starts)}


def check(rows, expected, last):
    got = {}
    for r in rows:
        got.setdefault((r.output, r.app, r.run), []).append((r.batch_id, r.key, r.n))
    assert set(got) == {("snapshot", "trending", 2), ("snapshot", "sentiment", 2), ("history", "trending", 1),
                        ("history", "trending", 2), ("history", "sentiment", 2)}
    for (output, app, _), found in got.items():
        assert len(found) == len(set(found))
        assert set(found) == {r for r in expected[app] if output == "history" or r[0] == last}


def test_readers_find_both_runs_as_counted_anew(spark, tables, expected):
    check(live.stream_output_retention(spark, tables).collect(), expected, max(r[0] for r in expected["sentiment"]))


def test_totals_fill_idle_slots_over_many_blocks(spark):
    changes = [("a", 3, 2), ("a", 4, 1), ("a", 17, 5), ("b", 9, 1), ("b", 30, 1)]
    rows = spark.createDataFrame(changes, "k string, slot long, n long").withColumn("last", F.lit(31).cast("long"))
    got = [(r.k, r.slot, r.n) for r in totals_by_slot(rows, ("k",), block=4).collect()]
    wanted = [(k, s, sum(n for key, at, n in changes if key == k and at <= s)) for k, first in (("a", 3), ("b", 9)) for s in range(first, 32)]
    assert sorted(got) == wanted
