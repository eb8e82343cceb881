"""Alerts for watched hashtags that run well above their trailing hourly average.

The state of a tag is its count in the current hour and a ring of the 24 hours before
it. Lines must reach the stream in the order of their arrival, all lines of one instant
in the same batch. An alert leaves with the batch that triggers it. The file
sink's commit log keeps a restarted query from repeating it.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postflow.functions.text import space_tokens
from postflow.operators.hashtags import watched_occurrences
from postflow.params import BATCH_INTERVAL

# The state function runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR = 3_600_000_000  # microseconds
HOURS = 24            # in the baseline
ALERTS = "window_start TIMESTAMP, tag STRING, alerted_at TIMESTAMP, n BIGINT, baseline DOUBLE"
STATE = "hour LONG, n LONG, alerted BOOLEAN, ring ARRAY<LONG>"


def count_instants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences per tag and instant, counted before they are shuffled to the tag's state."""
    for rows in batches:
        yield rows.groupby(["tag", "at"], as_index=False).agg(n=("n", "sum"))


def alert_finder(min_count: int, factor: int):
    """State function for one tag: ``min_count`` and ``factor`` times the baseline must both be reached."""
    def find(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        instants = Counter()
        for rows in batches:
            for at, n in zip(rows["at"].tolist(), rows["n"].tolist()):
                instants[at] += n
        hour, count, alerted, ring = state.get if state.exists else (min(instants) // HOUR, 0, False, [0] * HOURS)
        ring, alerts = list(ring), []
        for at in sorted(instants):
            if at // HOUR > hour:
                ring = [*ring, count, *[0] * min(HOURS, at // HOUR - hour - 1)][-HOURS:]
                hour, count, alerted = at // HOUR, 0, False
            count += instants[at]
            if not alerted and count >= min_count and count * HOURS >= factor * sum(ring):
                alerted = True
                alerts.append((hour * HOUR, key[0], at, count, sum(ring) / HOURS))
        state.update((hour, count, alerted, ring))
        if alerts:
            found = pd.DataFrame(alerts, columns=["window_start", "tag", "alerted_at", "n", "baseline"])
            yield found.assign(**{c: pd.to_datetime(found[c], unit="us", utc=True) for c in ("window_start", "alerted_at")})

    return find


def burst_alerts(lines: DataFrame, watch: DataFrame, stop: DataFrame, min_count: int = 20, factor: int = 3) -> DataFrame:
    """A stream of ``window_start, tag, alerted_at, n, baseline``, at most one per tag and hour."""
    tokens = lines.select(F.unix_micros("arrived_at").alias("at"), F.explode(space_tokens(F.col("line"))).alias("token"))
    tags = watched_occurrences(tokens, watch, stop).select("tag", "at", F.lit(1).cast("long").alias("n"))
    return (tags.mapInPandas(count_instants, "tag STRING, at LONG, n LONG").groupBy("tag")
            .applyInPandasWithState(alert_finder(min_count, factor), ALERTS, STATE, "append", GroupStateTimeout.NoTimeout))


def start_bursts(lines: DataFrame, watch: DataFrame, stop: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append alerts to ``out_dir/alerts``."""
    return (burst_alerts(lines, watch, stop).writeStream.outputMode("append").format("parquet")
            .option("path", f"{out_dir}/alerts").option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start())
