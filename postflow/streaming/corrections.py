"""Tag totals over a feed whose posts can be replaced by newer versions.

Archived posts and feed messages form one stream of post versions. The state keeps
each post's winning version, of its text only the watched tokens. When a newer version
wins, the operator passes on the old tokens with sign -1 and the new ones with +1, so
the totals of every batch are those of the posts as they stand then.

Posts with neighbouring ids share an entry of the state, because each entry costs a call
of the state function. Ids far apart have entries of their own, with the same results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postflow.functions.text import space_tokens, split_lines
from postflow.operators.archive import complete_posts
from postflow.operators.feed import classify_messages, parse_posts
from postflow.operators.hashtags import watched_occurrences
from postflow.operators.lookup import bounded_rows
from postflow.params import BATCH_INTERVAL
from postflow.streaming.committed import CommittedTable, current_run, total_counts

# The state function runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSION = ["arrived", "from_feed", "msg_offset"]  # in this order, the largest wins
STATE = "post_id ARRAY<LONG>, arrived ARRAY<LONG>, from_feed ARRAY<INT>, msg_offset ARRAY<LONG>, tokens ARRAY<STRING>"
ID_BITS = 8  # ids that are equal but for so many bits share an entry of the state
CHANGES = "sign INT, tokens STRING"
TOTALS = "tag STRING, n BIGINT, posts BIGINT"


def versions(archive: DataFrame, messages: DataFrame, watch: DataFrame) -> DataFrame:
    """Post versions of both sources: ``post_id``, the order in which they win, ``tokens``.

    Only tokens on the watch list are kept, joined by spaces. A list too large for the
    expression keeps all tokens here; the later join finds the watched ones either way.
    """
    entries = bounded_rows(watch.select("tag").distinct())
    tokens = F.filter(F.flatten(F.transform(split_lines(F.col("text")), space_tokens)), lambda t: t != "")
    if entries is not None:
        tokens = F.filter(tokens, lambda t: t.isin([r.tag for r in entries]))
    tokens = F.coalesce(F.array_join(tokens, " "), F.lit("")).alias("tokens")
    archived = archive.select("post_id", F.unix_micros("ingested_at").alias("arrived"), F.lit(0).alias("from_feed"),
                              F.lit(-1).cast("long").alias("msg_offset"), tokens)
    fed = complete_posts(parse_posts(classify_messages(messages)))
    return archived.unionByName(fed.select("post_id", F.unix_micros("received_at").alias("arrived"), F.lit(1).alias("from_feed"),
                                           "msg_offset", tokens))


def keep_newest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Put the newest version of each post into the state and pass on what that takes back and adds."""
    old = {post: tuple(version) for post, *version in zip(*state.get)} if state.exists else {}
    new = dict(old)
    for rows in batches:
        for post, *version in zip(*(rows[c].tolist() for c in ("post_id", *VERSION, "tokens"))):
            if post not in new or tuple(version[:3]) > new[post][:3]:
                new[post] = tuple(version)
    if new != old:
        state.update(tuple(map(list, zip(*((post, *version) for post, version in new.items())))))
        pairs = [(old[post][3] if post in old else "", version[3]) for post, version in new.items() if old.get(post) != version]
        changes = [(sign, tokens) for pair in pairs if pair[0] != pair[1] for sign, tokens in zip((-1, 1), pair) if tokens]
        if changes:
            yield pd.DataFrame(changes, columns=["sign", "tokens"])


def total_changes(changes: DataFrame, watch: DataFrame, stop: DataFrame) -> DataFrame:
    """``tag, n, posts`` to add to the totals; both can be negative."""
    tokens = changes.withColumn("version", F.monotonically_increasing_id()).select("version", "sign", F.explode(F.split("tokens", " ")).alias("token"))
    per_post = watched_occurrences(tokens, watch, stop).groupBy("version", "sign", "tag").agg(F.count(F.lit(1)).alias("k"))
    return per_post.groupBy("tag").agg(F.sum(F.col("sign") * F.col("k")).alias("n"), F.sum("sign").cast("long").alias("posts"))


class CorrectedTotals:
    """Watched-tag totals under ``root`` that stay right when posts are replaced."""

    def __init__(self, watch: DataFrame, stop: DataFrame, root: str, checkpoint: str | None = None):
        self.watch, self.stop, self.checkpoint = watch, stop, checkpoint or f"{root}/checkpoint"
        self.run = current_run(watch.sparkSession, root, self.checkpoint)
        self.table = CommittedTable(watch.sparkSession, f"{root}/totals", TOTALS, total_counts("tag", values=("n", "posts")))

    def totals(self) -> DataFrame:
        """``tag, n, posts`` after the last batch; tags that no post holds any more have no row."""
        return self.table.read(self.run).where("n > 0")

    def add(self, changes: DataFrame, batch_id: int) -> None:
        self.table.commit(total_changes(changes, self.watch, self.stop), self.run, batch_id)
        self.table.merge(self.run)

    def start(self, archive: DataFrame, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Follow streams of archived posts and of feed messages, in any order."""
        changes = (versions(archive, messages, self.watch).withColumn("neighbours", F.shiftright("post_id", ID_BITS)).groupBy("neighbours")
                   .applyInPandasWithState(keep_newest, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout))
        return (changes.writeStream.outputMode("append").foreachBatch(self.add).option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start())
