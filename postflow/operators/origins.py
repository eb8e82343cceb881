"""Who is behind a trend: the authors and texts of each spike, and whom accounts repost."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.timeline import interval_start

REPOST_START = "RT @"
REPOSTED_HANDLE = r"^RT @([\p{L}\p{Nd}_]+):"

DAMPING = 0.85        # share of an account's influence that it passes on to those it reposts
TOLERANCE = 1e-8      # relative size of the last share passed on
STEPS_PER_TABLE = 4   # steps between two stored tables


def tag_posts(occurrences: DataFrame) -> DataFrame:
    """One row per post and watched tag in it: ``window_start, tag, post_id, user_id, copy_key, repost, n``."""
    start = interval_start(F.col("ts"), 3600).alias("window_start")
    return occurrences.groupBy(start, "tag", "post_id", "user_id", "copy_key", "repost").agg(F.count(F.lit(1)).alias("n"))


def spike_origins(posts: DataFrame, spikes: DataFrame) -> DataFrame:
    """Authors, copied texts and reposts behind each spike.

    ``posts`` comes from :func:`tag_posts` and ``spikes`` holds ``window_start, tag, n``.
    Posts are counted by author and by text before anything is gathered per spike.
    """
    spike = ("window_start", "tag")
    inside = posts.drop("n").join(spikes.select(*spike), list(spike))
    first_use = posts.groupBy("tag", "user_id").agg(F.min("window_start").alias("first"))
    by_author = inside.groupBy(*spike, "user_id").agg(F.count(F.lit(1)).alias("k"), F.count_if("repost").alias("reposts"))
    authors = by_author.join(first_use, ["tag", "user_id"]).groupBy(*spike).agg(
        F.sum("k").alias("posts"), F.count(F.lit(1)).alias("authors"), F.count_if(F.col("first") == F.col("window_start")).alias("new_authors"),
        F.min_by("user_id", F.struct(-F.col("k"), "user_id")).alias("top_author"), F.max("k").alias("_most"), F.sum("reposts").alias("reposts"))
    by_text = inside.groupBy(*spike, "copy_key").agg(F.count(F.lit(1)).alias("k"))
    copies = by_text.groupBy(*spike).agg(F.sum(F.when(F.col("k") > 1, F.col("k")).otherwise(0)).alias("copied"))
    return spikes.join(authors, list(spike)).join(copies, list(spike)).select(
        *spike, "n", "posts", "authors", "new_authors", "top_author", (F.col("_most") / F.col("posts")).alias("top_share"), "copied", "reposts")


def reposted_handle(text: Column) -> Column:
    """Lowercased handle of the account that a post reposts, or '' if it is no repost."""
    return F.lower(F.regexp_extract(text, REPOSTED_HANDLE, 1))


def repost_links(posts: DataFrame) -> DataFrame:
    """``author, handle, n``: how often each author reposts each other account, from ``handle, text``."""
    pairs = posts.select(F.lower("handle").alias("author"), reposted_handle(F.col("text")).alias("handle"))
    return pairs.where("handle <> '' AND handle <> author").groupBy("author", "handle").agg(F.count(F.lit(1)).alias("n"))


def influence(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``handle, reposts, reposters, influence`` of every account in ``links``.

    An account starts with one unit and passes ``DAMPING`` of what it receives on to
    those it reposts, in proportion to its reposts. What has arrived in the end,
    divided by the total, is its influence. Accounts that repost nobody need no
    extra step: spreading their share over all accounts scales every influence alike.
    ``store`` writes a table and reads it back, which cuts the lineage.
    """
    received = links.groupBy("handle").agg(F.sum("n").alias("reposts"), F.count(F.lit(1)).alias("reposters"))
    given = links.groupBy(F.col("author").alias("handle")).agg(F.sum("n").alias("given"))
    accounts = store(received.join(given, "handle", "full").select(
        "handle", F.coalesce("reposts", F.lit(0)).alias("reposts"), F.coalesce("reposters", F.lit(0)).alias("reposters"), "given"))
    shares = store(links.join(accounts.select(F.col("handle").alias("author"), "given"), "author").select(
        "author", "handle", (F.col("n") / F.col("given") * DAMPING).alias("share")))
    arrived = accounts.select("handle", F.lit(1.0).alias("total"), F.lit(1.0).alias("moving"))
    while True:
        for _ in range(STEPS_PER_TABLE):
            passed = shares.join(arrived.select(F.col("handle").alias("author"), "moving"), "author").groupBy("handle").agg(
                F.sum(F.col("share") * F.col("moving")).alias("_new"))
            arrived = arrived.join(passed, "handle", "left").select(
                "handle", (F.col("total") + F.coalesce("_new", F.lit(0.0))).alias("total"), F.coalesce("_new", F.lit(0.0)).alias("moving"))
        arrived = store(arrived)
        total, left = arrived.agg(F.sum("total"), F.max(F.col("moving") / F.col("total"))).first()
        if left is None or left <= TOLERANCE:
            return accounts.join(arrived, "handle").select("handle", "reposts", "reposters", (F.col("total") / F.lit(total)).alias("influence"))
