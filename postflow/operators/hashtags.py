"""Watched-hashtag selection, normalisation and counting.

A watched occurrence is a token exactly equal (case-sensitive) to a watch
list entry; it counts under its normalised tag unless that tag is on the
stop list. The lists are joined, so Catalyst broadcasts them when their size
estimate is small and shuffles otherwise; the token scan, the joins and the
partial count all run in one stage before a single small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import is_hashtag, norm_tag, norm_watched_tag, space_tokens
from postflow.operators.lookup import broadcast_if_small


def keep_watchlist(tokens: DataFrame, watch: DataFrame, token_col: str = "token") -> DataFrame:
    """Tokens exactly equal to a watched tag, before any normalising.

    A semi join never repeats a row, so repeated list entries need no
    de-duplication (and no shuffle).
    """
    watched = broadcast_if_small(watch.select(F.col("tag").alias("_watch")))
    return tokens.join(watched, tokens[token_col] == watched["_watch"], "left_semi")


def drop_stoplist(tags: DataFrame, stop: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Rows whose normalised tag is not exactly a stop-list entry."""
    stopped = broadcast_if_small(stop.select(F.col("tag").alias("_stop")))
    return tags.join(stopped, tags[tag_col] == stopped["_stop"], "left_anti")


def normalize_hashtags(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Hashtag-like tokens (starting with '#') with their normalised ``tag``."""
    return (tokens.where(is_hashtag(F.col(token_col)))
            .withColumn("tag", norm_tag(F.col(token_col))))


def watched_occurrences(tokens: DataFrame, watch: DataFrame, stop: DataFrame,
                        token_col: str = "token") -> DataFrame:
    """Watched tokens with their counted ``tag``, stop-listed tags removed."""
    kept = keep_watchlist(tokens, watch, token_col).withColumn("tag", norm_watched_tag(F.col(token_col)))
    return drop_stoplist(kept, stop)


def count_tags(occurrences: DataFrame, by: tuple = ()) -> DataFrame:
    """Occurrences per tag (and extra keys): ``by…, tag, n BIGINT``."""
    return occurrences.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("n"))


def rank_top(counts: DataFrame, k: int | None, order=("n", "tag"), partition: tuple = ()) -> DataFrame:
    """Rank rows by n descending, ties by tag ascending, optionally keeping k.

    Without a partition this is a global ranking of an aggregate, whose size
    is bounded by the number of distinct tags; ``k`` keeps it a top-k.
    """
    spec = Window.orderBy(F.desc(order[0]), F.asc(order[1]))
    if partition:
        spec = Window.partitionBy(*partition).orderBy(F.desc(order[0]), F.asc(order[1]))
    ranked = counts.withColumn("rank", F.row_number().over(spec).cast("int"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def top_k(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest counts, n descending and tag ascending: ``rank, tag, n``.

    ``orderBy(...).limit(k)`` plans as a single TakeOrderedAndProject, so no
    full sort of the counts happens.
    """
    top = counts.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    return rank_top(top, None).select("rank", "tag", "n")


def hashtag_tokens(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Every hashtag token with a non-empty normalised tag."""
    return normalize_hashtags(tokens, token_col).where(F.col("tag") != "")


def all_hashtag_counts(tokens: DataFrame) -> DataFrame:
    """Every hashtag by normalised tag: occurrences and distinct posts.

    Distinct posts are counted after a first aggregation by (tag, post_id),
    which pre-aggregates map-side, so a tag that dominates the data is
    spread over many tasks instead of being collected into one set.
    """
    per_post = hashtag_tokens(tokens).groupBy("tag", "post_id").agg(F.count(F.lit(1)).alias("k"))
    return per_post.groupBy("tag").agg(F.sum("k").cast("bigint").alias("n"),
                                       F.count(F.lit(1)).alias("posts"))


def line_hashtags(line):
    """Sorted distinct non-empty normalised hashtags of a line, as an array."""
    tags = F.transform(F.filter(space_tokens(line), lambda t: is_hashtag(t)), lambda t: norm_tag(t))
    return F.array_sort(F.array_distinct(F.filter(tags, lambda t: t != "")))


def _pairs(tagged: DataFrame) -> DataFrame:
    a = tagged.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    return a.select("tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))


def hashtag_pairs(lines: DataFrame, min_lines: int = 5, line_col: str = "line") -> DataFrame:
    """Lines holding both tags of each unordered pair of distinct hashtags.

    Tags are gathered per line inside the row and pairs are formed within
    one line only; the count pre-aggregates map-side.
    """
    tagged = lines.select(line_hashtags(F.col(line_col)).alias("tags")).where(F.size("tags") >= 2)
    pairs = _pairs(tagged)
    return (pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= min_lines))


def tag_shares(counts: DataFrame, by: str = "user_id") -> DataFrame:
    """Each (by, tag) count as a share of its tag's total over all ``by``.

    Tag totals are a separate small aggregate joined back, so a hot tag is
    never gathered into a single window partition.
    """
    totals = counts.groupBy("tag").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "tag")
            .withColumn("share", F.col("n") / F.col("_total")).drop("_total"))
