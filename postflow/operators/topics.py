"""Topic dictionaries: line filtering, first-match topic assignment, tuning.

A line's tokens are the pieces between single spaces, compared after
normalising (leading and trailing '#' removed, lowercased) with dictionary
keywords as stored. The topic of a line is that of its leftmost matching
token; a keyword listed under several topics belongs to the one with the
lowest rank.

Two equivalent plans exist. A dictionary of bounded size becomes a literal
map and each line is classified inside its row, with no shuffle. A larger
dictionary is joined against exploded tokens and the first match per line
is chosen with ``min_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import norm_tag, space_tokens
from postflow.operators.hashtags import line_hashtags
from postflow.operators.lookup import bounded_rows, broadcast_if_small, string_map
from postflow.session import new_work_dir

_ROW_ID = "_row_id"


def topic_winners(keywords: DataFrame) -> DataFrame:
    """One row per keyword with the topic of lowest rank: ``keyword, topic, topic_rank``."""
    best = keywords.groupBy("keyword").agg(F.min(F.struct("topic_rank", "topic")).alias("w"))
    return best.select("keyword", F.col("w.topic").alias("topic"), F.col("w.topic_rank").alias("topic_rank"))


def keyword_map(keywords: DataFrame) -> tuple[Column | None, list[str]]:
    """Keyword -> winning topic as a literal map, with its keys; no map for a large dictionary."""
    rows = bounded_rows(topic_winners(keywords))
    if rows is None:
        return None, []
    return string_map(sorted((r.keyword, r.topic) for r in rows)), sorted(r.keyword for r in rows)


def normed_tokens(line: Column) -> Column:
    return F.transform(space_tokens(line), lambda t: norm_tag(t))


def deciding_keyword(line: Column, known: list[str]) -> Column:
    """Normalised leftmost token that is a keyword, or null.

    The test against the list of keywords is a hash lookup, so its cost per
    token does not grow with the dictionary; a literal map is searched from end to end.
    """
    return F.get(F.filter(normed_tokens(line), lambda t: t.isin(known)), 0)


def line_topic(line: Column, kw_map: Column, known: list[str]) -> Column:
    """Topic of the leftmost keyword token, '' when no token matches."""
    return F.coalesce(F.try_element_at(kw_map, deciding_keyword(line, known)), F.lit(""))


def _token_hits(df: DataFrame, line_col: str, keywords: DataFrame) -> DataFrame:
    tokens = df.select(_ROW_ID, F.posexplode(space_tokens(F.col(line_col))).alias("_pos", "_tok"))
    normed = tokens.select(_ROW_ID, "_pos", norm_tag(F.col("_tok")).alias("keyword"))
    return normed.join(broadcast_if_small(topic_winners(keywords)), "keyword")


class TopicDictionary:
    """A topic dictionary prepared once: a literal map when small, else a join."""

    def __init__(self, keywords: DataFrame):
        self.keywords = keywords
        self.kw_map, self.known = keyword_map(keywords)

    def assign(self, df: DataFrame, line_col: str, out: str = "topic") -> DataFrame:
        """``df`` with the topic of each line in ``out`` ('' when none)."""
        if self.kw_map is not None:
            return df.withColumn(out, line_topic(F.col(line_col), self.kw_map, self.known))
        return assign_topics_by_join(df, line_col, self.keywords, out)

    def filter(self, df: DataFrame, line_col: str) -> DataFrame:
        """Lines holding at least one keyword token, each line kept once."""
        if self.kw_map is not None:
            return df.where(deciding_keyword(F.col(line_col), self.known).isNotNull())
        topic = "_filter_topic"
        return assign_topics_by_join(df, line_col, self.keywords, topic).where(F.col(topic) != "").drop(topic)

    def classify(self, df: DataFrame, line_col: str, out: str = "topic") -> DataFrame:
        """Lines that have a topic, with it in ``out``.

        The topic is computed once per line: exploding the one-element array
        of a non-null topic both filters and projects, where a filter on a
        projected column would evaluate the expression twice.
        """
        if self.kw_map is None:
            return assign_topics_by_join(df, line_col, self.keywords, out).where(F.col(out) != "")
        topic = F.try_element_at(self.kw_map, deciding_keyword(F.col(line_col), self.known))
        return df.select("*", F.explode(F.array_compact(F.array(topic))).alias(out))


def assign_topics(df: DataFrame, line_col: str, keywords: DataFrame, out: str = "topic") -> DataFrame:
    """``df`` with the topic of each line in ``out`` ('' when none)."""
    return TopicDictionary(keywords).assign(df, line_col, out)


def assign_topics_by_join(df: DataFrame, line_col: str, keywords: DataFrame,
                          out: str = "topic") -> DataFrame:
    """Join form of :func:`assign_topics`, for dictionaries of any size.

    One pass: every line's tokens are exploded next to a row id, the
    dictionary is left-joined (broadcast when its size allows) and the first
    match per line is taken with ``min_by``; the line's own columns are
    grouping keys beside the id, so the line never has to be joined back.
    """
    cols = df.columns
    keyed = df.withColumn(_ROW_ID, F.monotonically_increasing_id())
    tokens = keyed.select(_ROW_ID, *cols,
                          F.posexplode_outer(space_tokens(F.col(line_col))).alias("_pos", "_tok"))
    normed = tokens.withColumn("_kw", norm_tag(F.col("_tok")))
    winners = broadcast_if_small(topic_winners(keywords).select(F.col("keyword").alias("_kw"),
                                                                F.col("topic").alias("_topic")))
    joined = normed.join(winners, "_kw", "left")
    first = joined.groupBy(_ROW_ID, *cols).agg(
        F.min_by("_topic", F.when(F.col("_topic").isNotNull(), F.col("_pos"))).alias("_first"))
    return first.select(*cols, F.coalesce(F.col("_first"), F.lit("")).alias(out))


def filter_by_topics(df: DataFrame, line_col: str, keywords: DataFrame) -> DataFrame:
    """Lines holding at least one keyword token, each line kept once."""
    return TopicDictionary(keywords).filter(df, line_col)


def classify_topics(df: DataFrame, line_col: str, keywords: DataFrame, out: str = "topic") -> DataFrame:
    """Lines that have a topic, with it in ``out``; one evaluation per line."""
    return TopicDictionary(keywords).classify(df, line_col, out)


def keyword_hits(lines: DataFrame, keywords: DataFrame, line_col: str = "line") -> DataFrame:
    """Per dictionary (keyword, topic): lines it decided and lines holding it.

    ``decided`` counts lines whose leftmost keyword token is this keyword and
    whose topic is this topic (so the losing topic of a shared keyword gets
    0); ``present`` counts lines holding the keyword anywhere.
    """
    pairs = keywords.select("keyword", "topic").distinct()
    winners = topic_winners(keywords)
    kw_map, known = keyword_map(keywords)
    if kw_map is not None:
        normed = lines.select(normed_tokens(F.col(line_col)).alias("_t"))
        per_line = normed.select(
            F.get(F.filter("_t", lambda t: t.isin(known)), 0).alias("_decider"),
            F.array_distinct(F.filter("_t", lambda t: t.isin(known))).alias("_present"))
        decided = (per_line.where(F.col("_decider").isNotNull())
                   .groupBy(F.col("_decider").alias("keyword")).agg(F.count(F.lit(1)).alias("decided")))
        present = (per_line.select(F.explode("_present").alias("keyword"))
                   .groupBy("keyword").agg(F.count(F.lit(1)).alias("present")))
    else:
        base = lines.withColumn(_ROW_ID, F.monotonically_increasing_id())
        hits = _token_hits(base, line_col, keywords)
        decided = (hits.groupBy(_ROW_ID).agg(F.min_by("keyword", "_pos").alias("keyword"))
                   .groupBy("keyword").agg(F.count(F.lit(1)).alias("decided")))
        present = (hits.select(_ROW_ID, "keyword").distinct()
                   .groupBy("keyword").agg(F.count(F.lit(1)).alias("present")))
    decided_by_topic = decided.join(winners.select("keyword", "topic"), "keyword")
    return (pairs.join(decided_by_topic, ["keyword", "topic"], "left")
            .join(present, "keyword", "left")
            .select("keyword", "topic",
                    F.coalesce("decided", F.lit(0)).cast("bigint").alias("decided"),
                    F.coalesce("present", F.lit(0)).cast("bigint").alias("present")))


def dead_keywords(keywords: DataFrame) -> DataFrame:
    """Keywords that can never match, or that belong to several topics.

    Dead: differs from its own normal form or holds a space. Shared: listed
    with two or more distinct topics. ``winner`` is the topic of lowest rank.
    """
    per_kw = keywords.groupBy("keyword").agg(
        F.count_distinct("topic").cast("int").alias("topics"),
        F.min(F.struct("topic_rank", "topic")).getField("topic").alias("winner"))
    dead = (F.col("keyword") != norm_tag(F.col("keyword"))) | F.col("keyword").contains(" ")
    return (per_kw.withColumn("dead", dead)
            .where(F.col("dead") | (F.col("topics") >= 2))
            .select("keyword", "dead", "topics", "winner"))


def expand_keywords(lines: DataFrame, keywords: DataFrame, line_col: str = "line",
                    min_lines: int = 20, min_share: float = 0.6, max_rounds: int = 10) -> DataFrame:
    """Grow a dictionary with hashtags that mostly co-occur with one topic.

    Each round classifies every line with the dictionary of the round's
    start, then adopts each hashtag (not yet a keyword) seen on at least
    ``min_lines`` lines of which at least ``min_share`` have one topic. The
    loop stops when a round adopts nothing or after ``max_rounds``. Lines
    that hold hashtags are stored once, beside their tags, and how many lines
    hold a tag is counted once, as no round changes it. A round reads each
    line whole and shuffles only counts per tag and topic. The dictionary is
    checkpointed after every round, so lineage never grows with their number.
    Returns ``keyword, topic, round, lines`` for the adopted hashtags.
    """
    spark = lines.sparkSession
    stored = new_work_dir(spark, "tagged_lines")
    tags = line_hashtags(F.col(line_col)).alias("tags")
    lines.select(F.col(line_col).alias("line"), tags).where(F.size("tags") > 0).write.parquet(stored)
    tagged = spark.read.schema("line STRING, tags ARRAY<STRING>").parquet(stored)
    frequent = (tagged.select(F.explode("tags").alias("keyword")).groupBy("keyword")
                .agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= min_lines).checkpoint())
    dictionary = keywords.select("keyword", "topic", "topic_rank").checkpoint()
    adopted = None
    for round_no in range(1, max_rounds + 1):
        per_topic = (classify_topics(tagged, "line", dictionary).select(F.explode("tags").alias("keyword"), "topic")
                     .groupBy("keyword", "topic").agg(F.count(F.lit(1)).alias("c_t")))
        ranks = dictionary.select("topic", "topic_rank").distinct()
        new = (per_topic.join(frequent, "keyword").where(F.col("c_t") >= F.lit(min_share) * F.col("lines"))
               .join(dictionary, "keyword", "left_anti")
               .join(broadcast_if_small(ranks), "topic")
               .select("keyword", "topic", "topic_rank", F.lit(round_no).alias("round"), "lines")
               .checkpoint())
        if new.isEmpty():
            break
        adopted = new if adopted is None else adopted.unionByName(new)
        dictionary = dictionary.unionByName(new.select("keyword", "topic", "topic_rank")).checkpoint()
    if adopted is None:
        return spark.createDataFrame([], "keyword STRING, topic STRING, round INT, lines BIGINT")
    return adopted.select("keyword", "topic", F.col("round").cast("int"), F.col("lines").cast("bigint"))
