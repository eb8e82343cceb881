"""Jobs over relay lines: topics, sentiment, their counts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import join_lines
from postflow.operators import classifier as C
from postflow.operators import reports as R
from postflow.operators import topics as T
from postflow.operators.lines import frame_lines
from postflow.operators.sentiment import DEFAULT_RULES, LineClassifier, classify_lines, label_lines, score_sentiment, word_lifts, word_moods
from postflow.operators.sentiment import topic_sentiment_counts as count_classified
from postflow.operators.timeline import batch_headers, running_totals, windowed_counts
from postflow.session import new_work_dir
from postflow.sources.tables import read_table


def _relay(spark, tables_dir):
    return read_table(spark, tables_dir, "relay_lines")


def _dicts(spark, tables_dir):
    return (read_table(spark, tables_dir, "topic_keywords"), read_table(spark, tables_dir, "lexicon"),
            read_table(spark, tables_dir, "modifier_words"))


def _classified(spark, tables_dir, carry: tuple | None = None) -> DataFrame:
    keywords, lexicon, modifiers = _dicts(spark, tables_dir)
    return classify_lines(_relay(spark, tables_dir), "line", keywords, lexicon, modifiers, carry=carry)


def topic_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay lines holding at least one topic keyword."""
    keywords = read_table(spark, tables_dir, "topic_keywords")
    return T.filter_by_topics(_relay(spark, tables_dir), "line", keywords)


def assign_line_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every relay line with the topic of its leftmost keyword ('' when none)."""
    keywords = read_table(spark, tables_dir, "topic_keywords")
    return T.assign_topics(_relay(spark, tables_dir), "line", keywords)


def topic_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dictionary entry, the lines it decided and the lines holding it."""
    keywords = read_table(spark, tables_dir, "topic_keywords")
    return T.keyword_hits(_relay(spark, tables_dir), keywords)


def dead_topic_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary keywords that can never match or belong to several topics."""
    return T.dead_keywords(read_table(spark, tables_dir, "topic_keywords"))


def line_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound sentiment score of every relay line."""
    _, lexicon, modifiers = _dicts(spark, tables_dir)
    return score_sentiment(_relay(spark, tables_dir), "line", lexicon, modifiers)


def line_sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound score and pos/neg/neu label of every relay line."""
    _, lexicon, modifiers = _dicts(spark, tables_dir)
    return label_lines(_relay(spark, tables_dir), "line", lexicon, modifiers)


def topic_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay lines per topic and sentiment label."""
    return count_classified(_classified(spark, tables_dir, carry=("topic",)))


def sentiment_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and neutral line counts per topic."""
    return R.sentiment_pivot(topic_sentiment_counts(spark, tables_dir))


def topic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment pivot with each topic's total."""
    return R.topic_totals(sentiment_pivot(spark, tables_dir))


def sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's share of its topic's lines."""
    shares = R.sentiment_shares(topic_totals(spark, tables_dir))
    return shares.select("topic", "total", "pos_share", "neg_share", "neu_share")


def ordered_topic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic report in alphabetical order of topic."""
    return R.ordered_report(R.sentiment_shares(topic_totals(spark, tables_dir)))


def sentiment_key_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'topic:sentiment' text key of each counted pair."""
    return R.key_counts(topic_sentiment_counts(spark, tables_dir)).select("topic", "sentiment", "key")


def topic_sentiment_history(spark: SparkSession, tables_dir: str, interval: str = "1 hour") -> DataFrame:
    """Running topic-sentiment totals at every interval end of arrival time."""
    return running_totals(_classified(spark, tables_dir, carry=("topic", "arrived_at")), "arrived_at", ("topic", "sentiment"), interval)


def batch_header_lines(spark: SparkSession, tables_dir: str, interval: str = "2 seconds") -> DataFrame:
    """History header lines for the batches that received relay lines."""
    return batch_headers(_relay(spark, tables_dir), "arrived_at", interval)


def approx_compound_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of compound per topic."""
    q = F.percentile_approx("compound", [0.5, 0.9], accuracy)
    per_topic = _classified(spark, tables_dir, carry=("topic",)).groupBy("topic").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per_topic.select("topic", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def repeated_relay_lines(spark: SparkSession, tables_dir: str, min_count: int = 50) -> DataFrame:
    """Lines repeated at least ``min_count`` times, with first arrival and share.

    The share divides by the total row count, taken as a scalar subquery.
    """
    relay = _relay(spark, tables_dir)
    total = relay.agg(F.count(F.lit(1))).scalar()
    counts = relay.where(F.col("line") != "").groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first_at"))
    return counts.where(F.col("n") >= min_count).select("line", "n", "first_at",
                                                        (F.col("n") / total).alias("share"))


def _post_units(spark, tables_dir, whole_posts: bool) -> DataFrame:
    posts = read_table(spark, tables_dir, "social_posts").select("post_id", "lang", "text")
    if whole_posts:
        return posts.where(F.col("text").isNotNull()).select(
            "post_id", "lang", join_lines(F.col("text")).alias("line"))
    return frame_lines(posts, keep=("post_id", "lang"))


def post_topic_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic-sentiment counts over whole posts (line breaks read as spaces)."""
    keywords, lexicon, modifiers = _dicts(spark, tables_dir)
    units = _post_units(spark, tables_dir, whole_posts=True)
    return count_classified(classify_lines(units, "line", keywords, lexicon, modifiers, carry=("topic",)))


def topic_sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line topic-sentiment counts over archived posts, by post language."""
    keywords, lexicon, modifiers = _dicts(spark, tables_dir)
    units = _post_units(spark, tables_dir, whole_posts=False)
    return count_classified(classify_lines(units, "line", keywords, lexicon, modifiers, carry=("topic", "lang")), by=("lang",))


def topic_keyword_expansion(spark: SparkSession, tables_dir: str, min_lines: int = 20,
                            min_share: float = 0.6, max_rounds: int = 10) -> DataFrame:
    """Hashtags adopted into the topic dictionary, round by round."""
    lines = frame_lines(read_table(spark, tables_dir, "social_posts"))
    keywords = read_table(spark, tables_dir, "topic_keywords")
    return T.expand_keywords(lines, keywords, "line", min_lines, min_share, max_rounds)


def sentiment_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table of rater labels against computed labels, with shares.

    Each distinct line is scored once (equal ``line_id`` means equal text)
    and joined back to its ratings.
    """
    _, lexicon, modifiers = _dicts(spark, tables_dir)
    ratings = read_table(spark, tables_dir, "rated_lines").where(F.col("label").isNotNull())
    lines = ratings.select("line_id", "line").dropDuplicates(["line_id"])
    labelled = label_lines(lines, "line", lexicon, modifiers).select("line_id", "sentiment")
    pairs = ratings.join(labelled, "line_id").groupBy(
        F.col("label").alias("rater_label"), F.col("sentiment").alias("computed")).agg(
        F.count(F.lit(1)).alias("ratings"))
    total = ratings.agg(F.count(F.lit(1))).scalar()
    return pairs.withColumn("share", F.col("ratings") / total)


def sentiment_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold predictions of a classifier learned from rated lines.

    Saves the model trained on all rated lines under ``out_dir/model``, the
    out-of-fold accuracy under ``out_dir/accuracy`` and the ratings with the
    words of their lines, which every fit reads, under ``out_dir/ratings``; returns
    ``line_id, predicted`` for every distinct rated line.
    """
    out_dir = out_dir or new_work_dir(spark, "sentiment_classifier")
    C.with_features(read_table(spark, tables_dir, "rated_lines")).write.mode("overwrite").parquet(f"{out_dir}/ratings")
    ratings = spark.read.parquet(f"{out_dir}/ratings")
    predictions = C.out_of_fold(ratings)
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    C.accuracy(predictions, ratings).write.mode("overwrite").json(f"{out_dir}/accuracy")
    C.fit(ratings).write().overwrite().save(f"{out_dir}/model")
    return predictions


def topic_sentiment_by_hour(spark: SparkSession, tables_dir: str, interval: str = "1 hour") -> DataFrame:
    """Relay lines per tumbling hour of arrival, topic and label (not cumulative).

    The batch companion of the running sentiment history: each interval's
    own counts, so a change of mood shows in the hour it happens.
    """
    return windowed_counts(_classified(spark, tables_dir, carry=("topic", "arrived_at")), "arrived_at", ("topic", "sentiment"), interval)


def topic_sentiment_drivers(spark: SparkSession, tables_dir: str, min_lines: int = 20, out_dir: str | None = None) -> DataFrame:
    """Words that go with a topic's positive or negative lines, with their lifts.

    The counts are written under ``out_dir`` first, because words and topic totals both come from them.
    """
    out_dir = out_dir or new_work_dir(spark, "word_moods")
    word_moods(_relay(spark, tables_dir), "line", LineClassifier(*_dicts(spark, tables_dir))).write.mode("overwrite").parquet(out_dir)
    return word_lifts(spark.read.parquet(out_dir), min_lines)


def next_lines_to_rate(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """For each topic, the k unrated lines whose score is closest to the border between two labels.

    Repeated lines are counted first, so each is scored once.
    """
    def without_cr(table: str) -> DataFrame:
        return read_table(spark, tables_dir, table).select(F.regexp_replace("line", r"\r\z", "").alias("line"))

    lines = without_cr("relay_lines").groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    unrated = lines.join(without_cr("rated_lines"), "line", "left_anti")
    scored = classify_lines(unrated, "line", *_dicts(spark, tables_dir), carry=("topic", "line", "n"))
    borders = [F.abs(F.col("compound") - border) for border in (DEFAULT_RULES.pos_threshold, DEFAULT_RULES.neg_threshold)]
    nearest = Window.partitionBy("topic").orderBy("margin", F.desc("n"), "line")
    ranked = scored.withColumn("margin", F.round(F.least(*borders), 4)).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= k).select("topic", "rank", "line", "n", "compound", "margin")
