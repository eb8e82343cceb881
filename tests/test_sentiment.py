"""Sentiment scores and labels: hand-derived cases and plain-Python agreement."""

import collections

import duckdb
import pytest
from pyspark.sql import functions as F

from postflow.operators.sentiment import SentimentScorer, label_sentiment
from postflow.plans import relay as R
from tests import brute_force as B

# A lexicon invented for the tests, not any published word list.
LEXICON = {"good": 2.0, "great": 3.0, "love": 3.0, "ok": 1.2, "meh": -0.5, "awful": -2.0, "bad": -2.5,
           ":)": 2.0}
MODIFIERS = [("very", "booster", 0.293), ("barely", "booster", -0.293), ("not", "negator", -0.74)]

CASES = {
    "good": 0.4588, "bad": -0.5423, "ok": 0.2960, "ok!": 0.3595, "great!!": 0.6792, "AWFUL": -0.4588,
    "AWFUL day": -0.5766, "very good": 0.5095, "not good": -0.3570, "not very good": -0.4013,
    "good but awful": -0.4588, "news!!": 0.0, "": 0.0,
}


@pytest.fixture(scope="module")
def scorer(spark):
    lex = spark.createDataFrame(list(LEXICON.items()), "token STRING, valence DOUBLE")
    mods = spark.createDataFrame(MODIFIERS, "token STRING, kind STRING, weight DOUBLE")
    return SentimentScorer(lex, mods)


def scores(spark, scorer, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i INT, line STRING")
    return [r.compound for r in scorer.score(df, "line").orderBy("i").collect()]


def test_hand_derived_cases(spark, scorer):
    assert scores(spark, scorer, list(CASES)) == list(CASES.values())


def test_rules_not_covered_by_the_hand_cases(spark, scorer):
    boost = {w: v for w, k, v in MODIFIERS if k == "booster"}
    neg = {w: v for w, k, v in MODIFIERS if k == "negator"}
    lines = ["good??", "good???", "good????", "good?", "I :) you", "barely good", "very x good",
             "very x y good", "very x y z good", "good!!!!!!", "a b", "  \t ", "GOOD day", "GOOD BAD",
             "not (good)", "(:)", "very not good", "but good", "good but", "Good BUT bad", "bad!! ok??"]
    expected = [B.compound(line, LEXICON, boost, neg) for line in lines]
    assert scores(spark, scorer, lines) == expected


def test_identical_lines_stay_separate_rows(spark, scorer):
    assert scores(spark, scorer, ["good", "good", "good"]) == [0.4588] * 3


def test_label_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.3,), (-0.3,), (0.3001,), (-0.3001,), (0.0,)], "c DOUBLE")
    got = [r.s for r in df.select(label_sentiment(F.col("c")).alias("s")).collect()]
    assert got == ["neu", "neu", "pos", "neg", "neu"]


def _dicts(path):
    c = duckdb.connect()
    lex = dict(c.execute(f"select token, valence from '{path}/lexicon.parquet'").fetchall())
    mods = c.execute(f"select token, kind, weight from '{path}/modifier_words.parquet'").fetchall()
    kws = c.execute(f"select keyword, topic, topic_rank from '{path}/topic_keywords.parquet'").fetchall()
    return lex, {t: w for t, k, w in mods if k == "booster"}, {t: w for t, k, w in mods if k == "negator"}, kws


def test_relay_scores_and_counts_match_plain_python(spark, tables):
    lex, boost, neg, kws = _dicts(tables)
    rows = [r[0] for r in duckdb.connect().execute(f"select line from '{tables}/relay_lines.parquet'").fetchall()]
    expected = collections.Counter((line, B.compound(line, lex, boost, neg)) for line in rows)
    got = collections.Counter((r.line, r.compound) for r in R.line_sentiment_scores(spark, tables).collect())
    assert got == expected
    counts = collections.Counter()
    for line in rows:
        topic = B.line_topic(line, kws)
        if topic:
            counts[(topic, B.label(B.compound(line, lex, boost, neg)))] += 1
    got_counts = {(r.topic, r.sentiment): r.n for r in R.topic_sentiment_counts(spark, tables).collect()}
    assert got_counts == dict(counts)
    assert sum(counts.values()) == R.topic_line_filter(spark, tables).count()


def test_whole_post_units_join_lines_with_spaces(spark, tables):
    lex, boost, neg, kws = _dicts(tables)
    posts = duckdb.connect().execute(f"select text from '{tables}/social_posts.parquet'").fetchall()
    expected = collections.Counter()
    for (text,) in posts:
        if text is None:
            continue
        unit = " ".join(B.lines_of(text))
        topic = B.line_topic(unit, kws)
        if topic:
            expected[(topic, B.label(B.compound(unit, lex, boost, neg)))] += 1
    got = {(r.topic, r.sentiment): r.n for r in R.post_topic_sentiment_counts(spark, tables).collect()}
    assert got == dict(expected)


def test_quantiles_are_values_of_the_topic_near_the_target_rank(spark, sf001):
    lex, boost, neg, kws = _dicts(sf001)
    rows = [r[0] for r in duckdb.connect().execute(f"select line from '{sf001}/relay_lines.parquet'").fetchall()]
    per_topic = collections.defaultdict(list)
    for line in rows:
        topic = B.line_topic(line, kws)
        if topic:
            per_topic[topic].append(B.compound(line, lex, boost, neg))
    for r in R.approx_compound_quantiles(spark, sf001).collect():
        values = sorted(per_topic[r.topic])
        assert r.lines == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i + 1 - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_plan_holds_each_rule_once(spark, scorer, capsys):
    scorer.score(spark.createDataFrame([("very good",)], "line STRING"), "line").explain()
    assert capsys.readouterr().out.upper().count("SIGNUM(") == 4  # capitals, and three words back
