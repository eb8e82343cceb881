"""Topic filtering, first-match assignment, keyword hits and dictionary checks."""

import collections
import os

import duckdb

from postflow.operators import topics as T
from postflow.plans import relay as R
from postflow.session import shared_root
from tests import brute_force as B

# A five-topic dictionary; a misspelt keyword and keywords with capitals or '#' never match.
TOPICS = {
    "garden": ["tulip", "compost", "rosebed", "seedling"],
    "trains": ["railcard", "platform", "sleeper", "shared"],
    "cheese": ["brie", "cheddar", "rind", "shared", "#CheeseDay", "GoudaFest"],
    "chess": ["gambit", "rook", "endgaem", "checkmate"],
}


def dictionary(spark):
    rows = [(kw, topic, rank) for rank, (topic, kws) in enumerate(TOPICS.items()) for kw in kws]
    return spark.createDataFrame(rows, "keyword STRING, topic STRING, topic_rank INT")


CASES = {"gambit my brie": "chess", "brie I gambit": "cheese", "##Rook#": "chess", "tulip tulip compost": "garden",
         "brie,": "", "#GoudaFest": "", "#CheeseDay": "", "#TulipCompost": "", "endgame": "", "shared": "trains",
         "#": "", "": ""}


def test_topic_cases_in_both_plans(spark):
    lines = spark.createDataFrame([(k,) for k in CASES], "line STRING")
    kws = dictionary(spark)
    by_map = {r.line: r.topic for r in T.assign_topics(lines, "line", kws).collect()}
    by_join = {r.line: r.topic for r in T.assign_topics_by_join(lines, "line", kws).collect()}
    assert by_map == CASES == by_join
    kept = sorted(r.line for r in T.filter_by_topics(lines, "line", kws).collect())
    assert kept == sorted(k for k, v in CASES.items() if v)
    classified = sorted((r.line, r.topic) for r in T.classify_topics(lines, "line", kws).collect())
    assert classified == sorted((k, v) for k, v in CASES.items() if v)


def test_repeated_lines_are_counted_separately(spark):
    lines = spark.createDataFrame([("tulip tulip compost",)] * 3, "line STRING")
    assert T.classify_topics(lines, "line", dictionary(spark)).count() == 3


def test_shared_keyword_goes_to_lowest_rank(spark):
    kws = spark.createDataFrame([("fans", "festival", 3), ("fans", "football", 2), ("fans", "football", 2)],
                                "keyword STRING, topic STRING, topic_rank INT")
    lines = spark.createDataFrame([("the fans",)], "line STRING")
    assert T.assign_topics(lines, "line", kws).first().topic == "football"
    assert T.assign_topics_by_join(lines, "line", kws).first().topic == "football"


def test_relay_topics_match_plain_python_and_both_plans_agree(spark, tables):
    c = duckdb.connect()
    rows = c.execute(f"select line from '{tables}/relay_lines.parquet'").fetchall()
    kws = c.execute(f"select keyword, topic, topic_rank from '{tables}/topic_keywords.parquet'").fetchall()
    expected = collections.Counter(B.line_topic(line, kws) for (line,) in rows)
    got = collections.Counter(r.topic for r in R.assign_line_topic(spark, tables).collect())
    assert got == expected
    relay = spark.read.parquet(f"{tables}/relay_lines.parquet")
    by_join = collections.Counter(r.topic for r in T.assign_topics_by_join(
        relay, "line", spark.read.parquet(f"{tables}/topic_keywords.parquet")).collect())
    assert by_join == expected
    assert R.topic_line_filter(spark, tables).count() == sum(v for k, v in expected.items() if k)


def test_keyword_hits_match_plain_python(spark, tables):
    c = duckdb.connect()
    rows = [r[0] for r in c.execute(f"select line from '{tables}/relay_lines.parquet'").fetchall()]
    kws = c.execute(f"select keyword, topic, topic_rank from '{tables}/topic_keywords.parquet'").fetchall()
    winner = {}
    for kw, topic, rank in kws:
        if kw not in winner or rank < winner[kw][1]:
            winner[kw] = (topic, rank)
    decided, present = collections.Counter(), collections.Counter()
    for line in rows:
        normed = [B.norm(t) for t in B.space_tokens(line)]
        hits = [t for t in normed if t in winner]
        if hits:
            decided[hits[0]] += 1
        for t in set(hits):
            present[t] += 1
    expected = {(kw, topic): (decided[kw] if winner[kw][0] == topic else 0, present[kw])
                for kw, topic, _ in kws}
    got = {(r.keyword, r.topic): (r.decided, r.present) for r in R.topic_keyword_hits(spark, tables).collect()}
    assert got == expected


def test_dead_and_shared_keywords(spark, sf001):
    rows = {r.keyword: (r.dead, r.topics, r.winner) for r in R.dead_topic_keywords(spark, sf001).collect()}
    assert rows["fans"] == (False, 2, "football")
    assert rows["HeatIndex"][0] and rows["#StormWatch"][0]
    assert all(dead or topics >= 2 for dead, topics, _ in rows.values())


def test_keyword_expansion_matches_plain_python(spark, tables):
    c = duckdb.connect()
    texts = [t for (t,) in c.execute(f"select text from '{tables}/social_posts.parquet'").fetchall()]
    kws = c.execute(f"select keyword, topic, topic_rank from '{tables}/topic_keywords.parquet'").fetchall()
    lines = [line for text in texts for line in B.lines_of(text)]
    expected = B.expand_keywords(lines, kws)
    got = sorted(tuple(r) for r in R.topic_keyword_expansion(spark, tables).collect())
    assert got == expected and expected


def test_keyword_expansion_runs_several_rounds(spark):
    # Made-up lines: '#a' mostly appears with a covid keyword, then '#b' with '#a'.
    lines = ["covid #a"] * 30 + ["#a #b"] * 20 + ["#b x"] * 5
    df = spark.createDataFrame([(v,) for v in lines], "line STRING")
    kws = spark.createDataFrame([("covid", "covid", 0), ("rain", "weather", 1)],
                                "keyword STRING, topic STRING, topic_rank INT")
    got = sorted(tuple(r) for r in T.expand_keywords(df, kws, "line").collect())
    assert got == B.expand_keywords(lines, [("covid", "covid", 0), ("rain", "weather", 1)])
    assert [r[2] for r in got] == [1, 2]


def test_keyword_expansion_writes_no_more_than_its_lines(spark):
    # Made-up lines of many words, few of them hashtags.
    lines = [" ".join(f"w{i * j % 9973}" for j in range(300)) + " rain #a" for i in range(300)]

    def written():
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(shared_root(spark)) for f in files)
    before = written()
    df = spark.createDataFrame([(v,) for v in lines], "line STRING")
    kws = spark.createDataFrame([("rain", "weather", 1)], "keyword STRING, topic STRING, topic_rank INT")
    assert [tuple(r) for r in T.expand_keywords(df, kws).collect()] == [("a", "weather", 1, 300)]
    assert written() - before < 1.5 * sum(map(len, lines))
