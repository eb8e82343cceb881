"""Properties over generated lines: partitioning never changes results, round trips are exact."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions.text import count_fields, format_count
from postflow.operators import hashtags as H
from postflow.operators.lines import frame_lines, tokenize
from postflow.operators.topics import assign_topics, assign_topics_by_join
from tests import brute_force as B

WATCH = ["#A", "#b", "#Cc"]
PIECES = ["#A", "#a", "#b", "##b#", "#Cc", "#A,", "x", "", "\t", "#", "rain", "#rain", "Rain", "é"]
SEPARATORS = [" ", "  ", "\n", "\r\n", "\r"]

texts = st.lists(st.tuples(st.sampled_from(PIECES), st.sampled_from(SEPARATORS)), max_size=12).map(
    lambda parts: "".join(p + s for p, s in parts))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=20), st.integers(min_value=1, max_value=5))
def test_watched_counts_do_not_depend_on_partitioning(spark, posts, partitions):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(posts)], "post_id BIGINT, text STRING")
    watch = spark.createDataFrame([(t,) for t in WATCH], "tag STRING")
    stop = spark.createDataFrame([("cc",)], "tag STRING")
    expected = collections.Counter(t for text in posts for line in B.lines_of(text)
                                   for t in B.watched(line, set(WATCH), {"cc"}))
    for frame in (df, df.repartition(partitions)):
        occ = H.watched_occurrences(tokenize(frame_lines(frame, keep=("post_id",))), watch, stop)
        assert {r.tag: r.n for r in H.count_tags(occ).collect()} == dict(expected)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=20))
def test_topic_plans_agree_with_plain_python(spark, lines):
    dictionary = [("rain", "weather", 0), ("a", "letters", 1), ("rain", "letters", 1), ("Rain", "weather", 0)]
    kws = spark.createDataFrame(dictionary, "keyword STRING, topic STRING, topic_rank INT")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i INT, line STRING")
    expected = [B.line_topic(t, dictionary) for t in lines]
    for plan in (assign_topics, assign_topics_by_join):
        assert [r.topic for r in plan(df, "line", kws).orderBy("i").collect()] == expected


keys = st.text(alphabet=st.characters(blacklist_categories=("Zs", "Zl", "Zp", "Cc", "Cs")), min_size=1, max_size=60)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(min_value=-2**63, max_value=2**63 - 1)), min_size=1, max_size=15))
def test_fixed_width_text_round_trips(spark, pairs):
    df = spark.createDataFrame(pairs, "k STRING, n BIGINT")
    back = df.select("k", "n", count_fields(format_count(F.col("k"), F.col("n"))).alias("kv")).collect()
    for r in back:
        assert (r.kv.key, r.kv.n) == (r.k, r.n)
