"""Watched hashtags, normalisation, counts, top-k and pairs against plain Python."""

import collections
import subprocess
import sys
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from postflow.operators import hashtags as H
from postflow.operators.lines import tokenize
from postflow.plans import posts as P
from tests import brute_force as B

WATCH = ["#COVID19", "#NoVaccinePassports", "#DeltaVariant", "#CovidVaccine", "#vaccines"]


def watched_counts(spark, lines, watch=WATCH, stop=()):
    df = spark.createDataFrame([(i, 0, line) for i, line in enumerate(lines)],
                               "post_id BIGINT, line_no INT, line STRING")
    w = spark.createDataFrame([(t,) for t in watch], "tag STRING")
    s = spark.createDataFrame([(t,) for t in stop], "tag STRING")
    occ = H.watched_occurrences(tokenize(df), w, s)
    return {r.tag: r.n for r in H.count_tags(occ).collect()}


def test_watched_cases(spark):
    assert watched_counts(spark, ["#COVID19 #COVID19 #vaccines"]) == {"covid19": 2, "vaccines": 1}
    assert watched_counts(spark, ["#covid19 COVID19 #COVID19, ##COVID19"]) == {}
    assert watched_counts(spark, ["#COVID19\t#vaccines"]) == {}
    assert watched_counts(spark, ["#COVID19 #vaccines"], stop=["vaccines"]) == {"covid19": 1}


NEW_PROCESS = """
import sys
from postflow.operators.hashtags import watched_occurrences
from postflow.session import build_session
spark = build_session("new-process", "local[1]", {"spark.driver.extraJavaOptions": f"-Xlog:class+init=info:file={sys.argv[1]}"})
tokens, stop = (spark.createDataFrame([(t,)], f"{c} STRING") for t, c in (("#CupFinal", "token"), ("x", "tag")))
print(watched_occurrences(tokens, tokens.toDF("tag"), stop).first().tag)
"""


def test_ascii_tags_need_no_table_of_all_characters(tmp_path):
    done = subprocess.run([sys.executable, "-c", NEW_PROCESS, f"{tmp_path}/classes"], capture_output=True, text=True,
                          cwd=Path(__file__).parents[1], check=True, timeout=300)
    started = (tmp_path / "classes").read_text()
    assert done.stdout.split() == ["cupfinal"]
    assert "UTF8String'" in started and "CollationAwareUTF8String'" not in started


def _tables(path):
    c = duckdb.connect()
    posts = c.execute(f"select post_id, user_id, lang, text from '{path}/social_posts.parquet'").fetchall()
    tags = c.execute(f"select list_name, tag from '{path}/tag_lists.parquet'").fetchall()
    return posts, {t for n, t in tags if n == "watch"}, {t for n, t in tags if n == "stop"}


def test_watched_counts_match_plain_python(spark, tables):
    posts, watch, stop = _tables(tables)
    expected = collections.Counter(t for _, _, _, text in posts for line in B.lines_of(text)
                                   for t in B.watched(line, watch, stop))
    got = {r.tag: r.n for r in P.watched_hashtag_counts(spark, tables).collect()}
    assert got == dict(expected)
    by_lang = collections.Counter((lang, t) for _, _, lang, text in posts for line in B.lines_of(text)
                                  for t in B.watched(line, watch, stop))
    got_lang = {(r.lang, r.tag): r.n for r in P.hashtag_counts_by_language(spark, tables).collect()}
    assert got_lang == dict(by_lang)


def test_top_k_breaks_ties_by_tag(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "tag STRING, n BIGINT")
    got = [(r.rank, r.tag, r.n) for r in H.top_k(counts, 3).collect()]
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]
    assert [r.tag for r in H.top_k(counts, 10).collect()] == ["c", "a", "b", "d"]


def test_all_hashtags_and_pairs_match_plain_python(spark, tables):
    posts, _, _ = _tables(tables)
    n, holders, pairs = collections.Counter(), collections.defaultdict(set), collections.Counter()
    for post_id, _, _, text in posts:
        for line in B.lines_of(text):
            tags = [B.norm(t) for t in B.space_tokens(line) if t.startswith("#")]
            tags = [t for t in tags if t]
            for t in tags:
                n[t] += 1
                holders[t].add(post_id)
            distinct = sorted(set(tags))
            for i, a in enumerate(distinct):
                for b in distinct[i + 1:]:
                    pairs[(a, b)] += 1
    got = {r.tag: (r.n, r.posts) for r in P.all_hashtag_counts(spark, tables).collect()}
    assert got == {t: (n[t], len(holders[t])) for t in n}
    got_pairs = {(r.tag_a, r.tag_b): r.lines for r in P.hashtag_pair_counts(spark, tables).collect()}
    assert got_pairs == {k: v for k, v in pairs.items() if v >= 5}


def test_user_shares_sum_to_one_per_tag(spark, tables):
    shares = P.user_watched_tag_counts(spark, tables)
    sums = shares.groupBy("tag").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_subscription_terms_match_plain_python(spark, tables):
    posts = duckdb.connect().execute(f"select post_id, text from '{tables}/social_posts.parquet'").fetchall()
    terms = {t.lower() for n, t in duckdb.connect().execute(
        f"select list_name, tag from '{tables}/tag_lists.parquet'").fetchall() if n == "track"}
    expected = {pid: bool(set(B.subscription_words(text)) & terms) for pid, text in posts}
    got = {r.post_id: r.matched for r in P.subscription_term_match(spark, tables).collect()}
    assert got == expected


def test_approximations_are_within_bounds(spark, sf001):
    exact = P.approx_top_hashtags(spark, sf001)
    counts = {r.tag: r.n for r in P.all_hashtag_counts(spark, sf001).collect()}
    twentieth = sorted(counts.values(), reverse=True)[19]
    listed = {r.tag: r.n_est for r in exact.collect()}
    assert len(listed) == 20
    assert all(abs(v - counts[t]) <= 0.01 * counts[t] for t, v in listed.items())
    assert all(t in listed for t, v in counts.items() if v > 1.01 * twentieth)
    users = P.approx_distinct_users_per_tag(spark, sf001).collect()
    posts, watch, stop = _tables(sf001)
    exact_users = collections.defaultdict(set)
    for _, user, _, text in posts:
        for line in B.lines_of(text):
            for t in B.watched(line, watch, stop):
                exact_users[t].add(user)
    assert {r.tag for r in users} == set(exact_users)
    assert all(abs(r.users - len(exact_users[r.tag])) <= 0.05 * len(exact_users[r.tag]) for r in users)
