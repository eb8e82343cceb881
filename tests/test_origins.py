"""Spike origins, repost influence, post purges and lines to rate against plain recounts."""

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postflow.operators.origins import influence, repost_links
from postflow.operators.sentiment import classify_lines
from postflow.plans import feed, posts, relay
from postflow.sources.tables import read_table

HOUR = 3600


def watched_tags(spark, tables):
    lists = defaultdict(set)
    for r in read_table(spark, tables, "tag_lists").collect():
        lists[r.list_name].add(r.tag)
    return lambda text: {t.strip("#").lower() for line in re.split("\r\n|\r|\n", text or "") for t in line.split(" ") if t in lists["watch"]} - lists["stop"]


def test_spike_origins_equal_a_recount(spark, sf001):
    tags = watched_tags(spark, sf001)
    rows = read_table(spark, sf001, "social_posts").withColumn("hour", F.floor(F.unix_seconds("ts") / HOUR)).collect()
    used = [(r.hour, tag, r) for r in rows for tag in tags(r.text)]
    spikes = posts.hashtag_spike_hours(spark, sf001).withColumn("hour", F.floor(F.unix_seconds("window_start") / HOUR)).collect()
    got = {(r.window_start, r.tag): r for r in posts.spike_origins(spark, sf001).collect()}
    assert spikes and len(got) == len(spikes)
    for s in spikes:
        mine = [r for hour, tag, r in used if (hour, tag) == (s.hour, s.tag)]
        before = {r.user_id for hour, tag, r in used if tag == s.tag and hour < s.hour}
        authors, texts = Counter(r.user_id for r in mine), Counter(r.text for r in mine)
        top, most = min(authors.items(), key=lambda a: (-a[1], a[0]))
        assert tuple(got[s.window_start, s.tag]) == (
            s.window_start, s.tag, s.n, len(mine), len(authors), len(set(authors) - before), top, most / len(mine),
            sum(k for k in texts.values() if k > 1), sum(r.text.startswith("RT @") for r in mine))


def ranked_by_hand(pairs):
    """Influence by repeating its definition, shares of accounts that repost nobody included."""
    given, names = Counter(), sorted({a for pair in pairs for a in pair})
    for (author, _), n in pairs.items():
        given[author] += n
    share = dict.fromkeys(names, 1 / len(names))
    for _ in range(300):
        idle = sum(s for a, s in share.items() if a not in given)
        new = dict.fromkeys(names, (0.15 + 0.85 * idle) / len(names))
        for (author, handle), n in pairs.items():
            new[handle] += 0.85 * share[author] * n / given[author]
        share = new
    return share


def stored(spark, folder):
    def store(rows):
        path = f"{folder}/{len(made)}"
        made.append(path)
        rows.write.parquet(path)
        return spark.read.parquet(path)
    made = []
    return store


def test_influence_equals_its_definition(spark, scratch):
    # Made-up posts: a ring, one account that only gets reposts, oneself, and texts that are no reposts.
    texts = [("Ann", "RT @bo: x"), ("ann", "RT @BO: y"), ("ann", "RT @cy: z"), ("bo", "RT @cy: a"), ("cy", "RT @ann: b"), ("dé", "RT @ann: c"),
             ("dé", "RT @éva_1: d"), ("bo", "RT @bo: me"), ("bo", "rt @cy: low"), ("bo", "RT @: none"), ("cy", "see RT @dé: e"), (None, "RT @cy: f"), ("bo", None)]
    links = repost_links(spark.createDataFrame(texts, "handle string, text string"))
    got = {r.handle: r for r in influence(links, stored(spark, scratch)).collect()}
    pairs = {("ann", "bo"): 2, ("ann", "cy"): 1, ("bo", "cy"): 1, ("cy", "ann"): 1, ("dé", "ann"): 1, ("dé", "éva_1"): 1}
    expected = ranked_by_hand(pairs)
    assert {h: r.influence for h, r in got.items()} == pytest.approx(expected, rel=1e-6)
    assert [(got[h].reposts, got[h].reposters) for h in ("ann", "bo", "cy", "dé", "éva_1")] == [(2, 2), (2, 1), (2, 2), (0, 0), (1, 1)]


def test_influence_without_reposts_is_empty(spark, scratch):
    assert influence(repost_links(spark.createDataFrame([], "handle string, text string")), stored(spark, scratch)).collect() == []


def test_feed_influence_sums_to_one(spark, tables):
    rows = feed.repost_influence(spark, tables).collect()
    assert rows and sum(r.influence for r in rows) == pytest.approx(1) and len({r.handle for r in rows}) == len(rows)


def test_purge_leaves_no_deleted_post(spark, tables, scratch):
    report = {r.post_id: r for r in feed.deleted_post_purge(spark, tables, scratch).collect()}
    first = {}
    for r in read_table(spark, tables, "feed_messages").where(F.col("value").contains("delete")).collect():
        try:
            post = json.loads(r.value)["delete"]["status"]["id"]
        except (ValueError, TypeError, KeyError):
            continue
        if type(post) is int and -2**63 <= post < 2**63:
            first[post] = min(first.get(post, r.received_at), r.received_at)
    assert report and {p: r.noticed_at for p, r in report.items()} == first
    merged = feed.post_archive_upsert(spark, tables)
    expected = Counter(r.post_id for r in merged.select("post_id").collect() if r.post_id not in first)
    assert Counter(r.post_id for r in spark.read.parquet(f"{scratch}/archive").collect()) == expected
    old = {r.post_id for r in read_table(spark, tables, "social_posts").select("post_id").collect()}
    versions = Counter(r.post_id for r in feed.parse_feed_posts(spark, tables).where("ts IS NOT NULL AND user_id IS NOT NULL").collect())
    assert {p: (r.archived, r.feed_versions) for p, r in report.items()} == {p: (p in old, versions[p]) for p in first}


@pytest.mark.parametrize("k", [3, 100])
def test_next_lines_are_the_closest_unrated_ones(spark, tables, k):
    def bare(line):
        return line[:-1] if line.endswith("\r") else line
    n = Counter(bare(r.line) for r in read_table(spark, tables, "relay_lines").collect() if r.line is not None)
    rated = {bare(r.line) for r in read_table(spark, tables, "rated_lines").collect() if r.line is not None}
    dictionaries = [read_table(spark, tables, t) for t in ("topic_keywords", "lexicon", "modifier_words")]
    lines = [(r.topic, r.line, r.compound) for r in classify_lines(spark.createDataFrame([(line,) for line in n], "line string"), "line", *dictionaries).collect()]
    expected = []
    for topic in sorted({t for t, _, _ in lines}):
        mine = [(round(min(abs(c - 0.3), abs(c + 0.3)), 4), -n[line], line.encode(), c) for t, line, c in lines if t == topic and line not in rated]
        expected += [(topic, rank, line.decode(), -many, c, margin) for rank, (margin, many, line, c) in enumerate(sorted(mine)[:k], 1)]
    assert sorted(map(tuple, relay.next_lines_to_rate(spark, tables, k).collect())) == expected
