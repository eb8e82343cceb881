"""Feed jobs and rating jobs against plain-Python versions of their rules."""

import collections
import datetime as dt

import duckdb
import pytest

from postflow.operators import classifier
from postflow.plans import feed, relay
from tests import brute_force as B


def messages(path):
    rows = duckdb.connect().execute(
        f"select distinct msg_offset, received_at, value from '{path}/feed_messages.parquet'").fetchall()
    return {offset: (at, value) for offset, at, value in rows}


def tag_lists(path):
    rows = duckdb.connect().execute(f"select list_name, tag from '{path}/tag_lists.parquet'").fetchall()
    return {name: {t for n, t in rows if n == name} for name in ("watch", "track", "stop")}


def test_reject_summary_matches_plain_python(spark, tables):
    msgs = messages(tables)
    per_day = collections.Counter()
    per_reason = collections.Counter()
    for at, value in msgs.values():
        day = at.astimezone(dt.timezone.utc).date()
        per_day[day] += 1
        per_reason[(day, B.reject_reason(value) or "ok")] += 1
    got = {(r.day, r.reason): (r.messages, round(r.share, 12))
           for r in feed.rejected_message_summary(spark, tables).collect()}
    assert got == {k: (n, round(n / per_day[k[0]], 12)) for k, n in per_reason.items()}


def relay_lines(msgs, keep):
    out = []
    for offset, (_, value) in msgs.items():
        if B.reject_reason(value) is not None:
            continue
        lang, lon, lat, text = B.feed_post(value)
        if keep(lang, lon, lat, text):
            out += [(offset, i, line) for i, line in enumerate(B.lines_of(text))]
    return sorted(out)


@pytest.mark.parametrize("kind", ["trending", "hashtag"])
def test_relays_match_plain_python(spark, tables, kind, tmp_path):
    msgs = messages(tables)
    if kind == "trending":
        terms = {t.lower() for t in tag_lists(tables)["track"]}

        def keep(lang, lon, lat, text):
            return lang == "en" and (bool(set(B.subscription_words(text)) & terms) or B.in_box(lon, lat))
        got = feed.trending_feed_relay(spark, tables, out_dir=str(tmp_path))
    else:
        def keep(lang, lon, lat, text):
            return lang == "en" and ("#" in text or B.in_box(lon, lat))
        got = feed.hashtag_feed_relay(spark, tables, out_dir=str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == relay_lines(msgs, keep)


def test_feed_trending_counts_match_plain_python(spark, tables):
    msgs = messages(tables)
    lists = tag_lists(tables)
    terms = {t.lower() for t in lists["track"]}

    def keep(lang, lon, lat, text):
        return lang == "en" and (bool(set(B.subscription_words(text)) & terms) or B.in_box(lon, lat))
    counts = collections.Counter(t for _, _, line in relay_lines(msgs, keep)
                                 for t in B.watched(line, lists["watch"], lists["stop"]))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    expected = [(i + 1, tag, n) for i, (tag, n) in enumerate(ranked)]
    assert sorted(tuple(r) for r in feed.feed_trending_counts(spark, tables).collect()) == expected


def _dicts(path):
    c = duckdb.connect()
    lex = dict(c.execute(f"select token, valence from '{path}/lexicon.parquet'").fetchall())
    mods = c.execute(f"select token, kind, weight from '{path}/modifier_words.parquet'").fetchall()
    kws = c.execute(f"select keyword, topic, topic_rank from '{path}/topic_keywords.parquet'").fetchall()
    return lex, {t: w for t, k, w in mods if k == "booster"}, {t: w for t, k, w in mods if k == "negator"}, kws


def test_topic_sentiment_by_language_matches_plain_python(spark, tables):
    lex, boost, neg, kws = _dicts(tables)
    expected = collections.Counter()
    for lang, text in duckdb.connect().execute(f"select lang, text from '{tables}/social_posts.parquet'").fetchall():
        for line in B.lines_of(text):
            topic = B.line_topic(line, kws)
            if topic:
                expected[(lang, topic, B.label(B.compound(line, lex, boost, neg)))] += 1
    got = {(r.lang, r.topic, r.sentiment): r.n for r in relay.topic_sentiment_by_language(spark, tables).collect()}
    assert got == dict(expected)


def test_label_agreement_matches_plain_python(spark, tables):
    lex, boost, neg, _ = _dicts(tables)
    rows = duckdb.connect().execute(f"select line, label from '{tables}/rated_lines.parquet' "
                                    "where label is not null").fetchall()
    pairs = collections.Counter((label, B.label(B.compound(line, lex, boost, neg))) for line, label in rows)
    got = {(r.rater_label, r.computed): (r.ratings, round(r.share, 12))
           for r in relay.sentiment_label_agreement(spark, tables).collect()}
    assert got == {k: (n, round(n / len(rows), 12)) for k, n in pairs.items()}


def test_classifier_meets_the_accuracy_floor_out_of_fold(spark, sf01, tmp_path):
    predictions = relay.sentiment_classifier(spark, sf01, out_dir=str(tmp_path))
    lines = spark.read.parquet(f"{sf01}/rated_lines.parquet").select("line_id").distinct().count()
    assert predictions.count() == lines == predictions.select("line_id").distinct().count()
    assert {r.predicted for r in predictions.select("predicted").distinct().collect()} <= {"pos", "neg", "neu"}
    accuracy = spark.read.json(f"{tmp_path}/accuracy").first().accuracy
    assert accuracy >= 0.6


def test_classifier_reads_stored_words(spark):
    # A made-up rating whose stored words differ from those of its line.
    stored = spark.createDataFrame([(1, "good day", "pos", ["kept"])], "line_id BIGINT, line STRING, label STRING, words ARRAY<STRING>")
    assert classifier.with_features(stored).first().words == ["kept"]


def test_topic_sentiment_by_hour_matches_plain_python(spark, tables):
    lex, boost, neg, kws = _dicts(tables)
    expected = collections.Counter()
    for at, line in duckdb.connect().execute(f"select arrived_at, line from '{tables}/relay_lines.parquet'").fetchall():
        topic = B.line_topic(line, kws)
        if topic:
            hour = at.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            expected[(hour, topic, B.label(B.compound(line, lex, boost, neg)))] += 1
    rows = relay.topic_sentiment_by_hour(spark, tables).collect()
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in rows)
    assert {(r.window_start, r.topic, r.sentiment): r.n for r in rows} == dict(expected)


def test_feed_topic_sentiment_counts_match_plain_python(spark, tables):
    lex, boost, neg, kws = _dicts(tables)

    def keep(lang, lon, lat, text):
        return lang == "en" and ("#" in text or B.in_box(lon, lat))
    expected = collections.Counter()
    for _, _, line in relay_lines(messages(tables), keep):
        topic = B.line_topic(line, kws)
        if topic:
            expected[(topic, B.label(B.compound(line, lex, boost, neg)))] += 1
    got = {(r.topic, r.sentiment): r.n for r in feed.feed_topic_sentiment_counts(spark, tables).collect()}
    assert got == dict(expected)


def test_topic_sentiment_history_matches_plain_python(spark, tables):
    lex, boost, neg, kws = _dicts(tables)
    hourly = collections.Counter()
    for at, line in duckdb.connect().execute(f"select arrived_at, line from '{tables}/relay_lines.parquet'").fetchall():
        topic = B.line_topic(line, kws)
        if topic:
            hour = at.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            hourly[(topic, B.label(B.compound(line, lex, boost, neg)), hour)] += 1
    last = max(h for _, _, h in hourly) + dt.timedelta(hours=1)
    expected = {}
    for key in {(t, s) for t, s, _ in hourly}:
        hours = sorted(h for t, s, h in hourly if (t, s) == key)
        end, total = hours[0] + dt.timedelta(hours=1), 0
        while end <= last:
            total += hourly.get((*key, end - dt.timedelta(hours=1)), 0)
            expected[(end, *key)] = total
            end += dt.timedelta(hours=1)
    got = {(r.batch_time, r.topic, r.sentiment): r.n for r in relay.topic_sentiment_history(spark, tables).collect()}
    assert got == expected
