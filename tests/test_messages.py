"""Feed message validation, typed fields, quarantine and relays."""

import datetime as dt

from postflow.functions.messages import parse_strict
from pyspark.sql import functions as F

from postflow.operators import feed as FD

# Made-up feed messages for the test, including deliberately broken ones.
CASES = [
    ('{"text":"hi #COVID19"}', None),
    ('{"text":""}', None),
    ('{"text":"a\\nb"}', None),
    ('{"limit":{"track":5}}', "missing_text"),
    ('[{"text":"x"}]', "missing_text"),
    ("null", "missing_text"),
    ('{"text":null}', "non_string_text"),
    ('{"text":7}', "non_string_text"),
    ('{"text":{"a":1}}', "non_string_text"),
    ('{"text":true}', "non_string_text"),
    ('{"text":', "bad_json"),
    ("{'text':'q'}", "bad_json"),
    ("", "bad_json"),
    ('{"text":"a","text":"b"}', "bad_json"),
    ('{"u":{"b":1,"b":2},"text":"x"}', "bad_json"),
    ('{"text":"a"} x', "bad_json"),
    ('{"text":"a"} {"text":"b"}', "bad_json"),
    ('{"text":"a"}, 1', "bad_json"),
    ('  {"text":"padded"}  ', None),
]


def messages(spark, values):
    rows = [(i, dt.datetime(2026, 6, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset BIGINT, received_at TIMESTAMP, value STRING")


def test_reject_reasons(spark):
    got = FD.classify_messages(messages(spark, [v for v, _ in CASES])).orderBy("msg_offset").collect()
    assert [r.reason for r in got] == [r for _, r in CASES]


def test_post_fields_are_typed_strictly(spark):
    values = [
        '{"id": 12, "created_at": "2026-06-03T07:38:42.347Z", "user": {"id": 5, "handle": "h"}, '
        '"lang": "en", "text": "\\ud83d\\ude87 x", "coordinates": [1.5, -3]}',
        '{"id": 99999999999999999999, "created_at": null, "lang": 3, "text": "t", "coordinates": [1, 2, 3]}',
        '{"id": 1.5, "created_at": "yesterday", "user": {"id": "7"}, "text": "t", "coordinates": ["1", 2]}',
        '{"id": "12", "text": "t", "coordinates": null}',
    ]
    posts = FD.parse_posts(FD.classify_messages(messages(spark, values))).orderBy("msg_offset").collect()
    first = posts[0]
    assert (first.post_id, first.user_id, first.lang, first.lon, first.lat, first.text) == \
        (12, 5, "en", 1.5, -3.0, "🚇 x")
    assert first.ts == dt.datetime(2026, 6, 3, 7, 38, 42, 347000)
    for p in posts[1:]:
        assert p.post_id is None and p.ts is None and p.lon is None and p.lat is None
    assert posts[1].lang is None and posts[2].user_id is None


def test_every_message_parsed_or_quarantined_once(spark, tables):
    from postflow.plans import feed
    parsed = feed.parse_feed_posts(spark, tables).select("msg_offset")
    rejected = feed.quarantine_feed_messages(spark, tables).select("msg_offset")
    offsets = spark.read.parquet(f"{tables}/feed_messages.parquet").select("msg_offset").distinct()
    assert parsed.intersect(rejected).count() == 0
    both = parsed.unionByName(rejected)
    assert both.count() == offsets.count() == both.distinct().count()


def test_archive_upsert_is_idempotent(spark, tables, scratch):
    from postflow.operators.archive import upsert_posts
    from postflow.plans import feed
    merged = feed.post_archive_upsert(spark, tables, out_dir=f"{scratch}/a")
    feed_posts = FD.parse_posts(FD.classify_messages(FD.one_per_offset(
        spark.read.parquet(f"{tables}/feed_messages.parquet"))))
    again = upsert_posts(merged, feed_posts)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    assert merged.count() == merged.select("post_id").distinct().count()


def test_archive_upsert_matches_plain_python(spark, tables):
    from postflow.plans import feed
    posts = feed.parse_feed_posts(spark, tables).collect()
    received = {r.msg_offset: r.received_at for r in
                spark.read.parquet(f"{tables}/feed_messages.parquet").select("msg_offset", "received_at").collect()}
    best = {}
    for r in spark.read.parquet(f"{tables}/social_posts.parquet").collect():
        best[r.post_id] = ((r.ingested_at, 0, -1), (r.post_id, r.ts, r.user_id, r.text, r.lang, r.lon, r.lat,
                                                    r.ingested_at))
    for p in posts:
        if p.post_id is None or p.ts is None or p.user_id is None:
            continue
        at = received[p.msg_offset]
        cand = ((at, 1, p.msg_offset), (p.post_id, p.ts, p.user_id, p.text, p.lang, p.lon, p.lat, at))
        if p.post_id not in best or cand[0] > best[p.post_id][0]:
            best[p.post_id] = cand
    got = sorted(tuple(r) for r in feed.post_archive_upsert(spark, tables).collect())
    assert got == sorted(v[1] for v in best.values())


def test_text_after_the_value_is_rejected(spark):
    # Made-up messages whose trailing text would close a wrapper around them.
    bad = ['{"text":"hi"}] x', '{"text":"a"}],[1', '{"text":"a"},"w":1', '{"text":"a"} {}', '{"text":"a"}}', '{"text":"a"}]']
    rows = spark.createDataFrame([(v,) for v in [*bad, '{"text":"a"}']], "value STRING")
    kept = rows.where(parse_strict(F.col("value")).isNotNull()).collect()
    assert [r.value for r in kept] == ['{"text":"a"}']
