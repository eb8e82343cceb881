"""Live jobs against plain recounts: whole, batch by batch, reordered and restarted."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from postflow.plans import feed, live, posts, relay
from postflow.sources.tables import SCHEMAS, tag_list
from postflow.streaming.bursts import start_bursts
from postflow.streaming.corrections import CorrectedTotals
from postflow.streaming.running import run_until_read
from postflow.streaming.sliding import TrendingNow
from tests import brute_force as B

AT_ONCE = {"processingTime": "0 seconds"}


def fetch(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.format(**{t: f"'{tables}/{t}.parquet'" for t in SCHEMAS})).fetchall()


def lists(tables):
    rows = fetch(tables, "select list_name, tag from {tag_lists}")
    return {t for n, t in rows if n == "watch"}, {t for n, t in rows if n == "stop"}


def scorer(tables):
    words = fetch(tables, "select distinct token, kind, weight from {modifier_words}")
    parts = dict(fetch(tables, "select token, valence from {lexicon}")), {t: w for t, k, w in words if k == "booster"}, {t: w for t, k, w in words if k == "negator"}
    return lambda line: B.label(B.compound(line, *parts))


def as_files(table, path, parts, order=None):
    """The table as files of consecutive ranges of ``order``, or of random rows, with increasing times of change."""
    if order is None:
        pieces = table.randomSplit([1.0] * parts, seed=3)
    else:
        bounds = table.selectExpr(f"percentile(unix_micros({order}), array({', '.join(str(k / parts) for k in range(1, parts))})) AS b").first().b
        at = sum((F.unix_micros(order) > b).cast("int") for b in bounds)
        pieces = [table.where(at == k) for k in range(parts)]
    for k, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{path}/{k}")


def files(spark, name, path):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(path)


def stop_after_a_batch(query):
    while not query.recentProgress and query.isActive:
        query.awaitTermination(1)
    query.stop()


def test_corrected_totals_equal_those_of_the_merged_archive(spark, tables):
    watch, stop = lists(tables)
    n, posts_of = Counter(), Counter()
    for (text,) in feed.post_archive_upsert(spark, tables).select("text").collect():
        found = Counter(t for line in B.lines_of(text) for t in B.watched(line, watch, stop))
        n.update(found)
        posts_of.update(found.keys())
    got = {r.tag: (r.n, r.posts) for r in live.corrected_tag_totals_stream(spark, tables).collect()}
    assert got == {t: (n[t], posts_of[t]) for t in n}


def test_totals_are_taken_back_in_any_order_and_after_a_restart(spark, scratch):
    def message(post, text):  # made-up posts
        return f'{{"id":{post},"created_at":"2026-06-01T00:00:00.000Z","user":{{"id":7}},"text":"{text}"}}'

    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    fed = [(k, base + dt.timedelta(minutes=k), message(*m)) for k, m in enumerate(
        [(1, "#A #A"), (1, "#B"), (2, "#A"), (3, "none"), (3, "#B #A"), (2, ""), (4, "#B"), (4, "#B #B")], start=1)]
    archive = [(1, base, 7, "#A", "en", None, None, base), (9, base, 7, "#A\n#a", None, None, None, base),
               (4, base, 7, "#A", "en", None, None, base + dt.timedelta(days=1))]
    tags = spark.createDataFrame([("#A",), ("#B",)], "tag string")
    for number, order in enumerate([range(8), reversed(range(8)), [4, 1, 7, 0, 5, 2, 6, 3]]):
        root = f"{scratch}/{number}"
        for place, k in enumerate(order):
            spark.createDataFrame([fed[k], fed[k]], SCHEMAS["feed_messages"]).coalesce(1).write.parquet(f"{root}/feed/{place}")
        spark.createDataFrame(archive, SCHEMAS["social_posts"]).coalesce(1).write.parquet(f"{root}/posts/0")
        sources = files(spark, "social_posts", f"{root}/posts"), files(spark, "feed_messages", f"{root}/feed")
        stop_after_a_batch(CorrectedTotals(tags, tags.where("false"), f"{root}/out").start(*sources, AT_ONCE))
        totals = CorrectedTotals(tags, tags.where("false"), f"{root}/out")
        run_until_read(totals.start(*sources, AT_ONCE))
        assert {tuple(r) for r in totals.totals().collect()} == {("a", 3, 3), ("b", 2, 2)}


def plain_alerts(rows, watch, stop):
    instants = defaultdict(Counter)
    for micros, line in rows:
        for tag in B.watched(line, watch, stop):
            instants[tag][micros] += 1
    alerts = set()
    for tag, own in instants.items():
        hours = defaultdict(list)
        for at in sorted(own):
            hours[at // 3_600_000_000].append(at)
        for hour, times in hours.items():
            before = sum(own[a] for h in range(hour - 24, hour) for a in hours.get(h, []))
            n = 0
            for at in times:
                n += own[at]
                if n >= 20 and 8 * n >= before:
                    alerts.add((hour * 3_600_000_000, tag, at, n, before / 24))
                    break
    return alerts


def test_bursts_alert_once_whatever_the_batches(spark, tables, scratch):
    watch, stop = lists(tables)
    want = plain_alerts(fetch(tables, "select epoch_us(arrived_at), line from {relay_lines}"), watch, stop)
    columns = [F.unix_micros("window_start"), "tag", F.unix_micros("alerted_at"), "n", "baseline"]
    whole = live.hashtag_burst_stream(spark, tables).select(*columns).collect()
    assert want and len(whole) == len(want) and set(map(tuple, whole)) == want
    as_files(spark.read.schema(SCHEMAS["relay_lines"]).parquet(f"{tables}/relay_lines.parquet"), f"{scratch}/in", 4, "arrived_at")
    args = files(spark, "relay_lines", f"{scratch}/in"), tag_list(spark, tables, "watch"), tag_list(spark, tables, "stop"), f"{scratch}/out", AT_ONCE
    stop_after_a_batch(start_bursts(*args))
    run_until_read(start_bursts(*args))
    parts = spark.read.parquet(f"{scratch}/out/alerts").select(*columns).collect()
    assert len(parts) == len(want) and set(map(tuple, parts)) == want


def plain_windows(rows, label):
    slots = defaultdict(lambda: defaultdict(Counter))
    for micros, line in rows:
        line = line.removesuffix("\r")
        tags = [t for t in (B.norm(t) for t in line.split(" ") if t.startswith("#")) if t]
        mood = label(line) if tags else None
        for tag, n in Counter(tags).items():
            for k in range(6):
                slots[(micros // 600_000_000 - k) * 600_000_000][tag].update({"n": n, mood: 1})
    return {(start, k + 1, tag, *(c[v] for v in ("n", "pos", "neg", "neu"))) for start, tags in slots.items()
            for k, (tag, c) in enumerate(sorted(tags.items(), key=lambda i: (-i[1]["n"], i[0].encode()))[:10])}


def test_trending_now_equals_a_recount_of_every_window(spark, tables, scratch):
    want = plain_windows(fetch(tables, "select epoch_us(arrived_at), line from {relay_lines}"), scorer(tables))
    columns = [F.unix_micros("window_start"), "rank", "tag", "n", "pos", "neg", "neu"]
    assert set(map(tuple, live.trending_now_stream(spark, tables).select(*columns).collect())) == want
    as_files(spark.read.schema(SCHEMAS["relay_lines"]).parquet(f"{tables}/relay_lines.parquet"), f"{scratch}/in", 3)
    dictionaries = [spark.read.parquet(f"{tables}/{t}.parquet") for t in ("lexicon", "modifier_words")]
    stop_after_a_batch(TrendingNow(*dictionaries, f"{scratch}/out").start(files(spark, "relay_lines", f"{scratch}/in"), AT_ONCE))
    now = TrendingNow(*dictionaries, f"{scratch}/out")
    run_until_read(now.start(files(spark, "relay_lines", f"{scratch}/in"), AT_ONCE))
    assert set(map(tuple, now.top().select(*columns).collect())) == want


def test_drivers_equal_a_recount(spark, tables):
    label, dictionary = scorer(tables), fetch(tables, "select distinct keyword, topic, topic_rank from {topic_keywords}")
    counts = defaultdict(lambda: defaultdict(Counter))
    for (line,) in fetch(tables, "select line from {relay_lines}"):
        if topic := B.line_topic(line, dictionary):
            mood = label(line)
            for word in {t.lower() for t in B.scoring_tokens(line)} | {None}:
                counts[topic][word].update(["lines", mood])
    want = {}
    for topic, words in counts.items():
        total = words.pop(None)
        for word, c in words.items():
            if c["lines"] >= 20:
                lifts = [c[m] / c["lines"] / (total[m] / total["lines"]) if total[m] else None for m in ("pos", "neg")]
                want[topic, word] = (c["lines"], c["pos"], c["neg"], *map(pytest.approx, lifts))
    got = {(r.topic, r.word): tuple(r)[2:] for r in relay.topic_sentiment_drivers(spark, tables).collect()}
    assert want and got == want
