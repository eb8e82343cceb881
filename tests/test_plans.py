"""Physical plans: pruned scans, pushed filters, broadcasts, no Python, few shuffles."""

import re

import pytest

from postflow.plans import logs, posts, relay

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(text: str) -> int:
    final = text.split("== Initial Plan ==")[-1]
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", final))


@pytest.mark.parametrize("job", [posts.watched_hashtag_counts, posts.all_hashtag_counts, posts.subscription_filter,
                                 relay.topic_sentiment_counts, relay.line_sentiment_scores,
                                 relay.topic_keyword_hits, logs.parse_history_log])
def test_core_jobs_stay_in_the_jvm(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_watched_counts_prune_the_scan_and_shuffle_once(spark, sf001):
    text = plan(posts.watched_hashtag_counts(spark, sf001))
    post_scans = re.findall(r"FileScan parquet[^\n]*social_posts[^\n]*", text)
    assert post_scans and all("ReadSchema: struct<text:string>" in s for s in post_scans)
    assert "BroadcastHashJoin" in text
    assert shuffles(text) == 1


def test_top_k_uses_a_bounded_sort(spark, sf001):
    text = plan(posts.top_watched_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_language_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan(posts.language_filter(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*lang", text)


def test_sentiment_broadcasts_the_lexicon_and_hash_aggregates(spark, sf001):
    text = plan(relay.topic_sentiment_counts(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortAggregate" not in text
