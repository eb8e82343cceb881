"""Dictionaries too large for literals take join plans that give the same answers."""

import pytest

from postflow import params
from postflow.plans import posts, relay



def collect(df):
    return sorted(tuple(r) for r in df.collect())


JOBS = [relay.assign_line_topic, relay.topic_line_filter, relay.topic_keyword_hits, relay.topic_sentiment_counts,
        relay.line_sentiment_scores,
        posts.subscription_term_match, posts.watched_hashtag_counts, posts.user_watched_tag_counts,
        posts.hashtag_pair_counts]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_join_plans_equal_literal_plans(spark, sf001, job, monkeypatch):
    with_literals = collect(job(spark, sf001))
    monkeypatch.setattr(params, "MAX_LITERAL_ROWS", 3)
    monkeypatch.setattr(params, "MAX_BROADCAST_ROWS", 3)
    assert collect(job(spark, sf001)) == with_literals
