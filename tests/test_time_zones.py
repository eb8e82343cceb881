"""Results do not depend on the session time zone: times are UTC throughout."""

import pytest

from postflow.plans import feed, logs, posts, relay

JOBS = [logs.parse_history_log, relay.batch_header_lines, feed.rejected_message_summary, posts.late_post_report,
        posts.hourly_hashtag_counts, posts.running_tag_history, relay.topic_sentiment_by_hour]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_results_in_another_session_zone(spark, sf001, job):
    utc = sorted(tuple(r) for r in job(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = sorted(tuple(r) for r in job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == utc
