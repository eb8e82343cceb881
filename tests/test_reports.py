"""Topic reports, chart data from snapshots, and snapshot round trips."""

import pytest
from pyspark.sql import functions as F

from postflow.operators import reports as RP
from postflow.operators.logs import parse_count_lines

# Ten non-zero 'topic:label' totals of a sentiment snapshot,
# followed by noise lines the parser must drop.
SNAPSHOT = ["covid:neu 75", "covid:pos 13", "pride:pos 16", "june:neu 5", "football:neu 9", "football:pos 10",
            "covid:neg 5", "pride:neg 1", "june:pos 1", "pride:neu 1", "", "x", "a b c", "k notint"]

EXPECTED = {
    "covid": (13, 5, 75, 93, 0.1398, 0.0538, 0.8065),
    "football": (10, 0, 9, 19, 0.5263, 0.0, 0.4737),
    "june": (1, 0, 5, 6, 0.1667, 0.0, 0.8333),
    "pride": (16, 1, 1, 18, 0.8889, 0.0556, 0.0556),
}


@pytest.fixture()
def snapshot(spark):
    return spark.createDataFrame([(1, "sentiment", i, line) for i, line in enumerate(SNAPSHOT)],
                                 "run_id BIGINT, app STRING, line_no BIGINT, line STRING")


def test_report_from_snapshot_lines(spark, snapshot):
    parsed = parse_count_lines(snapshot)
    assert parsed.count() == 10
    counts = RP.split_keys(parsed).select("topic", "sentiment", "n")
    shares = RP.sentiment_shares(RP.topic_totals(RP.sentiment_pivot(counts)))
    got = {r.topic: (r.pos, r.neg, r.neu, r.total, round(r.pos_share, 4), round(r.neg_share, 4),
                     round(r.neu_share, 4)) for r in shares.collect()}
    assert got == EXPECTED
    report = RP.ordered_report(shares).collect()
    assert [(r.position, r.topic) for r in report] == [(1, "covid"), (2, "football"), (3, "june"), (4, "pride")]
    chart = RP.chart_counts(parsed).collect()
    assert [(r.topic, r.total) for r in chart] == [(t, v[3]) for t, v in sorted(EXPECTED.items())]


def test_chart_takes_last_line_per_slot_and_null_shares_for_empty_topics(spark):
    lines = ["t:neu 3", "t:neu 7", "t:NEU 2", "u:neu 0"]
    df = spark.createDataFrame([(1, "sentiment", i, v) for i, v in enumerate(lines)],
                               "run_id BIGINT, app STRING, line_no BIGINT, line STRING")
    got = {r.topic: (r.pos, r.neg, r.neu, r.total, r.pos_share) for r in RP.chart_counts(
        parse_count_lines(df)).collect()}
    assert got == {"t": (2, 0, 7, 9, 2 / 9), "u": (0, 0, 0, 0, None)}


def test_shares_sum_to_one(spark, sf001):
    from postflow.plans import relay as R
    for r in R.sentiment_shares(spark, sf001).collect():
        assert abs(r.pos_share + r.neg_share + r.neu_share - 1.0) < 1e-9


def test_fixed_width_lines_parse_back(spark, sf001):
    from postflow.functions.text import count_fields
    from postflow.plans import posts as P
    lines = P.fixed_width_count_lines(spark, sf001)
    back = lines.select("tag", "n", count_fields(F.col("text")).alias("kv")).collect()
    assert all(r.kv.key == r.tag and r.kv.n == r.n for r in back)
