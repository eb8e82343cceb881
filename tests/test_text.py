"""Column functions: lines, tokens, tags, fixed-width formats, log lines."""

import datetime as dt

from pyspark.sql import functions as F

from postflow.functions import text as X


def one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


def test_split_lines_counts_crlf_once_and_keeps_empty_lines(spark):
    assert one(spark, X.split_lines, "a\r\nb\rc\nd") == ["a", "b", "c", "d"]
    assert one(spark, X.split_lines, "a\n\nb\n") == ["a", "", "b", ""]
    assert one(spark, X.split_lines, "") == [""]
    assert one(spark, X.split_lines, "x\r\r\ny") == ["x", "", "y"]
    assert one(spark, X.split_lines, None) is None


def test_space_tokens_keep_empty_pieces_tabs_and_punctuation(spark):
    assert one(spark, X.space_tokens, "a  b") == ["a", "", "b"]
    assert one(spark, X.space_tokens, "") == [""]
    assert one(spark, X.space_tokens, "#COVID19\t#vaccines x,") == ["#COVID19\t#vaccines", "x,"]
    assert one(spark, X.space_tokens, " a ") == ["", "a", ""]


def test_watched_tags_are_normalised_like_all_others(spark):
    for token in ("##CupFinal#", "#A-Z_09 x", "#ÉTÉ", "#İstanbul", "#ΟΔΟΣ", "#", "", None):
        assert one(spark, X.norm_watched_tag, token) == one(spark, X.norm_tag, token)


def test_norm_tag_strips_hashes_from_both_ends_only(spark):
    assert one(spark, X.norm_tag, "##CupFinal#") == "cupfinal"
    assert one(spark, X.norm_tag, "#CupFinal,") == "cupfinal,"
    assert one(spark, X.norm_tag, "###") == ""
    assert one(spark, X.norm_tag, "#a#b#") == "a#b"
    assert one(spark, X.norm_tag, "#ΣΟΦΙΑΣ") == "σοφιας"


def test_words_for_subscription_matching(spark):
    assert one(spark, X.words, "##cupfinal# and #CupFinal, @Bob's") == ["#cupfinal", "and", "#cupfinal", "@bob", "s"]
    assert one(spark, X.words, "") == []


def test_format_count_pads_to_forty_and_never_truncates(spark):
    df = spark.createDataFrame([("covid19", 576), ("k" * 45, 3), ("é😀", 7)], "k STRING, n BIGINT")
    rows = [r.t for r in df.select(X.format_count(F.col("k"), F.col("n")).alias("t")).collect()]
    assert rows[0] == "covid19" + " " * 33 + " 576"
    assert rows[1] == "k" * 45 + " 3"
    assert rows[2] == "é😀" + " " * 38 + " 7"


def test_format_header(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 6, 23, 17, 46, 12),)], "t TIMESTAMP")
    assert df.select(X.format_header(F.col("t")).alias("h")).first().h == \
        "----------- 2021-06-23 17:46:12 -----------"


def test_count_fields_keeps_only_two_field_integer_lines(spark):
    cases = {
        "covid:neu                                5": ("covid:neu", 5),
        "cupfinal 12\r": ("cupfinal", 12),
        "  tag\t-3  ": ("tag", -3),
        "tag +4": ("tag", 4),
        "": None, "x": None, "a b c": None, "k notint": None, "weather:pos 12 extra": None,
        "big 99999999999999999999": None, "k 1.5": None,
        "----------- 2026-06-13 17:30:47 -----------": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v STRING")
    got = {r.v: (None if r.kv is None else (r.kv.key, r.kv.n))
           for r in df.select("v", X.count_fields(F.col("v")).alias("kv")).collect()}
    assert got == cases


def test_header_time(spark):
    ok = "----------- 2026-06-13 17:30:47 -----------"
    assert one(spark, X.header_time, ok) == dt.datetime(2026, 6, 13, 17, 30, 47)
    assert one(spark, X.header_time, ok + "\r") is None
    assert one(spark, X.header_time, "cupfinal 5") is None


def test_sentiment_key_round_trip_and_slots(spark):
    df = spark.createDataFrame([("covid:neu",), ("a:b:c",), ("plain",), ("x:",), ("t:NEU",)], "k STRING")
    rows = df.select(X.key_topic(F.col("k")).alias("t"), X.key_sentiment(F.col("k")).alias("s")).collect()
    assert [(r.t, r.s) for r in rows] == [("covid", "neu"), ("a", "b"), ("plain", ""), ("x", ""), ("t", "NEU")]
    slots = df.select(X.sentiment_slot(X.key_sentiment(F.col("k"))).alias("s"),
                      X.sentiment_name(X.key_sentiment(F.col("k"))).alias("n")).collect()
    assert [(r.s, r.n) for r in slots] == [(2, "Neutral"), (0, "Positive"), (0, "Positive"),
                                           (0, "Positive"), (0, "Positive")]
    back = spark.createDataFrame([("covid", "neg")], "t STRING, s STRING").select(
        X.make_key(F.col("t"), F.col("s")).alias("k")).first().k
    assert back == "covid:neg"
