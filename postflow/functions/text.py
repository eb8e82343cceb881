"""Column functions for lines, tokens, tags and the text formats of the jobs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.params import HEADER_RULE, KEY_WIDTH

# A line break: CRLF (one break), a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# White space as str.split() understands it, including Unicode spaces.
WHITE_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"
# Words for subscription matching: optional '#' or '@', then letters, digits, '_'.
WORD_PATTERN = r"[#@]?[\p{L}\p{N}_]+"
# A history header: 11 hyphens, a space, the batch time, a space, 11 hyphens.
HEADER_PATTERN = r"^-{11} (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) -{11}\z"
# The same header with each field of the time captured.
HEADER_FIELDS = r"^-{11} (\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) -{11}\z"
# A count in snapshot text: a base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def split_lines(text: Column) -> Column:
    """The lines of a text: split at CRLF, CR or LF, keeping empty lines."""
    return F.split(text, LINE_BREAK, -1)


def join_lines(text: Column) -> Column:
    """The text with every line break replaced by one space."""
    return F.regexp_replace(text, LINE_BREAK, " ")


def space_tokens(line: Column) -> Column:
    """Pieces of a line between single U+0020 spaces, empty pieces included."""
    return F.split(line, " ", -1)


def norm_tag(token: Column) -> Column:
    """All leading and trailing '#' removed, then lowercased."""
    return F.lower(F.btrim(token, F.lit("#")))


def norm_watched_tag(token: Column) -> Column:
    """Like :func:`norm_tag`, for few tokens that are mostly ASCII.

    Spark's first ``lower`` in each process goes through all Unicode characters to prepare
    itself, which takes seconds. Only tokens with other than ASCII characters need it.
    """
    bare = F.btrim(token, F.lit("#"))
    is_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(is_ascii, F.translate(bare, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(bare))


def is_hashtag(token: Column) -> Column:
    return token.startswith("#")


def words(text: Column) -> Column:
    """Lowercased words of a text for matching subscription terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def strip_white_space(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def format_count(key: Column, n: Column) -> Column:
    """Key left-aligned in at least 40 characters, a space, the count.

    Keys of 40 characters or more are kept whole.
    """
    width = F.greatest(F.lit(KEY_WIDTH), F.length(key))
    return F.concat(F.rpad(key, width, F.lit(" ")), F.lit(" "), n.cast("string"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp, whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def format_header(batch_time: Column) -> Column:
    """History header: the batch time in UTC between two runs of 11 hyphens."""
    return F.concat(F.lit(HEADER_RULE + " "), F.date_format(utc_wall_clock(batch_time), "yyyy-MM-dd HH:mm:ss"),
                    F.lit(" " + HEADER_RULE))


def header_time(line: Column) -> Column:
    """The batch time (UTC) of a header line, or null for any other line."""
    def part(i):
        return F.regexp_extract(line, HEADER_FIELDS, i).cast("int")
    stamp = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC"))
    return F.when(line.rlike(HEADER_PATTERN), stamp)


def count_fields(line: Column) -> Column:
    """``struct(key, n)`` of a well-formed count line, else null.

    A count line is longer than one character and, trimmed and split on runs
    of white space, has exactly two fields, the second a base-10 integer
    that fits BIGINT.
    """
    fields = F.split(strip_white_space(line), WHITE_SPACE + "+")
    second = F.get(fields, 1)
    n = F.when(second.rlike(INTEGER_PATTERN), second.try_cast("bigint"))
    ok = (F.length(line) > 1) & (F.size(fields) == 2) & n.isNotNull()
    return F.when(ok, F.struct(F.get(fields, 0).alias("key"), n.alias("n")))


def count_rows(line: Column) -> Column:
    """Generator of ``key, n`` for a well-formed count line, nothing otherwise.

    Exploding the one-element array both filters and projects, so the line
    is parsed once (a filter on a projected column would parse it twice).
    """
    return F.inline(F.array_compact(F.array(count_fields(line))))


def make_key(topic: Column, sentiment: Column) -> Column:
    """The 'topic:sentiment' key of snapshot and history text."""
    return F.concat(topic, F.lit(":"), sentiment)


def key_topic(key: Column) -> Column:
    """Text before the first ':' (the whole key when there is none)."""
    return F.substring_index(key, ":", 1)


def key_sentiment(key: Column) -> Column:
    """Text between the first and second ':' ('' when there is none)."""
    rest = F.when(F.instr(key, ":") > 0, F.substring(key, F.instr(key, ":") + 1, F.length(key)))
    return F.coalesce(F.substring_index(rest, ":", 1), F.lit(""))


def sentiment_slot(sentiment: Column) -> Column:
    """Chart slot of a label: 'neu' 2, 'neg' 1, anything else 0."""
    return (F.when(sentiment == "neu", F.lit(2)).when(sentiment == "neg", F.lit(1))
            .otherwise(F.lit(0))).cast("int")


def sentiment_name(sentiment: Column) -> Column:
    return (F.when(sentiment == "neu", F.lit("Neutral")).when(sentiment == "neg", F.lit("Negative"))
            .otherwise(F.lit("Positive")))
