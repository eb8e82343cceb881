"""Posts to lines, lines to positioned tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import space_tokens, split_lines


def frame_lines(posts: DataFrame, text_col: str = "text", keep: tuple = ("post_id", "ts"),
                line_no: str = "line_no", line: str = "line") -> DataFrame:
    """One row per embedded line of each text, numbered from 0.

    CRLF counts as one break; an empty text is one empty line and a null text
    has none. Lines keep tabs, spaces and Unicode unchanged.
    """
    return posts.select(*keep, F.posexplode(split_lines(F.col(text_col))).alias(line_no, line))


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple = ("post_id", "line_no"),
             pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token of each line, split on single spaces, positioned from 0."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col(line_col))).alias(pos, token))


def post_tokens(posts: DataFrame, keep: tuple = ("post_id",)) -> DataFrame:
    """Tokens of every line of every post: ``keep…, line_no, pos, token``."""
    lines = frame_lines(posts, keep=keep)
    return tokenize(lines, keep=(*keep, "line_no"))
