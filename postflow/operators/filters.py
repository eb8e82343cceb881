"""Subscription filters over posts: tracked terms, languages and a box.

A feed subscription keeps a post when it is in a listed language and either
holds a tracked term or lies in the bounding box. Each part is a boolean
Column, so the whole subscription is one filter that Catalyst can push
towards the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import words
from postflow.operators.lookup import bounded_rows, broadcast_if_small, string_array
from postflow.params import DEFAULT_BOX, DEFAULT_LANGUAGES


def in_languages(lang: Column, languages=DEFAULT_LANGUAGES) -> Column:
    """Language equals a listed code exactly; a null language never passes.

    The bare predicate (null for a null language) is kept so that Parquet
    scans can push it down; ``where`` drops null like false.
    """
    return lang.isin(*languages)


def in_box(lon: Column, lat: Column, box=DEFAULT_BOX) -> Column:
    """(lon, lat) lies in (west, south, east, north), edges included; null is outside."""
    west, south, east, north = box
    return lon.between(west, east) & lat.between(south, north)


def term_literal(terms: DataFrame) -> Column | None:
    """Lowercased distinct terms as a literal array, or None when too many."""
    rows = bounded_rows(terms.select(F.lower("tag").alias("t")).distinct())
    return None if rows is None else string_array(sorted(r.t for r in rows))


def matches_terms(text: Column, term_array: Column) -> Column:
    """True when some word of the text equals a term; false for null or empty."""
    return F.coalesce(F.arrays_overlap(words(text), term_array), F.lit(False))


def flag_terms(posts: DataFrame, terms: DataFrame, text_col: str = "text",
               key: str = "post_id", out: str = "matched") -> DataFrame:
    """``posts`` with a boolean ``out`` column: does the text hold a term.

    Term lists of bounded size are matched inside each row. A very large
    list is matched by exploding words and semi-joining the terms, then
    joining the flags back on ``key``.
    """
    literal = term_literal(terms)
    if literal is not None:
        return posts.withColumn(out, matches_terms(F.col(text_col), literal))
    lowered = broadcast_if_small(terms.select(F.lower("tag").alias("_word")).distinct())
    exploded = posts.select(key, F.explode(words(F.col(text_col))).alias("_word"))
    hits = exploded.join(lowered, "_word", "left_semi").select(key).distinct()
    return (posts.join(hits.withColumn(out, F.lit(True)), key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))))


def subscription(posts: DataFrame, terms: DataFrame, languages=DEFAULT_LANGUAGES, box=DEFAULT_BOX,
                 text_col: str = "text", key: str = "post_id") -> DataFrame:
    """Posts passing the whole subscription: (term or in box) and language."""
    flagged = flag_terms(posts.where(in_languages(F.col("lang"), languages)), terms, text_col, key,
                         "_matched")
    located = F.coalesce(in_box(F.col("lon"), F.col("lat"), box), F.lit(False))
    return flagged.where(F.col("_matched") | located).drop("_matched")
