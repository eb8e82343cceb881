"""Size-checked use of small dimension tables.

Watch lists, stop lists, topic dictionaries and modifier words are small,
but they are data, so their size is checked before they are turned into a
literal or a broadcast. Callers fall back to a shuffle join when the check
fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow import params


def bounded_rows(df: DataFrame, max_rows: int | None = None) -> list | None:
    """All rows of ``df`` when there are at most ``max_rows``, else None.

    The default bound is ``params.MAX_LITERAL_ROWS``, read at call time. At
    most ``max_rows + 1`` rows ever reach the driver.
    """
    limit = params.MAX_LITERAL_ROWS if max_rows is None else max_rows
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The default bound is ``params.MAX_BROADCAST_ROWS``, read at call time.
    Larger tables are returned unhinted and joined by shuffle.
    """
    limit = params.MAX_BROADCAST_ROWS if max_rows is None else max_rows
    small = df.limit(limit + 1).count() <= limit
    return F.broadcast(df) if small else df


def string_array(values: list[str]):
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def string_map(pairs: list[tuple]):
    """A literal map from (key, value) pairs; keys must be distinct."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])
