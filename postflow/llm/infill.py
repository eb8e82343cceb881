"""Fill-in-the-middle training texts: a document's middle is moved to its end.

One match of ``(unit)*`` over a text keeps every repetition of the group. The
ends of these captures number the units and give both cuts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import table

CODE_POINT = r"(?s:.)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM = 90    # percent; documents whose draw is this or more stay as they are
SUFFIX_FIRST = 20  # percent of the others that start with their suffix
SPAN = 1_000_000   # characters in one match, since a match holds all its captures in memory


def unit_ends(text: str, units: regex.Pattern, span: int = SPAN) -> np.ndarray:
    """Where each unit of ``text`` ends, from one match of ``(unit)*``.

    A text longer than ``span`` takes several matches. The last unit of a match
    that stops short of the text's end may go on, so the next match starts with it.
    """
    found, start, size = [np.empty(0, np.int64)], 0, span
    while start < len(text):
        stop = min(len(text), start + size)
        match = units.fullmatch(text, start, stop) if stop == len(text) else units.match(text, start, stop)
        ends = match.ends(1) if match else []
        ends = ends if stop == len(text) else ends[:-1]
        if ends:
            found.append(np.array(ends, np.int64))
            start, size = ends[-1], span
        elif stop == len(text):
            raise ValueError("the units don't cover the text")
        else:
            size *= 2
    return np.concatenate(found)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32, drawn from the hash of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def move_middles(docs: DataFrame, unit: str = CODE_POINT, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every document.

    ``n`` counts the units, which the pattern ``unit`` describes. ``form`` is
    'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain' for a text
    that stays as it is: a tenth of them, empty and null ones (output '') and
    those that hold a mark already. The cuts depend only on ``seed``, the id and
    ``n``, so repeated rows give repeated results; a null id counts as an empty one.
    """
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        units = regex.compile(f"({unit})*")
        for batch in batches:
            yield pd.DataFrame([one(units, *row) for row in zip(*batch)], columns=["n", "form", "prefix_chars", "middle_chars", "output"]).astype(
                {"prefix_chars": "Int64", "middle_chars": "Int64"})

    def one(units: regex.Pattern, text: str, first: int, second: int, order: int, turn: int) -> tuple:
        ends = np.append(0, unit_ends(text, units))
        n = len(ends) - 1
        if not text or order % 100 >= PLAIN_FROM or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        a, b = sorted((int(ends[first % (n + 1)]), int(ends[second % (n + 1)])))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if turn % 100 < SUFFIX_FIRST:
            return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    cut.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.DataFrame]}
    moved = F.pandas_udf(cut, "n long, form string, prefix_chars long, middle_chars long, output string")
    return docs.select("doc_id", moved(F.coalesce("text", F.lit("")), *draws(F.col("doc_id"), seed)).alias("cut")).select("doc_id", "cut.*")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. Each mark occurs in it once."""
    last = F.substring_index(output, MIDDLE, -1)

    def parts(second: str) -> tuple[Column, Column]:
        head = F.substring_index(output, second, 1)
        return F.substring(head, len(second) + 1, F.length(head)), F.substring_index(F.substring_index(output, second, -1), MIDDLE, 1)

    prefix, suffix = parts(SUFFIX)
    late_suffix, late_prefix = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, last, suffix)).when(form == "spm", F.concat(late_prefix, last, late_suffix)).otherwise(output)


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts of every stored document, with hashes of the new text and of the text rebuilt from it."""
    moved = move_middles(table(spark, tables_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
