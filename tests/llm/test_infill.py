"""Fill-in-the-middle texts against a plain version of the rule, and rebuilt exactly.

All texts are made up for the tests.
"""

import hashlib

import pytest
import regex
from pyspark.sql import functions as F

from postflow.llm import infill

TEXTS = ["", None, "a", "two\nlines\r\n", "é😀 x̂ \x00 tail", "holds <S> already", "<P", "<S", "a<b<", "word " * 300, "same", "same"]
ROWS = [(i, t) for i, t in enumerate(TEXTS * 12)] + [(None, "no id"), (7, "again"), (7, "again")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x", "y") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, form string, output string").repartition(3)


def plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    n = len(text)
    if not text or h[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return doc_id, n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_middles_move_as_a_plain_version_says(docs):
    got = sorted(map(tuple, infill.move_middles(docs).collect()), key=repr)
    assert got == sorted((plainly(*r) for r in ROWS), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_texts_are_rebuilt(docs):
    moved = infill.move_middles(docs).select("doc_id", infill.original_text(F.col("output"), F.col("form")))
    assert sorted(map(tuple, moved.collect()), key=repr) == sorted(((i, t or "") for i, t in ROWS), key=repr)


def test_units_can_be_words(spark):
    docs = spark.createDataFrame([(i, f"one two  three {i}") for i in range(40)], "doc_id long, text string")
    rows = infill.move_middles(docs, unit=r"\s*\S+|\s+").collect()
    assert {r.n for r in rows} == {4}
    ends = {0, 3, 7, 14, 16, 17}
    assert all(r.form == "plain" or {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends for r in rows)


def test_long_texts_take_several_matches():
    text = "ab  cde f" * 50
    for unit in (infill.CODE_POINT, r"\S+|\s+"):
        units = regex.compile(f"({unit})*")
        assert infill.unit_ends(text, units, span=7).tolist() == units.fullmatch(text).ends(1)
    with pytest.raises(ValueError):
        infill.unit_ends("a b", regex.compile(r"(\w)*"))


def test_an_empty_table_stays_empty(docs):
    assert infill.move_middles(docs.where("false")).count() == 0
