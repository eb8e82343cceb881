"""License notices against a plain search, with repeated rows and texts that only resemble notices.

All texts are made up for the tests.
"""

import random
import re

import pytest

from postflow.llm import licenses

RNG = random.Random(10)
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PIECES = [*PHRASES, "general public license", "gnu", "license", "apache", "cc", "by", "of the", "MIT", "é"]
TEXTS = [" ".join(RNG.choices(PIECES, k=RNG.randint(0, 30))).replace("gnu", RNG.choice(["GNU", "gnu"])) for _ in range(80)]
ROWS = list(enumerate([*TEXTS, None, "", "the general public license here", "of the " * 12, " -- "])) + [(82, "the general public license here")] * 2 + [(None, "cc-by")]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in ROWS], "doc_id long, text string, template int, label string").repartition(4)
    return licenses.scan_licenses(docs).collect()


def plainly(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_equal_a_plain_search(found):
    assert sorted((tuple(r)[:6] for r in found), key=repr) == sorted((plainly(*r) for r in ROWS), key=repr)


def test_fragments_of_notices_are_no_notices(found):
    assert {r.labels for r in found if r.doc_id in (82, 83)} == {""}


def test_notices_are_found_with_changed_words(spark):
    notice = next(t for t in licenses.TEMPLATES if t.label == "bsd").text.split()
    changed = [*notice[:5], "inserted", *notice[5:12], "other", *notice[13:]]
    docs = spark.createDataFrame([(1, "x y " + " ".join(changed) + " z"), (2, " ".join(notice[:8])), (3, " ".join(changed * 3))], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[1].labels, got[2].labels, got[3].labels) == ("bsd", "", "bsd")
    assert [(s.start, s.end) for s in got[1].spans] == [(2, 2 + len(changed) - 1)] and len(got[3].spans) == 3
