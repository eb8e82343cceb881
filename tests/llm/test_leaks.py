"""Benchmark passages in documents against a search of every window at every place."""

import hashlib
import random
import re

from postflow.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size):
    mine, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        for k in range(max(len(theirs) - size, 0) + 1 if theirs else 0):
            window = theirs[k:k + size]
            for at in range(len(mine) - len(window) + 1):
                if mine[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    names = ",".join(sorted(found))
    return len(mine), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def test_leaks_equal_a_search_of_every_place(spark):
    draw = random.Random(5)  # few different words, so that windows overlap, repeat and nearly match

    def text(n):
        return draw.choice([" ", ", ", "\n"]).join(draw.choice(["a", "The", "the", "É", "é", "x1", "İ"]) for _ in range(n))

    items = [(k, text(draw.choice([1, 2, 3, 4, 7]))) for k in range(12)] + [(12, None), (13, "--"), (14, "the the the the")]
    texts = [text(draw.randrange(30)) for _ in range(60)] + [None, "", "!?", items[5][1]]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (3, 4):
        got = {r.doc_id: tuple(r)[1:6] for r in leaks.find_leaks(docs, benchmark, size).select(
            "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()}
        assert got == {k: by_hand(t, items, size) for k, t in enumerate(texts)}
