"""The audit of sources against a plain recount, and transducers against sorted lists.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import divergence
from postflow.llm.transducer import Transducer

RNG = random.Random(13)
WORDS = ["".join(RNG.choice("abcdeéß语") for _ in range(RNG.randint(1, 5))) for _ in range(120)]


@given(st.sets(st.text(max_size=6), max_size=60), st.lists(st.text(max_size=6), max_size=20))
@settings(max_examples=200, deadline=None)
def test_ordinals_are_places_in_the_sorted_list(terms, others):
    terms = sorted(terms)
    machine = Transducer.of(terms)
    assert [machine.ordinal(t) for t in terms] == list(range(len(terms)))
    assert all(machine.ordinal(t) == -1 for t in others if t not in terms)


def test_equal_endings_are_stored_once():
    machine = Transducer.of(sorted(a + b + "ation" for a in "abcdefgh" for b in "xyz"))
    assert len(machine.states) == 8


def plainly(rows):
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for lang, source, text in rows]
    result = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        held = Counter(t for _, _, terms in own for t in set(terms))
        kept = [t for t in held if held[t] >= 3]
        counts = defaultdict(Counter)
        for _, source, terms in own:
            counts[source].update(t for t in terms if held[t] >= 3)

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}

        q, p = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s in p:
            pairs = sorted((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in p if o != s)
            terms = sorted((-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if counts[s][t] and p[s][t] > q[t])
            result |= {(lang, s, "pair", o, -v, k + 1) for k, (v, o) in enumerate(pairs)}
            result |= {(lang, s, "term", t, -v, k + 1) for k, (v, _, t) in enumerate(terms[:20])}
    return result


@pytest.mark.parametrize("shard_terms", [7, 100_000])
def test_audit_equals_a_plain_recount(spark, shard_terms):
    rows = [(RNG.choice(["en", "de", None]), RNG.choice(["a", "b", "c", None, "ü"]), " ".join(RNG.choices(WORDS, k=RNG.randint(0, 60))).title()) for _ in range(150)]
    rows += [("xx", "lonely", "no kept terms"), ("xx", "other", None), ("yy", "one", ""), *[("en", "copies", "Same text here")] * 5]
    docs = spark.createDataFrame([(*r, 1, 2, "z") for r in rows], "lang string, source string, text string, n int, ordinal int, term string").repartition(5)
    got = divergence.audit_sources(docs, reported=20, shard_terms=shard_terms).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plainly(rows)


def test_an_empty_table_has_no_sources(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
