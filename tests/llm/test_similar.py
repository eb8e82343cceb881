"""Groups of near-duplicates against a comparison of all pairs. All texts are made up for the test."""

import random

import pytest

from postflow.llm import similar

RNG = random.Random(21)


def varied(words):
    words = list(words)
    for _ in range(RNG.randint(0, 1)):
        words[RNG.randrange(len(words))] = RNG.choice("xyz")
    return words[:len(words) - RNG.randint(0, 2)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, size, percent):
    bases = [[f"w{RNG.randrange(400)}" for _ in range(RNG.randint(4, 150))] for _ in range(12)]
    bases += [[f"w{RNG.randrange(40_000)}" for _ in range(n)] for n in (2050, 2400, 4000)]  # bitmaps of several widths
    texts = [" ".join(varied(RNG.choice(bases))) for _ in range(150)] + ["A b", "a B", "a b c", "", None, " \t"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, id int").repartition(3)
    got = sorted(map(tuple, similar.link_similar(docs, size, percent).collect()))
    assert got == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    assert len(set(group)) < 100
