"""Packed sequences hold every token once and bring similar texts together.

All texts are made up for the tests.
"""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from postflow.llm import packing

RNG = random.Random(8)
TOPICS = [["".join(RNG.choice("abcdefghiklmnoprstu") for _ in range(7)) for _ in range(60)] for _ in range(4)]
ODD = ["", None, "x", "a <|endoftext|> b", "it's\r\n\r\n  ٣٤ x̂ 😀\x00", "  \n" * 400_000, "word " * 9000, "same text", "same text"]


def about(topic, n):
    return " ".join(RNG.choice(TOPICS[topic]) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer():
    return packing.default_tokenizer()


@pytest.fixture(scope="module")
def rows():
    texts = ODD + [about(k % 4, RNG.randint(5, 400)) for k in range(300)]
    return [*enumerate(texts), (None, "no id"), (2**60 + 1, "large id"), (7, "same text")]


@pytest.fixture(scope="module")
def packed(spark, rows, tokenizer):
    docs = spark.createDataFrame([(i, t, 0, b"", 1) for i, t in rows], "doc_id long, text string, start int, ids binary, home int").repartition(4)
    return packing.pack_documents(docs, tokenizer, window=256, shard_tokens=20_000).collect()


def test_every_token_is_packed_once(packed, rows, tokenizer):
    exact = Tokenizer.from_file(tokenizer)
    want = Counter((i, tuple(exact.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows)
    pieces = defaultdict(list)
    for r in packed:
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length, tuple(np.frombuffer(r.ids, "<u4").tolist())))
    for (i, ids), copies in want.items():
        own = sorted(pieces.pop((i, len(ids))))
        assert sum(n for _, n, _ in own) == copies * len(ids)
        assert all(ids[start:start + n] == found for start, n, found in own)
        assert Counter(k for start, n, _ in own for k in range(start, start + n)) == dict.fromkeys(range(len(ids)), copies)
    assert not pieces


def test_sequences_are_full_or_powers_of_two(packed):
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    sizes = Counter()
    for own in sequences.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *own], own))
        sizes[sum(n for _, n in own)] += 1
    assert all(n & (n - 1) == 0 for n in sizes) and max(sizes) == 256 and sizes[256] > 0.9 * sum(sizes.values())


def test_neighbours_share_a_topic(packed, rows):
    topic = {i: (i - len(ODD)) % 4 for i, _ in rows if i is not None and len(ODD) <= i < 2**60}
    windows = defaultdict(set)
    for r in packed:
        windows[r.sequence_id].add(r.doc_id)
    pairs = [topic[a] == topic[b] for own in windows.values() for a in own for b in own if a in topic and b in topic and a < b]
    assert sum(pairs) > 0.9 * len(pairs)


def test_scores_are_those_of_bm25():
    texts = [np.array([RNG.randrange(30) for _ in range(RNG.randint(1, 40))]) for _ in range(50)]
    held = [Counter(t.tolist()) for t in texts]
    mean = sum(map(len, texts)) / 50
    rarity = np.array([max(0, math.log((50 - n + 0.5) / (n + 0.5))) for n in (sum(k in h for h in held) for k in range(30))])
    shard = packing.Shard(texts, rarity, mean)
    for seed in range(50):
        want = [sum(rarity[k] * h[k] * 2.2 / (h[k] + 1.2 * (0.25 + 0.75 * len(t) / mean)) for k in held[seed]) for h, t in zip(held, texts)]
        assert np.allclose(shard.scores(shard.terms[seed]), want)


def test_an_empty_table_has_no_sequences(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
