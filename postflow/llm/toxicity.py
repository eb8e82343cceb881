"""Toxicity of documents by a support vector machine on a subsequence string kernel.

Words are compared by the character subsequences that they share, with a
penalty for gaps, so an insult is still found with characters put into it.
The kernel is taken at landmark words only, all insults among them, which
turns the machine into a linear one. The most toxic word of a document
decides its score, scaled to a probability on labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import fold, labelled_sample, table

LONGEST = 24            # longer words are cut into overlapping pieces of this length
DECAY = np.float32(0.6)  # of a shared subsequence for each character it spans
SHARPNESS = 4           # power of the likeness, so that only close words count
LETTERS = re.compile(r"[\W_]+")
SPELT_OUT = re.compile(r"(?<!\S)(?:[^\W_]\s+){2,}[^\W_](?!\S)")
WORDS_SPLIT = r"[^\p{L}\p{N}]+"


def as_codes(words: list[str]) -> np.ndarray:
    """Character codes of ``words``, one row each, padded with 0."""
    width = max(map(len, words), default=1) or 1
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def shared_subsequences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted count of shared subsequences of three characters.

    ``a`` and ``b`` hold character codes in their last axis; the other axes broadcast.
    """
    shape = np.broadcast_shapes(a.shape[:-1], b.shape[:-1])
    singles = np.zeros((b.shape[-1] + 1, *shape), np.float32)  # shared so far, by where they end in b
    doubles, total = np.zeros_like(singles), np.zeros(shape, np.float32)
    for i in range(a.shape[-1]):
        run1, run2 = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
        next1, next2 = singles * DECAY, doubles * DECAY
        for j in range(b.shape[-1]):
            same = ((a[..., i] == b[..., j]) & (b[..., j] > 0)) * (DECAY * DECAY)
            total += same * doubles[j]
            run1, run2 = run1 * DECAY + same, run2 * DECAY + same * singles[j]
            next1[j + 1] += run1
            next2[j + 1] += run2
        singles, doubles = next1, next2
    return total


class Landmarks:
    """Words with which others are compared."""

    def __init__(self, words: list[str]):
        self.codes = as_codes(words)
        self.letters = letter_bits(self.codes)
        self.spare = np.bitwise_count(self.letters) // 6
        self.own = shared_subsequences(self.codes, self.codes)

    def likeness(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Numbers of words and of landmarks that are alike, with their likeness from 0 to 1.

        A word that lacks more than one in six letters of a landmark is not compared with it.
        """
        codes = as_codes(words)
        have, sizes = letter_bits(codes), (codes > 0).sum(axis=1)
        order, size = np.argsort(sizes, kind="stable"), max(1_000_000 // len(self.letters), 1)
        for block in (order[k:k + size] for k in range(0, len(order), size)):
            rows, marks = np.nonzero(np.bitwise_count(self.letters & ~have[block, None]) <= self.spare)
            for k in range(0, len(rows), 20_000):
                row, mark = block[rows[k:k + 20_000]], marks[k:k + 20_000]
                once, at = np.unique(row, return_inverse=True)
                letters = codes[once, :max(sizes[once].max(), 1)]
                scale = np.sqrt(np.maximum(shared_subsequences(letters, letters)[at] * self.own[mark], 1e-9))
                yield row, mark, shared_subsequences(letters[at], self.codes[mark]) / scale

    def closest(self, words: list[str]) -> np.ndarray:
        """Likeness of each word to the landmark that is most like it."""
        out = np.zeros(len(words))
        for row, _, alike in self.likeness(words):
            np.maximum.at(out, row, alike)
        return out

    def similarities(self, words: list[str]) -> np.ndarray:
        """Likeness of each word to each landmark."""
        out = np.zeros((len(words), len(self.letters)))
        for row, mark, alike in self.likeness(words):
            out[row, mark] = alike
        return out


class WordMachine:
    """A linear machine on similarities to landmark words.

    Every toxic word is a landmark, and so is every clean word that is easily
    taken for one. Clean words met in training are exceptions and stay clean.
    """

    def __init__(self, toxic: list[str], clean: list[str], steps: int = 12):
        self.harmless = frozenset(clean)
        self.landmarks = Landmarks(toxic + [w for w, alike in zip(clean, Landmarks(toxic).closest(clean)) if alike > 0.6])
        gapped = [w[:k] + c + w[k:] for w in toxic for k in range(1, len(w)) for c in "x1"]
        side = np.repeat([1.0, -1.0], [len(toxic) + len(gapped), len(clean)])
        x = np.c_[self.landmarks.similarities([*toxic, *gapped, *clean]) ** SHARPNESS, np.ones(len(side))]
        cost = np.where(side > 0, 1 / (side > 0).sum(), 1 / max((side < 0).sum(), 1))
        w = np.zeros(x.shape[1])
        for _ in range(steps):  # Newton steps on the squared hinge loss
            wrong = side * (x @ w) < 1
            pull = (x[wrong] * cost[wrong, None]).T
            w = np.linalg.solve(pull @ x[wrong] + 1e-5 * np.eye(len(w)), pull @ side[wrong])
        self.weights, self.offset = w[:-1], w[-1]

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance from the border, from -1 to 1.

        Clean words met in training get -1.
        """
        out = np.full(len(words), self.offset)
        for row, mark, alike in self.landmarks.likeness(words):
            out += np.bincount(row, alike ** SHARPNESS * self.weights[mark], len(words))
        out[[w in self.harmless for w in words]] = -1
        return np.clip(out, -1, 1).astype(np.float32)


def letter_bits(codes: np.ndarray) -> np.ndarray:
    """The set of letters of each word, as bits."""
    bits = np.where(codes > 0, np.uint64(1) << (codes.astype(np.uint64) & np.uint64(63)), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def pieces(word: str) -> list[str]:
    """Letters and digits of ``word``; a very long one in overlapping pieces."""
    word = LETTERS.sub("", word)
    return [word[k:k + LONGEST] for k in range(0, max(len(word) - LONGEST // 2, 1), LONGEST // 2)]


def worst_margins(machine: WordMachine, remember: int = 200_000):
    """A function from a batch of texts to the margin of each one's most toxic word.

    Margins of seen words are kept, up to ``remember`` of them at a time.
    """
    seen: dict[str, float] = {}

    def learn(found: set[str]) -> None:
        parts = [(w, p) for w in found - seen.keys() for p in pieces(w)]
        margins = machine.margins([p for _, p in parts]).tolist()
        for (word, _), margin in zip(parts, margins):
            seen[word] = max(seen.get(word, -1.0), margin)

    def score(texts: pd.Series) -> list[float]:
        out: list[float] = []
        waiting: list[set[str]] = []

        def flush() -> None:
            if len(seen) > remember:
                seen.clear()
            learn(set().union(*waiting))
            out.extend(max(map(seen.__getitem__, found), default=-1.0) for found in waiting)
            waiting.clear()

        size = 0
        for text in texts:
            text = (text or "").lower()
            found = set(text.split())
            found.update("".join(x.split()) for x in SPELT_OUT.findall(text))
            waiting.append(found)
            size += len(text)
            if size > 1_000_000:
                flush()
                size = 0
        flush()
        return out

    return score


def train(docs: DataFrame, labels: DataFrame, per_class: int = 8000, examples: int = 2000) -> tuple[WordMachine, float] | None:
    """Machine and border between clean and toxic documents.

    It learns from at most ``per_class`` documents of each label. A word counts
    once for each different word before it, so that copies of one document do
    not make its words look toxic. Words that stand in toxic documents more
    often than chance allows are its toxic examples, all of them. Its clean ones
    are common words, others by chance and all that are like a toxic one. None
    if there are no examples. One document in eight gives no words and serves to
    set the border, which stays where forms of toxic words reach it.
    """
    sample = labelled_sample(docs, labels, F.col("toxic"), per_class).where("label < 2")
    kept = F.crc32(F.coalesce("text", F.lit(""))) % 8 == 0
    split = sample.where(~kept).select("label", F.split(F.lower(F.coalesce("text", F.lit(""))), WORDS_SPLIT).alias("w"))
    pairs = split.select("label", "w", F.posexplode_outer("w").alias("at", "word"))
    pairs = pairs.select("label", "word", F.when(F.col("at") > 0, F.col("w")[F.col("at") - 1]).alias("before"))
    counts = pairs.where("length(word) between 3 and 24").groupBy("word", "before").agg(F.min("label").alias("toxic"))
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).cache()
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total.toxic or not total.clean:
        return None
    rare = -np.log(total.toxic / (total.toxic + total.clean))
    marked = counts.where((F.col("toxic") * float(rare) > 12) & (F.col("toxic") > 20 * F.col("clean")))
    toxic = [r.word for r in marked.orderBy(F.desc("toxic"), "word").collect()]
    if not toxic:
        counts.unpersist()
        return None
    harmless = counts.where("clean > 0 and 20 * clean >= toxic")
    common = counts.where("clean > toxic").orderBy(F.desc("clean"), "word").limit(examples)
    others = harmless.orderBy(F.xxhash64("word"), "word").limit(2 * examples)
    alike = harmless.where(F.pandas_udf(closeness_to(toxic), "double")("word") > 0.4)
    clean = sorted({r.word for r in common.union(others).union(alike).collect()} - set(toxic))
    counts.unpersist()
    if not clean:
        return None
    machine = WordMachine(toxic, clean)
    worst = F.pandas_udf(margins_of(machine), "float")
    seen = sample.where(kept).select("label", worst(F.col("text")).alias("m")).toPandas()
    hit, miss = seen.m[seen.label == 1], seen.m[seen.label == 0]
    if hit.empty or miss.empty:
        return machine, 0.0
    cuts = np.linspace(-0.5, 0.5, 41)
    errors = [((hit < c).mean() + 3 * (miss >= c).mean()) for c in cuts]
    best = cuts[np.flatnonzero(np.isclose(errors, min(errors)))]
    return machine, float(best.mean())


def closeness_to(toxic: list[str]):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        landmarks = Landmarks(toxic)
        for words in batches:
            yield pd.Series(landmarks.closest(words.tolist()))
    return run


def margins_of(machine: WordMachine):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = worst_margins(machine)
        for texts in batches:
            yield pd.Series(score(texts), dtype="float32")
    return run


def score_toxicity(docs: DataFrame, trained: tuple[WordMachine, float] | None, slope: float = 6.0) -> DataFrame:
    """``docs`` with only ``doc_id`` and ``score``, the probability that a text is toxic.

    Null and empty texts hold no word and get the lowest score. Without a
    trained machine (no labels of both kinds) every score is 0.
    """
    if trained is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    machine, middle = trained
    worst = F.pandas_udf(margins_of(machine), "float")
    return docs.select("doc_id", (1 / (1 + F.exp(-slope * (worst(F.col("text")) - middle)))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    trained = train(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = score_toxicity(docs, trained)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the documents that are rather toxic than not."""
    trained = train(docs, table(spark, tables_dir, "labels"))
    if trained is None:
        return docs
    machine, middle = trained
    worst = F.pandas_udf(margins_of(machine), "float")
    return docs.where(worst(F.col("text")) < middle)
