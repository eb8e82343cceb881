"""Language-model scores of documents by a log-bilinear neural model over word classes.

Frequent words are classes of their own, and the rest share classes by their
ending. From the classes of the words before it, the model gives the next class
a normalised probability; inside a class, words have their smoothed share of the
counts. Word counts come from all training documents. The model learns by
noise-contrastive estimation, in every partition at once, and the parameters
are averaged.

Counts of the most frequent words go to every task. All other words are rare,
so their counts are joined by the word's hash, without hot keys.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import fold, table
from postflow.session import shared_root

END = b""          # the token after the last word; no word is empty
FREQUENT = 100_000
OWN_CLASSES = 256
ENDINGS = 64
WIDTH = 16         # numbers in the vector of a class
CONTEXT = 3        # words before the one to predict
NOISE = 16


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


class Counts(NamedTuple):
    """Sums over the training tokens, and the frequent words by ascending hash."""

    tokens: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray        # own class of a frequent word, or -1
    class_sizes: np.ndarray    # smoothed count of each shared class


class Words(dict):
    """Numbers the words of the current texts, with the class and log count of each."""

    def __init__(self, counts: Counts):
        self.counts, self.new = counts, []
        self.kind, self.log, self.hash = np.empty(0, np.int32), np.empty(0), np.empty(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def read(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all tokens of ``texts``, and how many each text has."""
        if len(self) > 300_000:
            self.clear()
            self.__init__(self.counts)
        ids = [np.fromiter(map(self.__getitem__, (*(t or "").encode().lower().split(), END)), np.int32) for t in texts]
        hashes = np.fromiter(map(word_hash, self.new), np.int64, len(self.new))
        known = self.counts
        at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
        frequent = known.hashes[at] == hashes
        own = np.where(frequent, known.classes[at], -1)
        shared = OWN_CLASSES + np.fromiter(map(ending, self.new), np.int32, len(self.new))
        self.kind = np.r_[self.kind, np.where(own >= 0, own, shared).astype(np.int32)]
        self.log = np.r_[self.log, np.where(frequent, np.log10(known.counts[at] + 1.0), np.nan)]
        self.hash, self.new = np.r_[self.hash, hashes], []
        return np.concatenate(ids), np.array([len(i) for i in ids])


class Model:
    """Class vectors before and after, weights of the context places, and biases."""

    def __init__(self, params: np.ndarray | None = None):
        size = OWN_CLASSES + ENDINGS
        if params is None:
            rng = np.random.default_rng(3)
            params = np.r_[rng.normal(0, 0.1, 2 * size * WIDTH), np.full(CONTEXT * WIDTH, 0.5), np.zeros(size)]
        self.params, self.squares = params.astype(np.float32), np.zeros(len(params))
        cut = np.split(self.params, np.cumsum([size * WIDTH, size * WIDTH, CONTEXT * WIDTH]))
        self.before, self.after, self.places, self.bias = cut[0].reshape(size, -1), cut[1].reshape(size, -1), cut[2].reshape(CONTEXT, -1), cut[3]

    def expect(self, context: np.ndarray) -> np.ndarray:
        return sum(self.before[context[:, k]] * self.places[k] for k in range(CONTEXT))

    def log_chances(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each target class after its context."""
        out = np.empty(len(target))
        for k in range(0, len(target), 8192):
            part = slice(k, k + 8192)
            scores = self.expect(context[part]) @ self.after.T + self.bias
            scores -= scores.max(axis=1, keepdims=True)
            own = scores[np.arange(len(scores)), target[part]]
            out[part] = (own - np.log(np.exp(scores, out=scores).sum(axis=1))) / np.log(10)
        return out

    def learn(self, context: np.ndarray, target: np.ndarray, noise: np.ndarray, rng: np.random.Generator, rate: float = 0.1) -> None:
        """One Adagrad step: tell the true next classes from classes drawn from ``noise``."""
        drawn = rng.choice(len(noise), NOISE, p=noise)
        shift = np.log(NOISE * noise + 1e-12).astype(np.float32)
        expected = self.expect(context)
        true = 1 / (1 + np.exp(np.clip(shift[target] - (expected * self.after[target]).sum(axis=1) - self.bias[target], -30, 30)))
        false = 1 / (1 + np.exp(np.clip(shift[drawn] - expected @ self.after[drawn].T - self.bias[drawn], -30, 30)))
        pull = 1 - true
        back = pull[:, None] * self.after[target] - false @ self.after[drawn]
        after, bias = sum_rows(target, pull[:, None] * expected, len(noise)), np.bincount(target, pull, len(noise))
        np.subtract.at(after, drawn, false.T @ expected)
        np.subtract.at(bias, drawn, false.sum(axis=0))
        before = sum(sum_rows(context[:, k], back * self.places[k], len(noise)) for k in range(CONTEXT))
        places = [(back * self.before[context[:, k]]).sum(axis=0) for k in range(CONTEXT)]
        gradient = np.concatenate([before.ravel(), after.ravel(), *places, bias]) / len(target)
        self.squares += gradient ** 2
        self.params += (rate * gradient / np.sqrt(self.squares + 1e-10)).astype(np.float32)


def sum_rows(rows: np.ndarray, what: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``what`` by their number in ``rows``."""
    return np.stack([np.bincount(rows, what[:, d], size) for d in range(what.shape[1])], axis=1)


def contexts(kinds: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """Classes of the tokens before each token; before a text stand end tokens."""
    place = np.arange(len(kinds)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.stack([np.where(place > k, np.roll(kinds, k + 1), end) for k in range(CONTEXT)], axis=1)


def count_words(docs: DataFrame) -> DataFrame:
    """``hash, ending, n`` of every distinct token of ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"hash": map(word_hash, total), "ending": map(ending, total), "n": total.values()})

        for batch in batches:
            for text in batch["text"]:
                total.update((text or "").encode().lower().split())
            total[END] += len(batch)
            if len(total) > 400_000:
                yield rows()
                total.clear()
        yield rows()

    counted = docs.select("text").mapInPandas(count, "hash long, ending int, n long")
    return counted.groupBy("hash").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def summarize(words: DataFrame) -> Counts:
    """What every task needs to know of the counts; its size is bounded.

    A histogram of counts, four steps to a doubling, tells from which count on words
    are few enough to be sent. Of the step that would be too much, a share goes by hash.
    """
    step = F.floor(4 * F.log2("n"))
    steps = words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).toPandas()
    sent = steps["count"].cumsum()
    cut = int(np.searchsorted(sent, FREQUENT))
    if cut == len(steps):
        most = words
    else:
        last, size = int(steps.step[cut]), int(steps["count"][cut])
        share = (FREQUENT - (int(sent[cut]) - size)) / size
        most = words.where((step > last) | ((step == last) & (F.pmod("hash", F.lit(1 << 20)) < int(share * (1 << 20)))))
    most = most.toPandas().sort_values(["n", "hash"], ascending=[False, True], ignore_index=True)
    own = most[:OWN_CLASSES]
    sums = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().set_index("ending")
    sizes = np.ones(ENDINGS)
    sizes[sums.index] += sums.n + sums.words
    np.subtract.at(sizes, own.ending, own.n + 1)
    most["own"] = np.where(np.arange(len(most)) < OWN_CLASSES, np.arange(len(most)), -1)
    most = most.sort_values("hash")
    return Counts(int(sums.n.sum()), int(sums.words.sum()), most.hash.to_numpy(), most.n.to_numpy(), most.own.to_numpy(), sizes)


def train(docs: DataFrame, counts: Counts, batch: int = 4096) -> Model:
    """The average of the models that the partitions of ``docs`` learn, by their tokens."""
    noise = np.r_[np.zeros(OWN_CLASSES), counts.class_sizes]
    noise[counts.classes[counts.classes >= 0]] = counts.counts[counts.classes >= 0]
    noise = noise / noise.sum()

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, model, rng, seen = Words(counts), Model(), np.random.default_rng(1), 0
        model.bias += np.log(noise + 1e-9).astype(np.float32)
        for rows in batches:
            for k in range(0, len(rows), 1000):
                ids, sizes = words.read(rows["text"][k:k + 1000])
                kinds = words.kind[ids]
                before = contexts(kinds, sizes, words.kind[words[END]])
                order = rng.permutation(len(kinds))
                for at in range(0, len(kinds), batch):
                    some = order[at:at + batch]
                    model.learn(before[some], kinds[some], noise, rng)
                    seen += len(some)
        if seen:
            yield pd.DataFrame({"tokens": [seen], "params": [model.params]})

    learnt = docs.select("text").mapInPandas(learn, "tokens long, params array<float>").select("tokens", F.posexplode_outer("params").alias("at", "p"))
    mean = learnt.groupBy("at").agg((F.sum(F.col("p") * F.col("tokens")) / F.sum("tokens")).alias("p")).orderBy("at").toPandas()
    return Model(mean.p.to_numpy())


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    Scores are log10 probabilities of whole texts with their end: by smoothed word
    counts, and by the model. A null text is empty and consists of its end.
    ``training`` has the texts to learn from; without any, both scores are 0. Each
    of repeated rows gets its own, equal result.
    """
    shared_root(docs.sparkSession)
    words = count_words(training).checkpoint()
    if words.isEmpty():
        return docs.select("doc_id", (F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[ \x09-\x0D]+"), "")) + 1).cast("long").alias("n_tokens"),
                           *[F.lit(0).cast("long").alias(c) for c in ("n_known", "train_tokens")], F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    counts = summarize(words)
    model = train(training, counts)
    inside = np.r_[np.zeros(OWN_CLASSES), np.log10(counts.class_sizes)]

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Words(counts)
        for texts in batches:
            parts = []
            for k in range(0, len(texts), 1000):
                ids, sizes = known.read(texts[k:k + 1000])
                kinds, logs = known.kind[ids], known.log[ids]
                starts = np.cumsum(sizes) - sizes
                rare = np.isnan(logs)
                logs[rare] = 0
                chance = model.log_chances(contexts(kinds, sizes, known.kind[known[END]]), kinds)
                chance += np.where(kinds < OWN_CLASSES, 0, logs) - inside[kinds]
                total = lambda x: np.add.reduceat(x, starts)
                hashes = known.hash[ids]
                parts.append(pd.DataFrame({
                    "n_tokens": sizes, "n_known": total((~rare).astype(np.int64)), "base": total(logs), "model": total(chance),
                    "rare": [hashes[a:a + n][rare[a:a + n]] for a, n in zip(starts, sizes)]}))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base", "model", "rare"])

    scored = F.pandas_udf(score, "n_tokens long, n_known long, base double, model double, rare array<long>")
    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    rows = docs.select("doc_id", scored(F.col("text")).alias("s")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*").checkpoint()
    rare = rows.select("row", F.explode_outer("rare").alias("hash")).where("hash is not null").join(words.select("hash", "n"), "hash")
    rest = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    space = float(np.log10(counts.tokens + counts.distinct + 1))
    return rows.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * space).alias("base_score"), (F.col("model") + logs).alias("score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all stored documents; one of seven folds is held out of training."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
