"""Packing documents into training sequences next to texts of similar words.

Every document gets the token that best tells it apart as its home. Homes lie
side by side on a line, as long as their documents have tokens, and the line is cut into
shards of equal length, so a large home spans several shards. Each shard has an
inverted index with BM25 weights. A window starts with one document; the index
returns its unused neighbours, best first, and they fill the window. What the
last one has too much starts the next window.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm.tables import stored, table

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 1
WINDOW = 2048
SHARD_TOKENS = 1_000_000
SHARD_DOCUMENTS = 4096
K1, B = 1.2, 0.75  # of BM25: how soon repeats stop to count, how much length does


class Encoder:
    """Token ids of a byte-level BPE file as the tokenizers library gives them, several times as fast.

    The file's vocabulary is handed to tiktoken. Its pattern fails on very long
    runs of white space; such texts go to the tokenizers library itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special, self.path = set(special), path
        self.size = max(*ranks.values(), *special.values()) + 1

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.special)
        except ValueError:
            return np.array(exact_tokenizer(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


@functools.cache
def exact_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@functools.cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


def width(size: int) -> np.dtype:
    """The smallest type for the ids of ``size`` tokens; it halves what is stored and shuffled."""
    return np.min_scalar_type(size - 1)


def home(ids: np.ndarray) -> int:
    """The token that tells a document apart: repeated in it and rare elsewhere.

    Ids follow the order of merges, so by Zipf's law a token's share of all texts
    falls with its id.
    """
    terms, counts = np.unique(ids, return_counts=True)
    return int(terms[np.argmax(counts / (counts + K1) * np.log(terms + 2.0))])


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, home, tokens, ids`` of every document, its end included."""
    kind = width(encoder(tokenizer).size)

    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(tokenizer)
        for texts in batches:
            ids = [np.append(own.encode(t), END).astype(kind) for t in texts]
            yield pd.DataFrame({"home": [home(i) for i in ids], "tokens": [len(i) for i in ids], "ids": [i.tobytes() for i in ids]})

    tokens.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    encoded = F.pandas_udf(tokens, "home int, tokens long, ids binary")(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", encoded.alias("t")).select("doc_id", "t.*")


def term_statistics(texts: DataFrame, size: int) -> pd.DataFrame:
    """Per token: ``documents`` that hold it and ``tokens`` of those at home there.

    Tasks send sums per token, so the driver gets at most one row for each token
    of the vocabulary, however many documents there are.
    """
    kind = width(size)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents, tokens = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.ids:
                documents[np.unique(np.frombuffer(ids, kind))] += 1
            np.add.at(tokens, batch.home, batch.tokens)
        used = np.flatnonzero(documents)
        yield pd.DataFrame({"term": used, "documents": documents[used], "tokens": tokens[used]})

    counts = texts.select("home", "tokens", "ids").mapInPandas(count, "term int, documents long, tokens long")
    return counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).orderBy("term").toPandas()


class Shard:
    """Inverted index of the documents of one shard: for each term, who holds it with what BM25 weight."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean: float):
        terms, counts = zip(*(np.unique(ids, return_counts=True) for ids in texts))
        self.terms = [t[rarity[t] > 0] for t in terms]
        held, who = np.concatenate(terms), np.repeat(np.arange(len(texts)), [len(t) for t in terms])
        n, lengths = np.concatenate(counts), np.array([len(ids) for ids in texts])
        kept = rarity[held] > 0
        held, who, n = held[kept], who[kept], n[kept]
        weights = rarity[held] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[who] / mean))
        order = np.argsort(held, kind="stable")
        self.who, self.weights = who[order], weights[order]
        self.bounds = np.searchsorted(held[order], np.arange(len(rarity) + 1))
        self.size = len(texts)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """BM25 score of every document for a query of ``terms``."""
        starts, sizes = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.who[places], self.weights[places], self.size)


class Packer:
    """Fills windows one after the other and keeps the open one from shard to shard."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open, self.room, self.query = [], window, None
        self.done = []

    def add(self, doc_id: object, ids: np.ndarray, start: int) -> int:
        """Puts a document's tokens from ``start`` on into the open window; returns where it had to stop."""
        stop = min(len(ids), start + self.room)
        self.open.append((doc_id, ids, start, stop))
        self.room -= stop - start
        if not self.room:
            self.close(self.window)
        return stop

    def close(self, size: int) -> None:
        """Ends the open window as a sequence of ``size`` tokens; what is beyond it stays open."""
        offset, rest = 0, []
        for doc_id, ids, start, stop in self.open:
            cut = max(start, min(stop, start + size - offset))
            if cut > start:
                self.done.append((doc_id, start, cut - start, len(ids), self.sequence, offset, ids[start:cut].astype("<u4").tobytes()))
                offset += cut - start
            if cut < stop:
                rest.append((doc_id, ids, cut, stop))
        self.open, self.sequence = rest, self.sequence + 1
        if not rest:
            self.room = self.window

    def pack(self, doc_ids: list, texts: list[np.ndarray], rarity: np.ndarray, mean: float) -> None:
        """All documents of a shard, each window with the best unused neighbours of its first document."""
        shard, unused, following = Shard(texts, rarity, mean), np.ones(len(texts), bool), 0
        lengths = np.array([len(ids) for ids in texts])
        while following < len(texts):
            if not self.open:
                unused[following] = False
                self.seed(doc_ids[following], texts[following], 0, shard.terms[following])
            if self.open:
                left = np.flatnonzero(unused)
                best = left[np.argsort(-shard.scores(self.query)[left], kind="stable")]
                best = best[:np.searchsorted(np.cumsum(lengths[best]), self.room) + 1]
                unused[best] = False
                for k in best:
                    stop = self.add(doc_ids[k], texts[k], 0)
                    if stop < len(texts[k]):
                        self.seed(doc_ids[k], texts[k], stop, shard.terms[k])
            while following < len(texts) and not unused[following]:
                following += 1

    def seed(self, doc_id: object, ids: np.ndarray, start: int, terms: np.ndarray) -> None:
        """Starts a window with the rest of a document, or several where it fills them."""
        while start < len(ids):
            start = self.add(doc_id, ids, start)
        self.query = terms

    def finish(self) -> None:
        """Cuts the last window at powers of two, which need no padding."""
        left = self.window - self.room if self.open else 0
        while left:
            size = 1 << (left.bit_length() - 1)
            self.close(size)
            left -= size


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of documents in sequences: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ids`` holds the piece's tokens as little-endian 32-bit numbers. Every document
    ends with the token 1, so an empty or null text is one token. Each row is packed
    once, repeated rows too. All sequences have ``window`` tokens, except the last
    ones of a task, whose lengths are powers of two.
    """
    spark, size = docs.sparkSession, encoder(tokenizer).size
    texts = stored(tokenized(docs, tokenizer))
    terms = term_statistics(texts, size)
    total, documents = int(terms.tokens.sum()), texts.count()
    rarity = np.zeros(size)
    rarity[terms.term] = np.maximum(np.log((documents - terms.documents + 0.5) / (terms.documents + 0.5)), 0)
    mean, kind = total / max(documents, 1), width(size)
    places = pd.DataFrame({"home": terms.term, "room": terms.tokens, "before": terms.tokens.cumsum() - terms.tokens})[terms.tokens > 0]
    line = spark.createDataFrame(places.astype("int64").values.tolist(), "home int, room long, before long")
    spot = F.col("before") + F.pmod(F.xxhash64("doc_id"), F.col("room"))
    shards = max(1, -(-total // shard_tokens))
    dealt = texts.join(F.broadcast(line), "home").select("doc_id", "ids", F.floor(spot / shard_tokens).alias("shard"))
    dealt = dealt.repartition(min(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))), "shard").sortWithinPartitions("shard", "doc_id", F.crc32("ids"))
    dealt = dealt.select("shard", F.isnull("doc_id").alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "ids")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        for ids, texts in shard_by_shard(batches):
            packer.pack(ids, texts, rarity, mean)
            yield from results(packer)
        packer.finish()
        yield from results(packer)

    def shard_by_shard(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list]]:
        ids, texts, tokens, current = [], [], 0, None
        for batch in batches:
            for shard, nameless, doc_id, found in zip(batch.shard, batch.nameless, batch.doc_id, batch.ids):
                if ids and (shard != current or len(ids) == SHARD_DOCUMENTS or tokens > 2 * shard_tokens):
                    yield ids, texts
                    ids, texts, tokens = [], [], 0
                current = shard
                ids.append(None if nameless else doc_id)
                texts.append(np.frombuffer(found, kind))
                tokens += len(texts[-1])
        if ids:
            yield ids, texts

    def results(packer: Packer) -> Iterator[pd.DataFrame]:
        rows, packer.done = packer.done, []
        for k in range(0, len(rows), 1000):
            yield pd.DataFrame(rows[k:k + 1000], columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"], dtype=object).astype({"doc_id": "Int64"})

    return dealt.mapInPandas(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every stored document, with a checksum of its tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
