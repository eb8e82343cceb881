"""SentencePiece encoding and decoding by the best-scoring split into pieces.

Texts are split by a Viterbi search over the pieces of a model file. A giant
text is cut into chunks. For each chunk a matrix holds the best score between
every pair of places near its two cuts where a piece may end. These matrices
combine by max-plus products, which fixes the cuts; each chunk is then split
independently of the others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import table

CHUNK = 50_000     # characters; longer texts are cut
SHORT = 40         # words up to this length are split many at a time
REMEMBER = 500_000  # words whose splits or scores a task keeps
WORD = re.compile(r" *[^ \n]+| +|\n+")
PRIME = np.uint64(0x9E3779B97F4A7C15)
TOP_BITS = np.uint64(46)


class Pieces:
    """Pieces of a model with their scores.

    A model of merge ranks has no probabilities; there Zipf's law gives them.
    Spaces stand for the model's own space mark. Pieces must not go on after a
    space that follows other characters, nor hold a line break beside others, so
    that words split independently.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i).replace("▁", " "): i for i in plain}
        if any(re.search("[^ ] |[^\n]\n|\n[^\n]", piece) for piece in self.ids):
            raise ValueError("pieces that span words or lines are not supported")
        own = np.array([model.get_score(i) for i in plain])
        ranks = np.array_equal(own, np.round(own))
        values = -np.log(np.maximum(-own, 0) + 2) if ranks else own
        self.packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.scores = dict(zip(self.ids, values.tolist()))
        self.bytes = [next(i for i in ids if model.id_to_piece(i) == f"<0x{b:02X}>") for b in range(256)]
        self.unknown = float(values.min()) - 10
        self.longest = max(map(len, self.ids))
        self.text = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        powers = PRIME ** np.arange(self.longest, dtype=np.uint64)
        self.powers, self.hashed = powers, []
        for size in range(1, self.longest + 1):
            own_size = [p for p in self.ids if len(p) == size]
            codes = np.array(own_size, f"U{size}").view(np.uint32).reshape(-1, size).astype(np.uint64)
            keys = (codes * powers[:size]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(keys)
            likely = np.zeros(1 << 18, bool)  # by the highest bits of a key, so that most lookups end here
            likely[keys >> TOP_BITS] = True
            self.hashed.append((np.append(keys[order], np.uint64(2**64 - 1)), np.append(np.array([self.scores[p] for p in own_size])[order], -np.inf), likely))

    def cut_short(self, words: list[str]) -> list[list[str]]:
        """Best splits of short words of similar length, all at once."""
        width = max(map(len, words))
        codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).T.astype(np.uint64, order="C")
        best = np.full((width + 1, len(words)), -np.inf)
        best[0], back = 0, np.ones((width + 1, len(words)), np.int8)
        for start in range(width):
            key = np.zeros(len(words), np.uint64)
            for size in range(1, min(self.longest, width - start) + 1):
                key += codes[start + size - 1] * self.powers[size - 1]
                keys, scores, likely = self.hashed[size - 1]
                some = np.flatnonzero(likely[key >> TOP_BITS]) if size > 1 else np.arange(len(words))
                at = np.searchsorted(keys, key[some])
                found = keys[at] == key[some]
                if size > 1:
                    some, at = some[found], at[found]
                score = (scores[at] if size > 1 else np.where(found, scores[at], self.unknown)) + best[start, some]
                better = score > best[start + size, some]
                best[start + size, some[better]], back[start + size, some[better]] = score[better], size
        steps, out = back.T.tolist(), []
        for word, step in zip(words, steps):
            end, parts = len(word), []
            while end:
                start = end - step[end]
                parts.append(word[start:end])
                end = start
            out.append(parts[::-1])
        return out

    def best_scores(self, text: str) -> tuple[list[float], list[int]]:
        """Best score up to every place of ``text``, and the length of its last piece."""
        best, back = [0.0] + [-np.inf] * len(text), [1] * (len(text) + 1)
        for start in range(len(text)):
            for end in range(start + 1, min(start + self.longest, len(text)) + 1):
                score = best[start] + self.scores.get(text[start:end], self.unknown if end == start + 1 else -np.inf)
                if score > best[end]:
                    best[end], back[end] = score, end - start
        return best, back

    def cut_long(self, word: str) -> list[str]:
        _, back = self.best_scores(word)
        end, parts = len(word), []
        while end:
            parts.append(word[end - back[end]:end])
            end -= back[end]
        return parts[::-1]

    def to_ids(self, parts: list[str]) -> bytes:
        """Ids of pieces, four bytes each; a character without a piece becomes its UTF-8 bytes."""
        try:
            return b"".join([self.packed[p] for p in parts])
        except KeyError:
            return b"".join([self.packed[p] if p in self.packed else np.array([self.bytes[b] for b in p.encode()], np.int32).tobytes() for p in parts])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, without the space put before it."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode()[1:]

    def transfer(self, text: str, size: int, known: dict[str, float]) -> np.ndarray:
        """Best scores from each of the first places of a chunk to each place from ``size`` on.

        ``text`` is the chunk of ``size`` characters with the start of the next. ``known``
        keeps the scores of words for further chunks.
        """
        out = np.full((self.longest, self.longest), -np.inf)
        breaks = [m.start() for m in WORD.finditer(text, self.longest) if self.longest < m.start() <= size and text[m.start() - 1] != " "]
        first, last = (breaks[0], breaks[-1]) if breaks else (len(text), len(text))
        words = WORD.findall(text[first:last])
        if len(known) > REMEMBER:
            known.clear()
        known.update([(w, self.best_scores(w)[0][-1]) for w in set(words).difference(known)])
        middle = sum(map(known.__getitem__, words))
        tail = self.best_scores(text[last:])[0]
        for i in range(min(self.longest, len(text) + 1)):
            head = self.best_scores(text[i:first])[0]
            for j in range(min(self.longest, len(text) - size + 1)):
                if size + j >= i:
                    out[i, j] = head[-1] + middle + tail[size + j - last] if breaks else head[size + j - i]
        return out


class Encoder:
    """Encodes texts in batches and keeps the splits of words that it has met."""

    def __init__(self, pieces: Pieces, remember: int = REMEMBER):
        self.pieces, self.remember, self.seen = pieces, remember, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of ``texts``, each as it is, without a space put before it."""
        out: list[np.ndarray] = []
        for k in range(0, len(texts), 100):
            split = [WORD.findall(t) for t in texts[k:k + 100]]
            if len(self.seen) > self.remember:
                self.seen.clear()
            new = sorted(set(chain.from_iterable(split)).difference(self.seen), key=len)
            short = [w for w in new if len(w) <= SHORT]
            for at in range(0, len(short), 4000):
                block = short[at:at + 4000]
                self.seen.update(zip(block, map(self.pieces.to_ids, self.pieces.cut_short(block))))
            self.seen.update((w, self.pieces.to_ids(self.pieces.cut_long(w))) for w in new[len(short):])
            out += [np.frombuffer(b"".join(map(self.seen.__getitem__, words)), np.int32) for words in split]
        return out


def choose_cuts(matrices: list[np.ndarray]) -> list[int]:
    """For every cut, how far after it the best split has a piece end; 0 at both ends."""
    reach, came = np.full(len(matrices[0]), -np.inf), []
    reach[0] = 0
    for matrix in matrices:  # a max-plus product of the vector with the matrix
        through = reach[:, None] + matrix
        came.append(through.argmax(axis=0))
        reach = through.max(axis=0)
    cuts = [0]
    for before in reversed(came):
        cuts.append(int(before[cuts[-1]]))
    return cuts[::-1]


def encode_giants(texts: DataFrame, pieces: Pieces, chunk: int) -> DataFrame:
    """``key, ids`` of the giant texts of ``key, text``, whose chunks spread over the cluster."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                text = " " + text
                for part, start in enumerate(range(0, len(text), chunk)):
                    size = min(chunk, len(text) - start)
                    yield pd.DataFrame({"key": [key], "part": [part], "size": [size], "chunk": [text[start:start + chunk + pieces.longest - 1]]})

    def measure(chunks: pd.Series, sizes: pd.Series) -> pd.Series:
        known: dict[str, float] = {}
        return pd.Series([pieces.transfer(text, size, known).ravel() for text, size in zip(chunks, sizes)])

    def settle(documents: pd.Series) -> pd.Series:
        shape = (pieces.longest, pieces.longest)
        return pd.Series([choose_cuts([np.array(p["m"]).reshape(shape) for p in parts]) for parts in documents])

    def split(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        encoder = Encoder(pieces)
        for chunks, sizes, starts, ends in batches:
            yield pd.Series(encoder.encode([t[a:n + b] for t, n, a, b in zip(chunks, sizes, starts, ends)]))

    measure.__annotations__ = {"chunks": pd.Series, "sizes": pd.Series, "return": pd.Series}
    settle.__annotations__ = {"documents": pd.Series, "return": pd.Series}
    split.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.Series]}
    chunks = texts.mapInPandas(cut, "key string, part int, size int, chunk string").repartition("key", "part")
    matrices = chunks.select("key", "part", F.pandas_udf(measure, "array<double>")("chunk", "size").alias("m"))
    parts = matrices.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "m"))).alias("parts"))
    cuts = parts.select("key", F.pandas_udf(settle, "array<int>")("parts").alias("cuts"))
    bounded = chunks.join(cuts, "key").select("key", "part", F.pandas_udf(split, "array<int>")(
        "chunk", "size", F.col("cuts")[F.col("part")], F.col("cuts")[F.col("part") + 1]).alias("ids"))
    whole = bounded.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    return whole.select("key", F.flatten("parts.ids").alias("ids"))


def with_ids(docs: DataFrame, pieces: Pieces, chunk: int, decoded: bool) -> DataFrame:
    """``doc_id, ids`` of every document and, if ``decoded``, the hash of the text that its ids give back.

    Both are made in one pass, so that a task needs one Python process.
    """
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(pieces)
        for texts in batches:
            found = iter(encoder.encode([" " + t for t in texts if t]))
            ids = [None if t is None else next(found) if t else np.empty(0, np.int32) for t in texts]
            yield pd.DataFrame({"ids": ids, "text_sha256": [hash_of(i) for i in ids]})

    def hash_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for many in batches:
            yield many.map(hash_of)

    def hash_of(ids: np.ndarray | None) -> str | None:
        return sha256(pieces.decode(ids).encode()).hexdigest() if decoded and ids is not None else None

    size = F.coalesce(F.length("text"), F.lit(0))
    usual = docs.where(size < chunk).select("doc_id", F.pandas_udf(encode, "ids array<int>, text_sha256 string")("text").alias("e"))
    giant = docs.where(size >= chunk).select("doc_id", F.sha2("text", 256).alias("key"), "text")
    ids = encode_giants(giant.select("key", "text").dropDuplicates(["key"]), pieces, chunk)
    ids = ids.select("key", "ids", F.pandas_udf(hash_all, "string")("ids").alias("text_sha256"))
    return usual.select("doc_id", "e.*").unionByName(giant.select("doc_id", "key").join(ids, "key").drop("key"))


def encode_documents(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, ids`` of every document; null texts have null ids and empty ones none."""
    return with_ids(docs, Pieces(model_file), chunk, decoded=False).select("doc_id", "ids")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text``, the exact text that its ``ids`` stand for."""
    pieces = Pieces(model_file)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for many in batches:
            yield pd.Series([None if ids is None else pieces.decode(ids) for ids in many])

    return encoded.withColumn("text", F.pandas_udf(decode, "string")("ids"))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_then_decoded(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, ids, n_ids, text_sha256`` of every document; the hash is that of the decoded text."""
    found = with_ids(docs, Pieces(model_file), chunk, decoded=True)
    return found.select("doc_id", "ids", F.size("ids").alias("n_ids"), "text_sha256")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every stored document, with the hash of what they decode to."""
    return encoded_then_decoded(table(spark, tables_dir, "documents"), default_model())
