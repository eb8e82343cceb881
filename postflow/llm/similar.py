"""Groups of near-duplicate documents by an exact Jaccard join of word n-grams.

1. Every text becomes a sorted set of hashed n-grams. Texts with equal sets are
   one from here on.
   A set's id is its hash.
2. Sets that reach the threshold share one of their rarest n-grams. Each such
   n-gram brings its sets into the tile of the smallest id among them.
3. In a tile, documents are compared with those in the band of sizes that can
   reach the threshold. Bit counts of hashed bitmaps bound each overlap from
   above; only documents with a possible partner get their full sets.
4. Exact intersections of the sorted sets give links. Documents that already
   hang together are not compared again, so a tile gives fewer links than
   documents. Connected links make the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import stored, table

RARITY_BUCKETS = 1 << 16
BITS = 2048        # in the bitmap of a set; larger sets have one bit for each n-gram at least
BLOCK = 3000       # documents of one tile compared in one task; larger tiles are cut into blocks
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


class WordHashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def ngram_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of ``text``; a shorter text is one n-gram."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ each[k:len(words) - size + 1 + k]) * MIXERS[k % 5]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def set_id(grams: np.ndarray) -> int:
    """A hash that equal sets share."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def bitmap(grams: np.ndarray) -> np.ndarray:
    """``grams`` hashed to bits. Their number is a power of two, so that wide bitmaps fold to narrow ones."""
    width = max(BITS, 1 << (len(grams) - 1).bit_length()) if len(grams) else BITS
    bits = np.zeros(width, np.uint8)
    bits[grams % np.uint64(width)] = 1
    return np.packbits(bits).view(np.uint64)


def reaches(overlap: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (sizes + size - overlap)


def bands(sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each of the ascending ``sizes``, the end of those that it can be similar to."""
    return np.searchsorted(sizes, sizes * 100 // percent, side="right")


def possible(sizes: np.ndarray, bits: np.ndarray, k: int, end: int, percent: int) -> np.ndarray:
    """Which of the documents from ``k + 1`` to ``end`` may reach the threshold with ``k``."""
    near = slice(k + 1, end)
    lacks = np.bitwise_count(bits[k] & ~bits[near]).sum(axis=1, dtype=np.int64)
    spare = np.bitwise_count(bits[near] & ~bits[k]).sum(axis=1, dtype=np.int64)
    return reaches(np.minimum(sizes[k] - lacks, sizes[near] - spare), sizes[near], sizes[k], percent)


def candidates(sizes: np.ndarray, bits: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each document, ascending by size, the later ones that may reach the threshold with it.

    Bitmaps are compared at the width of the smaller document's.
    """
    ends, widths = bands(sizes, percent), np.array([len(b) for b in bits])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        first, last = own[0], ends[own].max()
        folded = np.array([np.bitwise_or.reduce(b.reshape(-1, width)) for b in bits[first:last]])
        for k in own[ends[own] > own + 1]:
            yield k, k + 1 + np.flatnonzero(possible(sizes[first:last], folded, k - first, ends[k] - first, percent))


def with_partner(sizes: np.ndarray, bits: list[np.ndarray], percent: int) -> np.ndarray:
    """Which documents, ascending by size, may have a similar one."""
    out = np.zeros(len(sizes), bool)
    for k, near in candidates(sizes, bits, percent):
        out[k] |= len(near) > 0
        out[near] = True
    return out


def groups_of(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group of each of the sets, ascending by size; linked ones have the same."""
    sizes, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    for k, left in candidates(sizes, [bitmap(s) for s in sets], percent):
        while len(left := left[group[left] != group[k]]):
            some, left = left[:16], left[16:]
            merged = np.concatenate([sets[j] for j in some])
            at = np.minimum(np.searchsorted(sets[k], merged), len(sets[k]) - 1)
            starts = np.r_[0, np.cumsum(sizes[some])[:-1]]
            overlap = np.add.reduceat((sets[k][at] == merged).astype(np.int64), starts)
            for j in some[reaches(overlap, sizes[some], sizes[k], percent)]:
                group[group == group[j]] = group[k]
    return group


def rarity(docs: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams of each hash bucket are, from 0 to 127, over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, total = WordHashes(), np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount((ngram_set(text, size, hashes) % np.uint64(RARITY_BUCKETS)).astype(np.int64), minlength=RARITY_BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(RARITY_BUCKETS)
    out[counts.bucket] = counts.n
    return np.minimum(out * 16 / max(out.mean(), 1e-9), 127).astype(np.uint64)


def describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n, id, rare, bits``: size and identity of the set, its rarest n-grams and its bitmap."""
    levels = rarity(docs, size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = ngram_set(text, size, hashes)
                order = (levels[(grams % np.uint64(RARITY_BUCKETS)).astype(np.int64)] << np.uint64(57)) | (grams >> np.uint64(7))
                needed = len(grams) - (percent * len(grams) + 99) // 100 + 1 if len(grams) else 0
                rare = np.partition(order, needed - 1)[:needed] if needed else order
                rows.append((doc_id, len(grams), set_id(grams), rare.view(np.int64), bitmap(grams).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "id", "rare", "bits"])

    # Ids travel as text, since pandas turns whole numbers beside nulls into floating-point ones.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, n int, id long, rare array<long>, bits binary")
    return stored(found.select(F.col("doc_id").cast("long"), "n", F.when(F.col("n") > 0, F.col("id")).alias("id"), "rare", "bits"))


def tiles(sets: DataFrame) -> DataFrame:
    """``tile, leader, id`` of the documents to compare; ``leader`` is the smallest id at a shared n-gram."""
    rare = sets.select("id", F.explode_outer("rare").alias("gram")).where("gram is not null")
    # Most n-grams belong to one set. Two queries, so that only one shuffle of all n-grams is on disk at a time.
    leaders = stored(rare.groupBy("gram").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").select("gram", "leader"))
    members = stored(rare.join(leaders, "gram").select("leader", "id").distinct())
    parts = members.count() // BLOCK + 1
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "leader").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.select("*", F.explode_outer(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    whole = F.when(F.col("blocks") > 1, F.col("leader")).otherwise(F.pmod(F.xxhash64("leader"), F.lit(parts)) - parts)
    return dealt.select(F.concat_ws("/", whole, F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "leader", "id")


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` for every document of ``a, b``; the component is its smallest id.

    Each round hangs the neighbours of a document on the smallest of them, first the
    larger and then the smaller ones, until all hang on one. Each round is stored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(least, "a")
        new = stored(hung.select("a", F.col("m").alias("b")).union(hung.select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct())
        if new.count() == links.count() and new.exceptAll(links).isEmpty():
            return new.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = new


def link_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Documents link when their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` or more; the component is the smallest ``doc_id``
    within reach. Null, empty and blank texts have no n-grams and link with
    nothing. Rows with the same id are one document in links.
    """
    sets = describe(docs, size, percent)
    shapes = sets.where("id is not null").groupBy("id").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))

    def sift(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(["n", "id"], ignore_index=True)
        bits = [np.frombuffer(b, np.uint64) for b in tile["bits"]]
        sizes, keep = tile["n"].to_numpy(np.int64), np.zeros(len(tile), bool)
        for rows in tile.groupby("leader").indices.values():
            keep[rows] = with_partner(sizes[rows], [bits[r] for r in rows], percent)
        return tile.loc[keep, ["tile", "leader", "id"]]

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.assign(n=tile["grams"].map(len)).sort_values(["n", "id"], ignore_index=True)
        full, ids, out = [np.asarray(g).view(np.uint64) for g in tile["grams"]], tile["id"].to_numpy(), []
        for rows in tile.groupby("leader").indices.values():
            group = groups_of([full[r] for r in rows], percent)
            out += [(ids[r], ids[rows[g]]) for r, g in zip(rows, group) if rows[g] != r]
        return pd.DataFrame(out, columns=["a", "b"])

    close = stored(tiles(sets).join(shapes, "id").groupBy("tile").applyInPandas(sift, "tile string, leader long, id long"))
    links = close.join(full_sets(docs, close, size), "id").groupBy("tile").applyInPandas(link, "a long, b long")
    placed = sets.select("doc_id", "n", "id").join(connected(links), "id", "left").withColumn("group", F.coalesce("component", "id"))
    first = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "group", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def full_sets(docs: DataFrame, close: DataFrame, size: int) -> DataFrame:
    """``id, grams`` of the sets in ``close``, made from the texts again.

    A bitmap of fixed size over their ids tells the tasks which texts to skip;
    the few others that it lets through find no partner in the join.
    """
    slots = 1 << 22
    wanted = np.zeros(slots, bool)
    wanted[close.select(F.pmod("id", F.lit(slots)).cast("int").alias("slot")).distinct().toPandas()["slot"]] = True
    packed = np.packbits(wanted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, ask = WordHashes(), np.unpackbits(packed)
        for batch in batches:
            found = [(set_id(grams), grams.view(np.int64)) for grams in (ngram_set(t, size, hashes) for t in batch["text"]) if len(grams) and ask[set_id(grams) % slots]]
            yield pd.DataFrame(found, columns=["id", "grams"])

    return docs.select("text").mapInPandas(run, "id long, grams array<long>").groupBy("id").agg(F.first("grams").alias("grams"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all stored documents that share 85% of their four-word n-grams."""
    return link_similar(table(spark, tables_dir, "documents"), size=4, percent=85)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates.

    Rows without an id can't be grouped and stay. Repeated rows count once.
    """
    groups = link_similar(docs)
    gone = stored(groups.where("doc_id <> component_id").select("doc_id").distinct())
    twice = stored(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    left = docs.join(gone, "doc_id", "left_anti")
    again = left.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(twice, "doc_id", "left_anti").unionByName(again).select(docs.columns)
