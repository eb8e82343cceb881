"""Audit of how the sources of a language differ in their words.

The terms of a language's documents are counted once to choose those that are
kept. Sorted, they are built into transducers of bounded size, and all text is
streamed through these for a second count. From there on terms are ordinals, in
whose order ties are broken.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.tables import stored, table
from postflow.llm.transducer import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # ASCII letters and all beyond ASCII
MIN_DOCUMENTS = 3
SCALE = 1_000_000_000   # shares are whole numbers of billionths
REPORTED = 200          # terms in a group's report
SHARD_TERMS = 100_000   # in one transducer
HELD = 500_000          # counts that a task holds before it passes them on
CELLS = 1 << 20         # counts compared at once


def spoken(docs: DataFrame) -> DataFrame:
    """``lang, source, text`` with nulls as empty strings."""
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def terms_of(texts: pa.Array) -> Iterator[list[str]]:
    return map(TERM.findall, pc.ascii_lower(texts).to_pylist())


def kept_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """``lang, term`` of all terms in at least ``min_documents`` documents of the language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(Counter)
        for batch in batches:
            for lang, terms in zip(batch["lang"].to_pylist(), terms_of(batch["text"])):
                held[lang].update(set(terms))
            if sum(map(len, held.values())) > HELD:
                yield from counts(held)
        yield from counts(held)

    def counts(held: dict) -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "term": pa.array(list(found), pa.string()),
                                              "documents": pa.array(list(found.values()), pa.int64())})
        held.clear()

    found = texts.select("lang", "text").mapInArrow(count, "lang string, term string, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).select("lang", "term")


def build_transducers(terms: DataFrame, shard_terms: int) -> DataFrame:
    """``lang, shard, first, size, arcs, finals``: a transducer for every run of ``shard_terms`` sorted terms."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, lang, run = TaskContext.get().partitionId() << 32, None, []
        for batch in batches:
            for own, term in zip(batch.lang, batch.term):
                if run and (own != lang or len(run) == shard_terms):
                    yield built(lang, shard, run)
                    shard, run = shard + 1, []
                lang = own
                run.append(term)
        if run:
            yield built(lang, shard, run)

    def built(lang: str, shard: int, run: list[str]) -> pd.DataFrame:
        machine = Transducer.of(run)
        return pd.DataFrame([(lang, shard, run[0], len(run), machine.arcs.tobytes(), machine.finals.tobytes())],
                            columns=["lang", "shard", "first", "size", "arcs", "finals"])

    dealt = terms.repartitionByRange(-(-terms.count() // shard_terms) or 1, "lang", "term").sortWithinPartitions("lang", "term")
    return dealt.mapInPandas(build, "lang string, shard long, first string, size long, arcs binary, finals binary")


def recount(texts: DataFrame, machines: DataFrame, shards: list) -> DataFrame:
    """``lang, source, ordinal, term, n``: occurrences of every kept term in each source that has it.

    A task counts the words of its texts, cuts the sorted list where shards begin
    and sends each stretch to that shard's transducer. A shard has as many copies
    as keep all partitions busy, so frequent words burden none of them.
    """
    begins, names, before, size_of = defaultdict(list), defaultdict(list), {}, {}
    for s in shards:
        before[s.shard] = sum(size_of[k] for k in names[s.lang])
        begins[s.lang].append(s.first)
        names[s.lang].append(s.shard)
        size_of[s.shard] = s.size

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        held = defaultdict(Counter)
        for batch in batches:
            for lang, source, terms in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), terms_of(batch["text"])):
                held[lang, source].update(terms)
            if sum(map(len, held.values())) > HELD:
                yield from cut(held)
        yield from cut(held)

    def cut(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in held.items():
            terms = sorted(found)
            bounds = [bisect_left(terms, first) for first in begins.get(lang, [])] + [len(terms)]
            rows = [(lang, source, shard, " ".join(terms[a:b]), [found[t] for t in terms[a:b]]) for shard, a, b in zip(names.get(lang, []), bounds, bounds[1:]) if a < b]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.string(), pa.list_(pa.int64())))],
                                                 ["lang", "source", "shard", "terms", "counts"])
        held.clear()

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, machine, lang, totals = None, None, None, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.arcs is not None:
                    yield from counted(lang, place, totals)
                    place, lang = row.shard, row.lang
                    machine = Transducer(np.frombuffer(row.arcs, np.uint32).reshape(-1, 4), np.frombuffer(row.finals, np.uint32))
                    continue
                own = totals.setdefault(row.source, Counter())
                for term, n in zip(row.terms.split(" "), row.counts):
                    ordinal = machine.ordinal(term)
                    if ordinal >= 0:
                        own[ordinal, term] += n
                if sum(map(len, totals.values())) > HELD:
                    yield from counted(lang, place, totals)
        yield from counted(lang, place, totals)

    def counted(lang: str, shard: int, totals: dict) -> Iterator[pd.DataFrame]:
        for source, own in totals.items():
            if own:
                places, terms = zip(*own)
                yield pd.DataFrame({"lang": lang, "source": source, "ordinal": np.array(places, np.int64) + before[shard], "term": terms, "n": list(own.values())})
        totals.clear()

    spark = texts.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    copies = max(1, partitions // max(1, len(shards)))
    words = texts.mapInArrow(stretches, "lang string, source string, shard long, terms string, counts array<long>")
    words = words.withColumn("copy", F.spark_partition_id() % copies)
    machines = machines.select("lang", "shard", "arcs", "finals", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    both = words.unionByName(machines, allowMissingColumns=True).repartition(partitions, "shard", "copy")
    passed = both.sortWithinPartitions("shard", "copy", F.isnull("arcs")).drop("copy")
    found = passed.mapInPandas(stream, "lang string, source string, ordinal long, term string, n long")
    return found.groupBy("lang", "source", "ordinal", "term").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """Smoothed share of each count, in whole billionths, at least 1. Python's numbers never overflow here."""
    return (SCALE * (counts.astype(object) + 1) // (total + kept) + 1).astype(np.int64)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare(counts: DataFrame, totals: list, sizes: dict[str, int], reported: int) -> DataFrame:
    """``lang, source, part, item, ordinal, value`` for runs of ordinals.

    Part 'pair' has a sum for each other source of the language, part 'term' the
    run's ``reported`` most telling terms of a source. A run has all sources' counts
    of a bounded number of terms, so a task holds no more than ``CELLS`` of them.
    """
    sources = defaultdict(dict)
    for row in totals:
        sources[row.lang][row.source] = row.n
    run = max(1, CELLS // max(map(len, sources.values()), default=1))

    def judge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, number = key
        own, kept = sources[lang], sizes.get(lang, 0)
        names, first = list(own), number * run
        n = np.zeros((len(own), min(run, kept - first)), np.int64)
        terms = np.empty(n.shape[1], object)
        rows = rows[rows.ordinal >= 0]
        at = (rows.ordinal - first).to_numpy(np.int64)
        n[rows.source.map({name: k for k, name in enumerate(names)}).to_numpy(np.int64), at] = rows.n
        terms[at] = rows.term
        p = np.array([shares(c, total, kept) for c, total in zip(n, own.values())]).reshape(n.shape) if kept else n
        q = shares(n.sum(axis=0), sum(own.values()), kept) if kept else n.sum(axis=0)
        found = []
        for name, mine, counted in zip(names, p, n):
            sums = divergence(mine, p).sum(axis=1).tolist()
            found += [(lang, name, "pair", other, -1, value) for other, value in zip(names, sums) if other != name]
            more = np.flatnonzero((counted > 0) & (mine > q))
            values = divergence(mine[more], q[more])
            best = np.argsort(-values, kind="stable")[:reported]
            found += zip([lang] * len(best), [name] * len(best), ["term"] * len(best), terms[more[best]], (more[best] + first).tolist(), values[best].tolist())
        return pd.DataFrame(found, columns=["lang", "source", "part", "item", "ordinal", "value"])

    spark = counts.sparkSession
    every = spark.createDataFrame([(lang, -1) for lang in sources], "lang string, ordinal long")  # languages without kept terms have pairs too
    rows = counts.unionByName(every, allowMissingColumns=True).withColumn("run", F.floor(F.greatest("ordinal", F.lit(0)) / run))
    return rows.groupBy("lang", "run").applyInPandas(judge, "lang string, source string, part string, item string, ordinal long, value long")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, reported: int = REPORTED, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """How each source differs: ``lang, source, part, item, value, rank``.

    Part 'pair' ranks all other sources of the language, part 'term' the terms that
    the source uses more than its language does. Null texts, languages and sources
    count as empty strings, and each of several equal rows is a document. Sources
    without terms have pairs; a table without rows has no result. The names and
    totals of all sources go to the driver; the pairs returned are their square.
    """
    texts = spoken(docs)
    machines = stored(build_transducers(stored(kept_terms(texts, min_documents)), shard_terms))
    shards = machines.select("lang", "shard", "first", "size").orderBy("shard").collect()
    sizes = Counter()
    for s in shards:
        sizes[s.lang] += s.size
    counts = stored(recount(texts, machines, shards))
    found = texts.select("lang", "source", F.lit(0).cast("long").alias("n")).unionByName(counts.select("lang", "source", "n"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("n")).orderBy("lang", "source").collect()
    rows = compare(counts, totals, dict(sizes), reported)
    rows = rows.groupBy("lang", "source", "part", "item", "ordinal").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "ordinal", "item")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= reported)).select("lang", "source", "part", "item", "value", "rank")


def audited_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all stored documents."""
    return audit_sources(table(spark, tables_dir, "documents"))
